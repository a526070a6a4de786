"""DuckDB reference queries for :mod:`propensa.plans.sequences`."""

from propensa.plans.common_sql import KNOWN_TRANSACTIONS, UNIX_SECONDS
from propensa.plans.encoding_sql import (
    CODE_LOOKUP,
    EVENT_FIELD_LIST,
    EVENT_FIELDS,
    FITTED_EVENTS,
    SNAPSHOT_EVENTS,
)
from propensa.plans.snapshots_sql import SEQUENCE_SPINE

EVENT_SNAPSHOT = SNAPSHOT_EVENTS

_TRUNCATED_EVENTS = f"""
{FITTED_EVENTS},
encoded AS (SELECT id, event_time, {", ".join(map(CODE_LOOKUP.format, EVENT_FIELDS))} FROM binned),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY id) - row_number() OVER (
        PARTITION BY id ORDER BY event_time, {", ".join(sorted(EVENT_FIELDS))}
    ) AS later_events
    FROM encoded QUALIFY later_events < 4096
)"""

SEQUENCE_SAMPLE = f"""
WITH {_TRUNCATED_EVENTS}
SELECT id, split, list({UNIX_SECONDS} ORDER BY later_events DESC) AS event_time,
    {", ".join(f"list({name} ORDER BY later_events DESC) AS {name}" for name in EVENT_FIELDS)},
    target
FROM kept JOIN ({SEQUENCE_SPINE}) USING (id)
GROUP BY id, split, target
"""

SEQUENCE_TOKEN_COUNTS = f"""
WITH {_TRUNCATED_EVENTS}
SELECT id, field, code, count(*) AS token_count,
    count(*) / sum(count(*)) OVER (PARTITION BY id, field) AS share,
    min(later_events)::INT AS events_since
FROM kept UNPIVOT (code FOR field IN ({EVENT_FIELD_LIST}))
GROUP BY id, field, code
"""

CLIENT_EVENT_SEQUENCES = f"""
SELECT population, client_id, event_count, list({UNIX_SECONDS} ORDER BY place) AS event_time,
    list(event_type ORDER BY place) AS event_type, list(amount ORDER BY place) AS amount
FROM (
    SELECT *, count(*) OVER (PARTITION BY population, client_id) AS event_count,
        row_number() OVER (
            PARTITION BY population, client_id
            ORDER BY event_time, event_type NULLS FIRST, amount NULLS FIRST
        ) AS place
    FROM {KNOWN_TRANSACTIONS}
)
WHERE place > event_count - 4096
GROUP BY population, client_id, event_count
"""

EVENT_TYPE_TRANSITIONS = f"""
SELECT population, client_id, from_type, to_type, count(*) AS pair_count,
    avg(gap) / 1e6 AS mean_gap_seconds
FROM (
    SELECT population, client_id, event_type AS from_type, lead(event_type) OVER history AS to_type,
        epoch_us(lead(event_time) OVER history) - epoch_us(event_time) AS gap
    FROM {KNOWN_TRANSACTIONS} WHERE event_type IS NOT NULL
    WINDOW history AS (PARTITION BY population, client_id ORDER BY event_time, event_type)
)
WHERE to_type IS NOT NULL
GROUP BY ALL
"""
