"""DuckDB reference queries for :mod:`propensa.plans.encoding`."""

from propensa.plans.common_sql import (
    AGE,
    CAPPED_CODES,
    CODE_LIST,
    CODES,
    KNOWN_TRANSACTIONS,
    PANEL,
    PINGS,
    SNAPSHOT_ID,
    TRANSACTIONS,
    VISIBLE_TRANSACTIONS,
)
from propensa.plans.features_sql import GEO_FEATURES
from propensa.plans.snapshots_sql import CANDIDATES, TABULAR_SPINE

EVENT_FIELDS = [
    "amount",
    *CODES,
    "weekday",
    "hour",
    "hist_target",
    "dt",
    "till_dt",
    "geohash_4",
]
EVENT_FIELD_LIST = ", ".join(EVENT_FIELDS)

_SNAPSHOT_ROWS = f"""(
    FROM {CANDIDATES} JOIN {VISIBLE_TRANSACTIONS} USING (population, client_id, cutoff)
)"""

CODE_VALUE_COUNTS = f"""
SELECT *, train_count / nullif(sum(train_count) OVER (PARTITION BY field), 0) AS train_share,
    test_count / nullif(sum(test_count) OVER (PARTITION BY field), 0) AS test_share
FROM (
    SELECT field, value, count(*) FILTER (population = 'train') AS train_count,
        count(*) FILTER (population = 'test') AS test_count
    FROM {KNOWN_TRANSACTIONS} UNPIVOT (value FOR field IN ({CODE_LIST}))
    GROUP BY field, value
)
"""

TOP_CODE_VALUES = f"""
WITH train AS (FROM {KNOWN_TRANSACTIONS} WHERE population = 'train')
SELECT field, (row_number() OVER by_count)::INT AS rank, value, count(*) AS row_count,
    sum(count(*)) OVER by_count / (SELECT count(*) FROM train) AS coverage
FROM train UNPIVOT (value FOR field IN ({", ".join(CAPPED_CODES)}))
GROUP BY field, value
WINDOW by_count AS (PARTITION BY field ORDER BY count(*) DESC, value)
QUALIFY rank <= 64
"""

_CAPPED_CODE_EXPRS = ", ".join(
    f"if({code} IN (SELECT value FROM tops WHERE field = '{code}'), {code}, -999999) AS {code}"
    for code in CAPPED_CODES
)

CAPPED_TRANSACTIONS = f"""
WITH tops AS MATERIALIZED ({TOP_CODE_VALUES})
SELECT population, client_id, event_time, {_CAPPED_CODE_EXPRS} FROM {KNOWN_TRANSACTIONS}
"""

_WITH_CAPPED_CELL = """
SELECT *, if(geohash_4 IN (
    SELECT geohash_4 FROM cells WHERE geohash_4 IS NOT NULL
    GROUP BY geohash_4 ORDER BY count(*) DESC, geohash_4 LIMIT 64
), geohash_4, -999999) AS capped_cell
FROM cells
"""

FIRST_PINGS = f"""
SELECT client_id, last_day(event_time) AS event_month, event_time AS first_time, geohash_4
FROM {PINGS}
QUALIFY row_number() OVER (
    PARTITION BY client_id, last_day(event_time) ORDER BY event_time, geohash_4 NULLS LAST
) = 1
"""

MONTHLY_FIRST_CELL = f"""
WITH cells AS (SELECT * EXCLUDE (first_time) FROM ({FIRST_PINGS})) {_WITH_CAPPED_CELL}
"""

MONTHLY_MODAL_CELL = f"""
WITH visits AS (
    SELECT client_id, last_day(event_time) AS event_month, geohash_4,
        count(geohash_4) AS cell_pings, count(*) AS pings
    FROM {PINGS} GROUP BY ALL
),
cells AS (
    SELECT * EXCLUDE (pings),
        (sum(pings) OVER (PARTITION BY client_id, event_month))::BIGINT AS month_pings
    FROM visits
    QUALIFY row_number() OVER (
        PARTITION BY client_id, event_month ORDER BY cell_pings DESC, geohash_4
    ) = 1
)
{_WITH_CAPPED_CELL}
"""

# Distinct quantile edges of each field in the "numbers" table, computed by sorting all its values.
_EDGES = """
sorted AS (SELECT field, list(value ORDER BY value) AS v FROM numbers GROUP BY field),
edges AS MATERIALIZED (
    SELECT DISTINCT field, unnest([
        v[p // 128 + 1] + (coalesce(v[p // 128 + 2], v[-1]) - v[p // 128 + 1]) * (p % 128 / 128)
        FOR p IN [k * (len(v) - 1) FOR k IN range(129)]
    ]) AS edge
    FROM sorted
),
inner_edges AS MATERIALIZED (
    SELECT field, list(edge ORDER BY edge)[2:-2] AS cuts FROM edges GROUP BY field
)"""

_BIN = """CASE WHEN {0} IS NOT NULL THEN len(
    list_filter(coalesce((SELECT cuts FROM inner_edges WHERE field = '{0}'), []), lambda e: e < {0})
) END AS {0}"""

# Frequency-rank dictionary of each field in the "tokens" table.
_DICTIONARY = """
dictionary AS MATERIALIZED (
    SELECT field, (row_number() OVER by_count)::INT AS code,
        value::BIGINT AS value, count(*) AS row_count,
        (count(*) OVER (PARTITION BY field) + 2)::INT AS dictionary_size
    FROM tokens GROUP BY field, value
    WINDOW by_count AS (PARTITION BY field ORDER BY count(*) DESC, value NULLS LAST)
)"""

# Looks up the dictionary code for column {0} of the "binned" table.
CODE_LOOKUP = """coalesce(
    (SELECT code FROM dictionary WHERE field = '{0}' AND value IS NOT DISTINCT FROM binned.{0}),
    (SELECT count(*) + 1 FROM dictionary WHERE field = '{0}')
)::INT AS {0}"""

QUANTILE_BINS = f"""
WITH numbers AS MATERIALIZED (
    FROM (SELECT amount, {AGE}::DOUBLE AS till_dt FROM {_SNAPSHOT_ROWS})
    UNPIVOT (value FOR field IN (amount, till_dt))
),
{_EDGES},
bins AS (
    SELECT field, (row_number() OVER rising - 1)::INT AS bin, edge AS lower_edge,
        coalesce(lead(edge) OVER rising, edge) AS upper_edge
    FROM edges
    WINDOW rising AS (PARTITION BY field ORDER BY edge)
    QUALIFY upper_edge > lower_edge OR bin = 0
)
SELECT bins.*, count(value) AS row_count
FROM bins LEFT JOIN numbers ON numbers.field = bins.field
    AND value <= upper_edge AND value > if(bin = 0, '-inf'::DOUBLE, lower_edge)
GROUP BY ALL
"""

SNAPSHOT_EVENTS = f"""
WITH tops AS MATERIALIZED ({TOP_CODE_VALUES}),
events AS (
    SELECT * REPLACE ({_CAPPED_CODE_EXPRS}), {SNAPSHOT_ID} AS id, last_day(event_time) AS event_month
    FROM {_SNAPSHOT_ROWS}
)
SELECT id, event_time, amount, {CODE_LIST},
    (isodow(event_time) - 1)::INT AS weekday, hour(event_time)::INT AS hour,
    8 * past.target_1 + 4 * past.target_2 + 2 * past.target_3 + past.target_4 AS hist_target,
    month(cutoff)::INT AS dt, {AGE} AS till_dt, capped_cell AS geohash_4
FROM events
LEFT JOIN ({MONTHLY_FIRST_CELL}) USING (client_id, event_month)
LEFT JOIN {PANEL} AS past ON past.client_id = events.client_id
    AND past.mon = last_day(event_month + INTERVAL 1 MONTH) AND past.mon <= cutoff
"""

# Defines the CTEs "binned" (snapshot events with numeric fields binned) and "dictionary".
FITTED_EVENTS = f"""
snapshot_events AS MATERIALIZED ({SNAPSHOT_EVENTS}),
numbers AS (
    FROM (SELECT amount, till_dt::DOUBLE AS till_dt FROM snapshot_events)
    UNPIVOT (value FOR field IN (amount, till_dt))
),
{_EDGES},
binned AS MATERIALIZED (
    SELECT * REPLACE ({_BIN.format("amount")}, {_BIN.format("till_dt")}) FROM snapshot_events
),
tokens AS (FROM binned UNPIVOT INCLUDE NULLS (value FOR field IN ({EVENT_FIELD_LIST}))),
{_DICTIONARY}
"""

FIELD_DICTIONARIES = f"WITH {FITTED_EVENTS} FROM dictionary"

ENCODE_NEW_TRANSACTIONS = f"""
WITH numbers AS (SELECT 'amount' AS field, amount AS value FROM trx_train WHERE NOT isnan(amount)),
{_EDGES},
binned AS MATERIALIZED (SELECT * REPLACE ({_BIN.format("amount")}) FROM {TRANSACTIONS}),
tokens AS (
    FROM binned UNPIVOT INCLUDE NULLS (value FOR field IN (amount, {CODE_LIST}))
    WHERE population = 'train'
),
{_DICTIONARY}
SELECT client_id, event_time, {", ".join(CODE_LOOKUP.format(name) for name in ["amount", *CODES])}
FROM binned WHERE population = 'test'
"""

_PEER_SUM_TEMPLATE = """coalesce(if(is_training,
    sum({0}) FILTER (is_training) OVER earlier, sum({0}) FILTER (is_training) OVER category), 0)"""
_CELL_RATES = ", ".join(
    f"({_PEER_SUM_TEMPLATE.format(f'target_{k}')} + 0.5::DOUBLE) / (peer_count + 1) AS geo_rate_{k}"
    for k in (1, 2, 3, 4)
)

GEO_TOP_TARGET_ENCODING = f"""
WITH snapshots AS (
    FROM ({TABULAR_SPINE}) LEFT JOIN ({GEO_FEATURES}) USING (population, client_id, cutoff)
),
common AS (
    SELECT geo_top FROM snapshots WHERE geo_top IS NOT NULL
    GROUP BY geo_top ORDER BY count(*) DESC, geo_top LIMIT 30
),
fits AS (
    SELECT * REPLACE (if(geo_top IN (FROM common), geo_top, -1)::TEXT AS geo_top),
        labelled AND fit <> fold::TEXT AS is_training
    FROM snapshots JOIN (SELECT unnest(['0', '1', '2', '3', 'all']) AS fit)
        ON labelled OR fit = 'all'
)
SELECT fit, id, is_training, geo_top, {_PEER_SUM_TEMPLATE.format(1)}::BIGINT AS peer_count, {_CELL_RATES}
FROM fits
WINDOW category AS (PARTITION BY fit, geo_top),
    earlier AS (
        PARTITION BY fit, geo_top ORDER BY cutoff, client_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
"""
