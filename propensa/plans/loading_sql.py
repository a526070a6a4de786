"""DuckDB reference queries for :mod:`propensa.plans.loading`."""

from propensa.plans.common_sql import (
    CODE_LIST,
    CODES,
    DIALOGS,
    FLAG_LIST,
    FLAGS,
    KNOWN_TRANSACTIONS,
    LABEL_VECTOR,
    PANEL,
    PINGS,
    ROSTER,
)

LOAD_LABEL_PANEL = f"""
SELECT *, greatest({FLAG_LIST}) AS target_any, {LABEL_VECTOR} AS target,
    8 * target_1 + 4 * target_2 + 2 * target_3 + target_4 AS hist_target,
    last_day(mon - INTERVAL 1 MONTH) AS cutoff
FROM {PANEL}
"""

LOAD_TRANSACTIONS = f"""
SELECT population, client_id, event_time, event_time::DATE AS event_date, amount, {CODE_LIST}
FROM {KNOWN_TRANSACTIONS}
"""

LOAD_DIALOGS = f"""
SELECT roster.population, client_id, event_time, event_time::DATE AS event_date, embedding
FROM {DIALOGS} JOIN {ROSTER} AS roster USING (client_id)
"""

GEO_DAILY_COUNTS = f"""
SELECT population, client_id, event_time::DATE AS event_date, geohash_4, count(geohash_5) AS cnt
FROM {PINGS} SEMI JOIN {ROSTER} USING (population, client_id)
WHERE geohash_4 IS NOT NULL
GROUP BY ALL
"""

_TABLE_PROFILE = """
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT client_id) AS client_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
    count(*) FILTER (client_id IS NULL OR {day} IS NULL OR {gap}) AS incomplete_rows,
    (SELECT count(*) FROM {table} ANTI JOIN {roster} USING (client_id)) AS unknown_rows,
    (SELECT count(*) FROM {table} SEMI JOIN target_{other} USING (client_id)) AS misfiled_rows,
    min({day}::DATE) AS first_day, max({day}::DATE) AS last_day
FROM {table}
"""

INPUT_QUALITY_REPORT = "UNION ALL".join(
    _TABLE_PROFILE.format(
        table=f"{source}_{population}",
        other=other,
        day=date_col,
        gap=null_check,
        roster=ROSTER,
    )
    for source, date_col, null_check in [
        ("target", "mon", " OR ".join(f"{flag} IS NULL" for flag in FLAGS)),
        ("trx", "event_time", " IS NULL OR ".join([*CODES, "amount", "isnan(amount)"])),
        ("geo", "event_time", "geohash_4 IS NULL OR geohash_5 IS NULL"),
        ("dial", "event_time", "embedding IS NULL"),
    ]
    for population, other in [("train", "test"), ("test", "train")]
)
