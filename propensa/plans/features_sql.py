"""DuckDB reference queries for :mod:`propensa.plans.features`."""

from propensa.plans.common_sql import (
    AGE,
    CODES,
    CUTOFFS,
    DIALOGS,
    FLAG_LIST,
    FLAGS,
    LABEL_VECTOR,
    NEXT_FLAGS,
    PANEL,
    TRANSACTIONS,
    VISIBLE_TRANSACTIONS,
)
from propensa.plans.loading_sql import GEO_DAILY_COUNTS

_KEY = "population, client_id, cutoff"
_TYPES = [16, 25, 37, 38, 40, 41, 51, 52, 54, 56]

_HISTORY = {
    **{f"hist_{flag}_mean": f"avg({flag})" for flag in [*FLAGS, "target_any"]},
    "hist_target_any_sum": f"sum({' + '.join(FLAGS)})::BIGINT",
    **{
        f"hist_{flag}_since_{suffix}": (
            f"date_diff('month', {agg_func}(mon) FILTER ({flag} = 1), cutoff)::INT"
        )
        for flag in [*FLAGS, "target_any"]
        for suffix, agg_func in [("last", "max"), ("first", "min")]
    },
    "hist_target_nunique": " + ".join(f"(sum({flag}) > 0)::INT" for flag in FLAGS),
}

_ACTIVITY = {
    "trx_cnt": "count(*)",
    "trx_since_last": f"min({AGE})",
    "trx_nunique_dt": "count(DISTINCT event_time::DATE)",
    "trx_cnt_l1m": "nullif(count(*) FILTER (days_before_anchor < 31), 0)",
    "trx_sh_l1m": "trx_cnt_l1m / trx_cnt",
    "trx_cnt_l3m": "nullif(count(*) FILTER (days_before_anchor < 91), 0)",
    "trx_sh_l3m": "trx_cnt_l3m / trx_cnt",
    "trx_amount_mean": "avg(amount)",
}

_STATISTICS = {
    "mean": "avg(amount) FILTER (event_type = {0})",
    "min": "min(amount) FILTER (event_type = {0})",
    "sum": "sum(coalesce(amount, 0)) FILTER (event_type = {0})",
    "max": "max(amount) FILTER (event_type = {0})",
    "count": "(sum((amount IS NOT NULL)::INT) FILTER (event_type = {0}))::BIGINT",
    "sh": "sum((amount IS NOT NULL)::INT) FILTER (event_type = {0}) / count(*)",
}
_BY_TYPE = {
    f"trx_{code}_{stat}": expr.format(code)
    for code in _TYPES
    for stat, expr in _STATISTICS.items()
}

GEO_NAMES = ["geo_nunique_dt", "geo_nunique", "geo_cnt", "geo_top", "geo_since_last"]
FEATURE_NAMES = sorted(
    [*_HISTORY, *_ACTIVITY, *_BY_TYPE, *GEO_NAMES, "dial_cnt", "dial_since_last"]
)
PACKED_BLOCKS = f"""
    [{", ".join(sorted(_HISTORY))}]::DOUBLE[] AS hist_values,
    [{", ".join(sorted([*_ACTIVITY, *_BY_TYPE]))}]::DOUBLE[] AS trx_values
"""

LABEL_HISTORY_FEATURES = f"""
SELECT {_KEY}, {", ".join(f"{expr} AS {name}" for name, expr in _HISTORY.items())}
FROM (SELECT *, greatest({FLAG_LIST}) AS target_any FROM {PANEL}) JOIN {CUTOFFS} ON mon <= cutoff
GROUP BY {_KEY}
"""

# Activity features for the {visible} table. Trailing windows are anchored at its latest event
# per population and cutoff.
ACTIVITY_TEMPLATE = f"""
SELECT {_KEY}, {", ".join(f"{expr} AS {name}" for name, expr in _ACTIVITY.items())}
FROM (
    SELECT *, (max(epoch_us(event_time)) OVER (PARTITION BY population, cutoff)
        - epoch_us(event_time)) // 86400000000 AS days_before_anchor
    FROM {{visible}}
)
GROUP BY {_KEY}
"""

TRANSACTION_ACTIVITY_FEATURES = ACTIVITY_TEMPLATE.format(visible=VISIBLE_TRANSACTIONS)

AMOUNTS_BY_LISTED_TYPE = f"""
SELECT {_KEY}, {", ".join(f"{expr} AS {name}" for name, expr in _BY_TYPE.items())}
FROM {VISIBLE_TRANSACTIONS} GROUP BY {_KEY}
"""

_TYPE_ARRAYS = ", ".join(
    f"[{', '.join(f'trx_{code}_{stat}' for code in _TYPES)}] AS trx_type_{stat}"
    for stat in _STATISTICS
)
TRANSACTION_TYPE_FEATURES = (
    f"SELECT {_KEY}, {_TYPE_ARRAYS} FROM ({AMOUNTS_BY_LISTED_TYPE})"
)

GEO_FEATURES = f"""
SELECT {_KEY}, count(DISTINCT event_date) AS geo_nunique_dt,
    count(DISTINCT geohash_4) AS geo_nunique, sum(cnt)::BIGINT AS geo_cnt,
    first(geohash_4 ORDER BY cell_cnt DESC, geohash_4) AS geo_top,
    (cutoff - max(event_date))::INT AS geo_since_last
FROM (
    SELECT *, sum(cnt) OVER (PARTITION BY {_KEY}, geohash_4) AS cell_cnt
    FROM ({GEO_DAILY_COUNTS}) JOIN {CUTOFFS} ON event_date <= cutoff
)
GROUP BY {_KEY}
"""

TRANSACTION_CODE_DIVERSITY = f"""
SELECT {_KEY}, {", ".join(f"count(DISTINCT {code}) AS trx_{code}_nunique" for code in CODES)}
FROM {VISIBLE_TRANSACTIONS} GROUP BY {_KEY}
"""

MONTHLY_SNAPSHOT_BACKFILL = f"""
WITH months AS (
    SELECT population, client_id, mon AS cutoff,
        avg(greatest({FLAG_LIST})) OVER (PARTITION BY client_id ORDER BY mon)
            AS hist_target_any_mean
    FROM {PANEL}
),
activity AS (
    SELECT {_KEY}, count(*) AS trx_cnt,
        nullif(count(*) FILTER ({AGE} <= 30), 0) AS trx_cnt_l1m,
        nullif(count(*) FILTER ({AGE} <= 90), 0) AS trx_cnt_l3m,
        min({AGE}) AS trx_since_last, avg(amount) AS trx_amount_mean
    FROM months JOIN {TRANSACTIONS} USING (population, client_id)
    WHERE event_time::DATE <= cutoff
    GROUP BY {_KEY}
)
FROM months LEFT JOIN activity USING ({_KEY}) LEFT JOIN {NEXT_FLAGS} USING ({_KEY})
"""

WIDE_FEATURES = f"""
FROM ({LABEL_HISTORY_FEATURES})
LEFT JOIN ({TRANSACTION_ACTIVITY_FEATURES}) USING ({_KEY})
LEFT JOIN ({AMOUNTS_BY_LISTED_TYPE}) USING ({_KEY})
LEFT JOIN ({GEO_FEATURES}) USING ({_KEY})
LEFT JOIN (
    SELECT client_id, cutoff, count(*) AS dial_cnt, min({AGE}) AS dial_since_last
    FROM {DIALOGS} JOIN {CUTOFFS} ON event_time::DATE <= cutoff GROUP BY ALL
) USING (client_id, cutoff)
LEFT JOIN {NEXT_FLAGS} USING ({_KEY})
"""

CLIENT_FEATURE_TABLE = f"""
SELECT {_KEY}, {PACKED_BLOCKS}, dial_cnt, dial_since_last, {", ".join(GEO_NAMES)}, {FLAG_LIST}
FROM ({WIDE_FEATURES})
"""

MODEL_INPUT_VECTORS = f"""
SELECT {_KEY}, [{", ".join(FEATURE_NAMES)}]::DOUBLE[] AS features,
    (len(features) - list_count(features))::INT AS missing_count, {LABEL_VECTOR} AS target
FROM ({WIDE_FEATURES})
"""
