"""DuckDB reference queries for :mod:`propensa.plans.evaluation`."""

from propensa.plans.common_sql import AUC, FLAG_LIST, FLAGS, PANEL
from propensa.plans.features_sql import (
    FEATURE_NAMES,
    LABEL_HISTORY_FEATURES,
    WIDE_FEATURES,
)
from propensa.plans.snapshots_sql import LABELLED_DIALOGS, TABULAR_SPINE

_PER_TARGET = f"unnest([1, 2, 3, 4]) AS target, unnest([{FLAG_LIST}]) AS label"
NUMERIC_FEATURES = [name for name in FEATURE_NAMES if name != "geo_top"]

BASELINE_FOLD_AUC = f"""
WITH scored AS (
    SELECT fold, {_PER_TARGET},
        unnest([{", ".join(f"hist_{flag}_mean" for flag in FLAGS)}]) AS score
    FROM ({TABULAR_SPINE}) JOIN ({LABEL_HISTORY_FEATURES}) USING (population, client_id, cutoff)
    WHERE labelled
),
cells AS (
    SELECT fold::TEXT AS fold, target::TEXT AS target, coalesce(positives, 0) AS positives,
        coalesce(negatives, 0) AS negatives, auc
    FROM (SELECT range AS fold, unnest([1, 2, 3, 4]) AS target FROM range(4))
    LEFT JOIN {AUC.format(keys="fold, target", scored="scored")} USING (fold, target)
),
targets AS (
    SELECT 'all', target, sum(positives)::BIGINT AS positives, sum(negatives)::BIGINT AS negatives,
        avg(auc) AS auc
    FROM cells GROUP BY target
)
FROM cells UNION ALL FROM targets
UNION ALL SELECT 'all', 'all', sum(positives)::BIGINT, sum(negatives)::BIGINT, avg(auc) FROM targets
"""

MONTHLY_MULTILABEL_AUC = f"""
WITH flags AS (SELECT population, client_id, mon, {_PER_TARGET} FROM {PANEL}),
scored AS (
    SELECT later.*, sum(earlier.label) / count(*) AS score
    FROM flags AS later JOIN flags AS earlier USING (population, client_id, target)
    WHERE earlier.mon < later.mon
    GROUP BY ALL
)
SELECT population, mon, max(positives + negatives) AS client_count,
    {", ".join(f"max(auc) FILTER (target = {k}) AS auc_{k}" for k in (1, 2, 3, 4))},
    avg(auc) AS macro_auc
FROM {AUC.format(keys="population, mon, target", scored="scored")}
GROUP BY population, mon
"""

FEATURE_AUC_SCREEN = f"""
WITH scored AS (
    SELECT feature, score, {_PER_TARGET}
    FROM (
        SELECT {FLAG_LIST}, unnest({NUMERIC_FEATURES}) AS feature,
            round(unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]), 6) AS score
        FROM ({WIDE_FEATURES}) WHERE target_1 IS NOT NULL
    )
)
SELECT feature, target,
    coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature, range::INT AS target FROM range(1, 5))
LEFT JOIN {AUC.format(keys="feature, target", scored="scored")} USING (feature, target)
"""

FEATURE_RANK_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM (
        SELECT population, client_id, cutoff, unnest({NUMERIC_FEATURES}) AS feature,
            round(unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]), 6) AS value
        FROM ({WIDE_FEATURES})
    )
    WHERE value IS NOT NULL
),
found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
        if(min(a.place) < max(a.place) AND min(b.place) < max(b.place),
            corr(a.place, b.place), NULL) AS correlation
    FROM ranked a JOIN ranked b USING (population, client_id, cutoff)
    WHERE a.feature < b.feature
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(row_count, 0) AS row_count, correlation
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature_a)
JOIN (SELECT unnest({NUMERIC_FEATURES}) AS feature_b) ON feature_a < feature_b
LEFT JOIN found USING (feature_a, feature_b)
"""

EMBEDDING_POSITION_AUC = f"""
WITH scored AS (
    SELECT "position", score, {_PER_TARGET}
    FROM (
        SELECT {FLAG_LIST}, generate_subscripts(embedding, 1)::INT AS "position",
            unnest(embedding) AS score
        FROM ({LABELLED_DIALOGS}) WHERE target_1 IS NOT NULL
    )
)
FROM {AUC.format(keys='"position", target', scored="scored")}
"""
