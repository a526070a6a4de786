"""DuckDB reference queries for the exact results of :mod:`propensa.plans.monitoring`."""

from propensa.plans.evaluation_sql import NUMERIC_FEATURES
from propensa.plans.features_sql import WIDE_FEATURES

FEATURE_DRIFT = f"""
WITH long AS MATERIALIZED (
    SELECT population, cutoff, population = 'train' AND cutoff = '2022-10-31' AS is_baseline,
        unnest({NUMERIC_FEATURES}) AS feature,
        round(unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]), 6) AS value
    FROM ({WIDE_FEATURES})
),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS v FROM long
    WHERE is_baseline AND value IS NOT NULL GROUP BY feature
),
deciles AS (
    SELECT feature, list_sort(list_distinct([
        v[p // 10 + 1] + (coalesce(v[p // 10 + 2], v[-1]) - v[p // 10 + 1]) * (p % 10 / 10)
        FOR p IN [k * (len(v) - 1) FOR k IN range(11)]
    ]))[:-2] AS cuts
    FROM sorted
),
binned AS (
    SELECT *, if(value IS NULL, 0, 1 + len([c FOR c IN coalesce(cuts, []) IF c < value])) AS bin
    FROM long LEFT JOIN deciles USING (feature)
),
shares AS (
    SELECT feature, population, cutoff, is_baseline, k, count(*) AS row_count,
        1 - count(value) / count(*) AS missing_share, greatest(avg((bin = k)::INT), 1e-4) AS p
    FROM (SELECT *, unnest(range(12)) AS k FROM binned) GROUP BY ALL
)
SELECT feature, population, cutoff, row_count, missing_share, sum((p - q) * ln(p / q)) AS psi
FROM shares JOIN (SELECT feature, k, p AS q FROM shares WHERE is_baseline) USING (feature, k)
GROUP BY ALL
"""
