"""DuckDB reference queries for :mod:`propensa.plans.snapshots`."""

from propensa.plans.common_sql import (
    AGE,
    CUTOFFS,
    DIALOGS,
    FLAG_LIST,
    HOLDOUT,
    LABEL_VECTOR,
    NEXT_FLAGS,
    PANEL,
    PINGS,
    ROSTER,
    SNAPSHOT_ID,
    TRANSACTIONS,
    VISIBLE_TRANSACTIONS,
)

CANDIDATES = f"""(
    SELECT *, true AS labelled FROM {NEXT_FLAGS}
    WHERE cutoff IN {CUTOFFS} AND (population = 'train' OR cutoff < DATE '2022-12-31')
    UNION ALL BY NAME
    SELECT 'test' AS population, client_id, max(mon::DATE) AS cutoff, false AS labelled
    FROM target_test GROUP BY client_id HAVING cutoff IN {CUTOFFS}
)"""

WITH_HISTORY = f"""(
    SELECT DISTINCT population, client_id, cutoff FROM {PANEL} JOIN {CUTOFFS} ON mon <= cutoff
)"""

SCORING_COHORTS = f"""
SELECT client_id, last_mon, count(*) OVER (PARTITION BY last_mon) AS cohort_size,
    last_mon IN {CUTOFFS} AS scored,
    CASE WHEN last_mon IN {CUTOFFS} THEN last_day(last_mon + INTERVAL 1 MONTH) END AS predicted_mon
FROM (SELECT client_id, max(mon::DATE) AS last_mon FROM target_test GROUP BY client_id)
"""

CLIENT_FOLDS = f"""
SELECT *, count(*) OVER (PARTITION BY fold) AS group_size
FROM (
    SELECT *, {HOLDOUT} AS holdout, CASE WHEN {HOLDOUT} THEN client_id[1]::INT END AS fold
    FROM {ROSTER}
)
"""

TABULAR_SPINE = f"""
SELECT {SNAPSHOT_ID} AS id, population, client_id, cutoff, labelled,
    CASE WHEN labelled THEN client_id[1]::INT END AS fold, {FLAG_LIST}
FROM {CANDIDATES} SEMI JOIN {WITH_HISTORY} USING (population, client_id, cutoff)
WHERE NOT labelled OR {HOLDOUT}
"""

SEQUENCE_SPINE = f"""
SELECT {SNAPSHOT_ID} AS id, population, client_id, cutoff,
    CASE WHEN NOT labelled THEN 'test' WHEN {HOLDOUT} THEN 'val' ELSE 'train' END AS split,
    {LABEL_VECTOR} AS target, count(*) AS event_count, least(count(*), 4096) AS kept_count
FROM {CANDIDATES} JOIN {VISIBLE_TRANSACTIONS} USING (population, client_id, cutoff)
GROUP BY ALL
"""

SNAPSHOT_AUDIT = f"""
WITH kinds (population, labelled) AS (VALUES ('train', true), ('test', true), ('test', false)),
grid AS (
    SELECT unnest(['tabular', 'sequence']) AS "sample", population, cutoff, labelled
    FROM kinds JOIN {CUTOFFS} ON population = 'train' OR NOT labelled OR cutoff < DATE '2022-12-31'
),
members AS (
    SELECT 'tabular' AS "sample", population, cutoff, labelled, client_id FROM ({TABULAR_SPINE})
    UNION ALL
    SELECT 'sequence', population, cutoff, split <> 'test', client_id FROM ({SEQUENCE_SPINE})
)
SELECT "sample", population, cutoff, labelled, count(DISTINCT client_id) AS client_count
FROM grid LEFT JOIN members USING ("sample", population, cutoff, labelled)
GROUP BY ALL
"""

SLICE_ANCHORS = f"""
WITH slices AS (SELECT unnest(['train', 'test']) AS population, cutoff FROM {CUTOFFS}),
months AS (
    SELECT population, cutoff, max(mon) AS anchor_mon
    FROM {PANEL} JOIN {CUTOFFS} ON mon <= cutoff GROUP BY ALL
)
SELECT population, cutoff, count(event_time) AS trx_count, max(event_time) AS anchor_time,
    min({AGE}) AS anchor_age, anchor_mon
FROM slices
LEFT JOIN months USING (population, cutoff)
LEFT JOIN {VISIBLE_TRANSACTIONS} USING (population, cutoff)
GROUP BY ALL
"""

LABEL_MONTH_CHECK = f"""
WITH calendar AS (
    SELECT mon::DATE AS positional_mon, row_number() OVER (ORDER BY mon) AS month_number
    FROM target_train GROUP BY mon
),
months AS (
    SELECT last_day(event_time) AS event_month, count(*) AS trx_count,
        month(event_time)::INT AS month_number
    FROM {TRANSACTIONS} GROUP BY ALL
)
SELECT months.*, positional_mon, last_day(event_month + INTERVAL 1 MONTH) AS next_mon,
    positional_mon IS NOT DISTINCT FROM next_mon AS agrees
FROM months LEFT JOIN calendar USING (month_number)
"""

LABELLED_DIALOGS = f"""
SELECT dialogs.*, {FLAG_LIST}, target_1 IS NOT NULL AND NOT {HOLDOUT} AS is_training
FROM (SELECT *, last_day(event_time + INTERVAL 1 MONTH) AS label_mon FROM {DIALOGS}) AS dialogs
LEFT JOIN (SELECT *, mon AS label_mon FROM {PANEL}) USING (client_id, label_mon)
"""

SOURCE_COVERAGE = f"""
SELECT *, count(*) AS client_count,
    count(*) / sum(count(*)) OVER (PARTITION BY population, cutoff) AS share
FROM (
    SELECT population, cutoff,
        EXISTS (
            FROM {TRANSACTIONS} AS e WHERE e.population = s.population
            AND e.client_id = s.client_id AND e.event_time::DATE <= s.cutoff
        ) AS has_trx,
        EXISTS (
            FROM {PINGS} AS e WHERE e.population = s.population AND e.geohash_4 IS NOT NULL
            AND e.client_id = s.client_id AND e.event_time::DATE <= s.cutoff
        ) AS has_geo,
        EXISTS (
            FROM {DIALOGS} AS e WHERE e.client_id = s.client_id AND e.event_time::DATE <= s.cutoff
        ) AS has_dial
    FROM {WITH_HISTORY} AS s
)
GROUP BY population, cutoff, has_trx, has_geo, has_dial
"""
