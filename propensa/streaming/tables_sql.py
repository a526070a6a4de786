"""DuckDB reference queries for each streaming table's contents after all files are processed."""

from propensa.plans.common_sql import FLAG_LIST, FLAGS, KNOWN_TRANSACTIONS, PANEL
from propensa.plans.encoding_sql import FIRST_PINGS
from propensa.plans.features_sql import TRANSACTION_ACTIVITY_FEATURES
from propensa.plans.loading_sql import GEO_DAILY_COUNTS
from propensa.plans.sequences_sql import CLIENT_EVENT_SEQUENCES
from propensa.plans.snapshots_sql import LABELLED_DIALOGS

STREAM_GEO_DAILY_COUNTS = GEO_DAILY_COUNTS

STREAM_MONTHLY_FIRST_CELL = FIRST_PINGS

STREAM_RECENT_SEQUENCES = CLIENT_EVENT_SEQUENCES

STREAM_TRANSACTION_ACTIVITY = f"""
SELECT population, client_id, cutoff, trx_cnt, trx_nunique_dt, trx_since_last, trx_amount_mean
FROM ({TRANSACTION_ACTIVITY_FEATURES})
"""

STREAM_AMOUNTS_BY_TYPE = f"""
SELECT population, client_id, event_type, count(*) AS row_count, count(amount) AS amount_count,
    coalesce(sum(amount), 0) AS amount_sum, avg(amount) AS amount_mean,
    min(amount) AS amount_min, max(amount) AS amount_max
FROM {KNOWN_TRANSACTIONS} WHERE event_type IS NOT NULL
GROUP BY ALL
"""

STREAM_LABEL_HISTORY = f"""
SELECT population, client_id, count(*) AS month_count, max(mon) AS last_mon,
    {", ".join(f"avg({flag}) AS {flag}_mean" for flag in FLAGS)},
    {", ".join(f"max(mon) FILTER ({flag} = 1) AS {flag}_last_mon" for flag in FLAGS)}
FROM {PANEL} GROUP BY ALL
"""

STREAM_LABELLED_DIALOGS = f"""
SELECT client_id, event_time, embedding, label_mon, {FLAG_LIST}
FROM ({LABELLED_DIALOGS}) WHERE target_1 IS NOT NULL
"""
