"""DuckDB subqueries shared by the reference queries.

The reference queries read the raw tables through views of the same name. They hard-code the default
settings and import nothing from the Spark code, so that they validate it independently.
"""

FLAGS = ["target_1", "target_2", "target_3", "target_4"]
FLAG_LIST = ", ".join(FLAGS)
CODES = [
    "event_type",
    "event_subtype",
    "currency",
    "src_type11",
    "src_type12",
    "dst_type11",
    "dst_type12",
    "src_type21",
    "src_type22",
    "src_type31",
    "src_type32",
]
CODE_LIST = ", ".join(CODES)
CAPPED_CODES = ["src_type12", "dst_type12", "src_type21", "src_type31"]

HOLDOUT = "client_id[1] IN ('0', '1', '2', '3')"
SNAPSHOT_ID = "client_id || '_' || cutoff"
LABEL_VECTOR = f"CASE WHEN target_1 IS NOT NULL THEN [{FLAG_LIST}]::FLOAT[] END"
AGE = "floor((epoch_us(cutoff::TIMESTAMP) - epoch_us(event_time)) / 86400e6)::INT"
UNIX_SECONDS = "floor(epoch_us(event_time) / 1e6)::BIGINT"

CUTOFFS = (
    "(SELECT unnest(['2022-10-31', '2022-11-30', '2022-12-31']::DATE[]) AS cutoff)"
)

_UNION_TEMPLATE = """(
    SELECT 'train' AS population, * FROM {0}_train UNION ALL SELECT 'test', * FROM {0}_test
)"""
RAW_FLAGS = _UNION_TEMPLATE.format("target")
RAW_TRANSACTIONS = _UNION_TEMPLATE.format("trx")
PINGS = _UNION_TEMPLATE.format("geo")
DIALOGS = _UNION_TEMPLATE.format("dial")

PANEL = f"(SELECT DISTINCT * REPLACE (mon::DATE AS mon) FROM {RAW_FLAGS})"
ROSTER = f"(SELECT DISTINCT population, client_id FROM {RAW_FLAGS})"
NEXT_FLAGS = f"""(
    SELECT population, client_id, last_day(mon - INTERVAL 1 MONTH) AS cutoff, {FLAG_LIST}
    FROM {PANEL}
)"""

TRANSACTIONS = f"""(
    SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM {RAW_TRANSACTIONS}
)"""
KNOWN_TRANSACTIONS = (
    f"(FROM {TRANSACTIONS} SEMI JOIN {ROSTER} USING (population, client_id))"
)
VISIBLE_TRANSACTIONS = (
    f"(FROM {KNOWN_TRANSACTIONS} JOIN {CUTOFFS} ON event_time::DATE <= cutoff)"
)

# ROC AUC per {keys} of the table {scored}, computed by counting the negatives below each score.
AUC = """(
    SELECT {keys}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
        sum(pos * (through - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc
    FROM (
        SELECT {keys}, sum(label) AS pos, sum(1 - label) AS neg,
            sum(sum(1 - label)) OVER (PARTITION BY {keys} ORDER BY score) AS through
        FROM {scored} WHERE score IS NOT NULL GROUP BY {keys}, score
    )
    GROUP BY ALL
)"""
