"""Column names shared by the whole library."""

POPULATIONS = ("train", "test")

# Grouping, join and sort keys. client_id comes first because Spark sorts on a prefix of the first
# key and falls back to full row comparisons when prefixes tie.
CLIENT_KEYS = ["client_id", "population"]
SNAPSHOT_KEYS = [*CLIENT_KEYS, "cutoff"]

PRODUCTS = (1, 2, 3, 4)
TARGETS = [f"target_{product}" for product in PRODUCTS]
DIALOG_SCORES = [f"dial_pred_{product}" for product in PRODUCTS]
ROUND_SCORES = [f"out_{product - 1:04d}" for product in PRODUCTS]
SEQUENCE_SCORES = [f"nn{product}" for product in PRODUCTS]

# Categorical transaction columns, in extract schema order.
CODE_FIELDS = [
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

# High-cardinality columns, capped to their most frequent values.
CAPPED_FIELDS = ["src_type12", "dst_type12", "src_type21", "src_type31"]

# Per-event input features of the sequence model, and the subset that is binned first.
SEQUENCE_FIELDS = [
    "amount",
    *CODE_FIELDS,
    "weekday",
    "hour",
    "hist_target",
    "dt",
    "till_dt",
    "geohash_4",
]
BINNED_FIELDS = ["amount", "till_dt"]

# Sentinels for rare or missing values in event codes and in a client's most visited geo cell.
OTHER_CODE = -999999
OTHER_TOP_CELL = -1
