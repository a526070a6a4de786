"""Queries that fit and apply the cardinality caps, bins and dictionaries used to encode events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit

from propensa.columns import (
    BINNED_FIELDS,
    CAPPED_FIELDS,
    CLIENT_KEYS,
    CODE_FIELDS,
    OTHER_TOP_CELL,
    POPULATIONS,
    PRODUCTS,
    SNAPSHOT_KEYS,
    TARGETS,
)
from propensa.functions.numeric import share
from propensa.operators.categories import (
    cap_fields,
    fit_top_values,
    top_values,
    value_counts,
)
from propensa.operators.encoding import EventEncoder
from propensa.operators.event_sample import (
    fit_code_caps,
    fit_event_encoder,
    snapshot_events,
    snapshot_transactions,
)
from propensa.operators.geo import (
    first_cells,
    location_features,
    modal_cells,
    with_capped_cell,
)
from propensa.operators.quantiles import bin_table, exact_edges
from propensa.operators.skew import small_splits
from propensa.operators.snapshots import filter_known_events, tabular_snapshots
from propensa.operators.target_encoding import TargetEncoder, TargetEncoding
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import move_keys_first, overwrite_table
from propensa.sources.workspace import checkpoint, resolve_output_dir


def code_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each code value in train and test to detect rare values, unseen values and drift."""
    extracts = Extracts(spark, input_dir)
    transactions = filter_known_events(extracts.transactions, extracts.roster)
    pivot_exprs = [
        f"sum(if(population = '{p}', row_count, 0)) AS {p}_count" for p in POPULATIONS
    ]
    counts = (
        value_counts(transactions, CODE_FIELDS, by=["population"])
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(*map(expr, pivot_exprs))
    )
    totals = counts.groupBy("field").agg(
        *[F.sum(f"{p}_count").alias(p) for p in POPULATIONS]
    )
    shares = [share(f"{p}_count", p).alias(f"{p}_share") for p in POPULATIONS]
    return counts.join(broadcast(totals), "field").select(*counts.columns, *shares)


def top_code_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the most frequent train values of the high-cardinality codes, with their coverage."""
    train = Extracts(spark, input_dir, ["train"])
    counts = checkpoint(
        value_counts(
            filter_known_events(train.transactions, train.roster), CAPPED_FIELDS
        )
    )
    totals = counts.groupBy("field").agg(F.sum("row_count").alias("rows"))
    running_sum = F.sum("row_count").over(Window.partitionBy("field").orderBy("rank"))
    top_codes = (
        top_values(counts, settings.top_codes)
        .join(broadcast(totals), "field")
        .select(
            "field",
            "rank",
            "value",
            "row_count",
            share(running_sum, "rows").alias("coverage"),
        )
    )
    return overwrite_table(
        top_codes, f"{resolve_output_dir(spark, output_dir)}/top_codes"
    )


def capped_transactions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cap the high-cardinality codes, replacing values outside the train top-k with a sentinel."""
    extracts = Extracts(spark, input_dir)
    transactions = filter_known_events(extracts.transactions, extracts.roster)
    capped = cap_fields(transactions, fit_code_caps(transactions, settings))
    return move_keys_first(capped.select(*CLIENT_KEYS, "event_time", *CAPPED_FIELDS))


def monthly_first_cell(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cell of each client's first ping per month, both raw and capped to the top-k."""
    cells = first_cells(Extracts(spark, input_dir).pings).drop("first_time")
    return with_capped_cell(cells, settings.top_codes)


def monthly_modal_cell(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's most visited cell per month, both raw and capped to the top-k."""
    return with_capped_cell(
        modal_cells(Extracts(spark, input_dir).pings), settings.top_codes
    )


def quantile_bins(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact equal-frequency bins of amount and age over all snapshots, with row counts."""
    events = snapshot_transactions(Extracts(spark, input_dir), settings)
    counts = checkpoint(value_counts(events, BINNED_FIELDS))
    return bin_table(counts, exact_edges(counts, settings.quantiles))


def field_dictionaries(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the frequency-rank dictionary for each input field of the sequence model."""
    events = snapshot_events(Extracts(spark, input_dir), settings)
    with small_splits(spark):
        return fit_event_encoder(events, settings).dictionary


def encode_new_transactions(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save an encoder on train only, then reload it to encode the test transactions."""
    fields = ["amount", *CODE_FIELDS]
    path = f"{resolve_output_dir(spark, model_dir)}/transaction_encoder"
    train_df = Extracts(spark, input_dir, ["train"]).transactions
    EventEncoder.fit(train_df, fields, ["amount"], settings.quantiles).save(path)

    test_df = Extracts(spark, input_dir, ["test"]).transactions
    return (
        EventEncoder.load(spark, path)
        .encode(test_df)
        .select("client_id", "event_time", *fields)
    )


def geo_top_target_encoding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Target-encode each snapshot's most visited cell as four product rates, without leakage.

    Each client fold has a ``fit`` that trains on the other folds and encodes all labelled
    snapshots; the 'all' fit trains on every labelled snapshot and also encodes the scoring set.
    Training rows are encoded from the preceding rows, ordered by cutoff and client. The top cells
    and per-fit totals are saved, and all other rows are encoded with the reloaded encoder.
    """
    extracts = Extracts(spark, input_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/cell_encoder"
    cells = location_features(extracts.pings, settings.cutoffs).select(
        *SNAPSHOT_KEYS, "geo_top"
    )
    snapshots = tabular_snapshots(extracts.panel, settings)
    snapshots = checkpoint(snapshots.join(cells, SNAPSHOT_KEYS, "left"))
    top_cells = fit_top_values(snapshots, ["geo_top"], settings.top_cells)["geo_top"]
    rate_to_label = {
        f"geo_rate_{product}": label for product, label in zip(PRODUCTS, TARGETS)
    }
    encoding = TargetEncoding(
        "geo_top",
        top_cells,
        OTHER_TOP_CELL,
        rate_to_label,
        by=["fit"],
        prior=settings.cell_prior,
    )

    per_fit_df = (
        snapshots.withColumn("fit", explode(lit([*map(str, settings.folds), "all"])))
        .filter("labelled OR fit = 'all'")
        .withColumn("is_training", expr("labelled AND fit <> string(fold)"))
    )
    train_df = per_fit_df.filter("is_training")
    encoding.fit(train_df).save(path)
    non_train_df = TargetEncoder.load(spark, path).encode(
        per_fit_df.filter("NOT is_training")
    )
    encoded = encoding.encode_in_order(train_df, ["cutoff", "client_id"]).unionByName(
        non_train_df
    )
    return encoded.select(
        "fit", "id", "is_training", "geo_top", "peer_count", *rate_to_label
    )
