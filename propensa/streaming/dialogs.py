"""Streaming jobs that score dialogs on arrival and label them once next month's flags arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from propensa.columns import TARGETS
from propensa.functions.flags import has_labels
from propensa.models.dialog import fit_dialog_models, score_dialogs
from propensa.models.ensemble import Ensemble
from propensa.operators.dialogs import LABEL_KEY, with_label_month
from propensa.operators.skew import LookupTable
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.files import is_complete
from propensa.sources.schemas import DIALOG_SCORE_SCHEMA
from propensa.sources.versioned import AppendTable
from propensa.sources.workspace import checkpoint, resolve_output_dir
from propensa.streaming.arrivals import (
    RETAINED_BATCHES,
    StreamingExtracts,
    run_available_now,
    run_foreach_batch,
)

_DIALOG_COLUMNS = ["client_id", "event_time", "embedding", "label_mon"]


def stream_dialog_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the four log-odds scores of each new dialog to a stored table.

    The first run fits the models on the available data and saves them; later runs reuse them.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = f"{base_dir}/dialog_models"
    path = f"{base_dir}/current_dialog_scores"
    if not is_complete(spark, model_path):
        fit_dialog_models(Extracts(spark, input_dir), settings).save(spark, model_path)

    scores = score_dialogs(
        StreamingExtracts(spark, input_dir).dialogs, Ensemble.load(spark, model_path)
    )
    run_available_now(scores.writeStream.format("parquet").option("path", path), path)
    return spark.read.schema(DIALOG_SCORE_SCHEMA).parquet(path)


def stream_labelled_dialogs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each dialog to the training table once it and its next month's flags have arrived.

    Either side can be arbitrarily late. A stream-stream join would keep every embedding in state
    indefinitely, with a hot client's all in one task, so pending rows are buffered in Parquet.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/labelled_dialogs"
    extracts = StreamingExtracts(spark, input_dir)
    dialogs = with_label_month(extracts.dialogs).select(_DIALOG_COLUMNS)
    flags = extracts.flags.withColumnRenamed("mon", "label_mon").select(
        *LABEL_KEY, *TARGETS
    )
    combined = dialogs.unionByName(flags, allowMissingColumns=True)
    run_foreach_batch(
        combined.writeStream, make_dialog_batch_handler(spark, path), path
    )
    return AppendTable(spark, path).read()


def make_dialog_batch_handler(
    spark: SparkSession, path: str
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that writes the training table and its state tables."""
    make_table = partial(AppendTable, spark, retain=RETAINED_BATCHES)
    state_tables = (
        make_table(f"{path}_{name}", by="label_mon") for name in ("flags", "waiting")
    )
    return partial(_join_batch_with_labels, make_table(path), *state_tables)


def _join_batch_with_labels(
    labelled: AppendTable,
    seen: AppendTable,
    waiting: AppendTable,
    arrived: DataFrame,
    batch: int,
) -> None:
    """Join new dialogs with all flags received so far, and pending dialogs with the new flags.

    Both state tables are partitioned by month. A batch reads flags only for its own months, and
    pending dialogs only for months with new flags, overwriting those with the still unmatched rows.
    """
    flags = new_flags = (
        arrived.filter(has_labels()).select(*LABEL_KEY, *TARGETS).distinct()
    )
    dialogs = arrived.filter(~has_labels()).select(_DIALOG_COLUMNS)
    updated_months = []
    if seen.latest(before=batch) is not None:
        batch_keys = LookupTable(arrived.select(LABEL_KEY).distinct(), LABEL_KEY)
        existing_flags = checkpoint(
            batch_keys.join(
                seen.read(batch, _collect_label_months(batch_keys.table)), "left_semi"
            )
        )
        new_flags = checkpoint(new_flags.join(existing_flags, LABEL_KEY, "left_anti"))
        flags = new_flags.unionByName(existing_flags)
        updated_months = _collect_label_months(new_flags)
        dialogs = dialogs.unionByName(waiting.read(batch, updated_months))

    joined = LookupTable(flags, LABEL_KEY).join(dialogs, "left")
    unmatched = joined.filter(~has_labels()).select(_DIALOG_COLUMNS)
    labelled.append(
        joined.filter(has_labels()).select(*_DIALOG_COLUMNS, *TARGETS), batch
    )
    waiting.append(
        unmatched.hint("rebalance", "label_mon"), batch, replacing=updated_months
    )
    seen.append(new_flags.hint("rebalance", "label_mon"), batch)


def _collect_label_months(df: DataFrame) -> list[date]:
    return df.agg(collect_set("label_mon")).first()[0]
