"""Train and save categorical embeddings for use in any sequence model."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, zip_with

from propensa.jobs.reports import report
from propensa.models.embedding import FieldEmbeddings
from propensa.operators.auc import roc_auc
from propensa.operators.event_sample import encoded_sequences
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.tables import create_literal_df
from propensa.sources.workspace import resolve_output_dir

# Alias codes per event type in the control field. Only the most frequent types are evaluated.
_ALIASES = 4
_GRADED_TYPES = 5


def event_field_embeddings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train embeddings for all event field codes and save them with their encoding.

    Only the 'train' split is used for fitting. A synthetic ``control`` field splits each event type
    into four equivalent codes based on the event's timestamp, so their embeddings should be similar.
    The ``embedding_control`` report gives the AUC of cosine similarity at identifying these aliases.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    sequences, encoding = encoded_sequences(Extracts(spark, input_dir), settings)
    control_codes = zip_with(
        "event_type",
        "event_time",
        lambda code, ts: _ALIASES * code - pmod(ts, _ALIASES),
    )
    train_df = sequences.filter("split = 'train'").withColumn("control", control_codes)

    vocab_sizes = encoding.encoder.dictionary_sizes
    vocab_sizes = vocab_sizes | {
        "control": _ALIASES * (vocab_sizes["event_type"] - 2) + 1
    }
    dims = settings.vector_widths(vocab_sizes)
    embeddings = FieldEmbeddings.fit(
        train_df, vocab_sizes, dims, settings.sequence_model.seed
    )
    encoding.save(f"{base_dir}/code_vectors_encoder")
    embeddings_df = embeddings.save(f"{base_dir}/code_vectors")
    report(_control_auc(embeddings_df), base_dir, "embedding_control")
    return embeddings_df


def _control_auc(embeddings_df: DataFrame) -> DataFrame:
    control_df = embeddings_df.filter(
        f"field = 'control' AND code <= {_ALIASES * _GRADED_TYPES}"
    )
    unit_vectors = [
        ((row.code - 1) // _ALIASES, row.vector / np.linalg.norm(row.vector))
        for row in control_df.filter("train_count > 0").collect()
    ]
    pairs = [
        ("control", float(vec_a @ vec_b), int(type_a == type_b))
        for (type_a, vec_a), (type_b, vec_b) in combinations(unit_vectors, 2)
    ]
    schema = "field string, score double, label int"
    return roc_auc(
        create_literal_df(embeddings_df.sparkSession, pairs, schema), ["field"]
    )
