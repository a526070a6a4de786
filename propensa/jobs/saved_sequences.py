"""Train the sequence model once and score later cutoffs with the saved model."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from propensa.columns import ROUND_SCORES
from propensa.jobs.sequence_scoring import train_sequence_model
from propensa.models.embedding import FieldEmbeddings
from propensa.models.sequence import SequenceModel, embed_sequences, with_log_odds
from propensa.operators.event_sample import SequenceEncoding, sequences_at
from propensa.settings import DEFAULTS, Settings
from propensa.sources.extracts import Extracts
from propensa.sources.files import reserve_output_dir, is_complete, mark_finished
from propensa.sources.schemas import InvalidInputError
from propensa.sources.tables import overwrite_table
from propensa.sources.workspace import resolve_output_dir


def fit_and_save_sequences(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Train and save the sequence model with its category caps, bins, vocabularies and embeddings.

    Training uses events through the last cutoff and labels through the following month.
    """
    last_cutoff = settings.last_cutoff
    label_cutoff = (last_cutoff + timedelta(days=32)).replace(day=1) - timedelta(days=1)
    extracts = Extracts(
        spark, input_dir, through=last_cutoff, flags_through=label_cutoff
    )
    model, encoding, embeddings = train_sequence_model(extracts, output_dir, settings)
    path = reserve_output_dir(spark, _model_path(output_dir))
    model.write().overwrite().save(path)
    encoding.save(f"{path}/encoding")
    embeddings.save(f"{path}/embeddings")
    mark_finished(spark, path)


def score_saved_sequences(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    cutoff: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a month-end cutoff with the saved sequence model and write the log-odds.

    Covers every listed client with a transaction on or before the cutoff. ``kept_count`` is the
    number of events passed to the model, and ``unseen_count`` is the number of out-of-vocabulary
    field values in them. A rising out-of-vocabulary rate means the model should be retrained.
    """
    path = _model_path(model_dir)
    if (cutoff + timedelta(days=1)).day != 1:
        raise ValueError(f"the cutoff must be the last day of a month, got {cutoff}")
    if not is_complete(spark, path):
        raise InvalidInputError(f"{path} holds no saved sequence model")
    encoding = SequenceEncoding.load(spark, f"{path}/encoding")
    vocab_sizes = encoding.encoder.dictionary_sizes

    oov_counts = [
        f"size(filter({field}, code -> code = {size - 1}))"
        for field, size in vocab_sizes.items()
    ]
    sequences = sequences_at(Extracts(spark, input_dir), cutoff, encoding).selectExpr(
        "id",
        "bigint(size(event_time)) AS kept_count",
        f"bigint({' + '.join(oov_counts)}) AS unseen_count",
        *vocab_sizes,
    )
    embedded = embed_sequences(
        sequences, FieldEmbeddings.load(spark, f"{path}/embeddings")
    )
    scored = with_log_odds(embedded, SequenceModel.load(path))
    scores = scored.select("id", "kept_count", "unseen_count", *ROUND_SCORES)
    return overwrite_table(
        scores, f"{resolve_output_dir(spark, output_dir)}/sequence_scores_{cutoff}"
    )


def score_new_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on all but the last cutoff, then score the last cutoff with the saved model."""
    base_dir = resolve_output_dir(spark, output_dir)
    train_settings = replace(
        settings, cutoffs=settings.cutoffs[:-1], test_teaches_last=True
    )
    fit_and_save_sequences(spark, input_dir, base_dir, train_settings)
    return score_saved_sequences(
        spark, input_dir, base_dir, settings.last_cutoff, base_dir
    )


def _model_path(base_dir: str) -> str:
    return f"{base_dir}/saved_sequence_model"
