"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from propensa.llm.arrays import code_points, segment_sums, text_slices, to_numpy
from propensa.llm.frames import broadcast_model, sanitize_utf8, with_struct_fields

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix (four bytes each).
_MAX_MATRIX_CELLS = 2**25
_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 2**19
# Knuth's multiplier for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 17

    def sparse_parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size sparse matrices that sum to the batch's text-by-feature count matrix.

        Each matrix is a pair of n-gram feature indices and per-text offsets into those indices.
        """
        chars, offsets = _normalize_texts(texts)
        for start in range(0, len(chars), _SLICE_BYTES):
            chunk_offsets = offsets.clip(start, start + _SLICE_BYTES) - start
            remaining = np.repeat(
                offsets[1:] - start, np.diff(chunk_offsets)
            ) - np.arange(chunk_offsets[-1])
            hashes = np.zeros(len(remaining), np.uint32)
            for shift in range(self.longest):
                hashes ^= hashes >> 15
                next_chars = chars[start + shift : start + shift + len(remaining)]
                hashes[: len(next_chars)] += next_chars
                hashes *= _HASH_MULTIPLIER
                in_bounds = remaining > shift
                features = (hashes[in_bounds] >> (32 - self.bits)).astype(np.intp)
                yield features, chunk_offsets - np.searchsorted(
                    np.flatnonzero(~in_bounds), chunk_offsets
                )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces.

    Return the code points and per-text offsets. Texts without letters become empty.
    """
    codes, offsets = code_points(
        pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    )
    char_map = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(char_map):
        char_map[code] = ord(chr(code).lower()[0] if chr(code).isalpha() else " ")
    chars = char_map[codes]
    is_space = chars == ord(" ")
    drop_mask = is_space & np.roll(is_space, 1)
    drop_mask[offsets[:-1]] = np.logical_and.reduceat(is_space, offsets[:-1])
    return chars[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters, with languages sorted by name.

    Arrays are indexed as ``log_likelihoods[language, feature]`` and ``log_priors[language]``.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    hashing: NgramHasher

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language for each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for chunk in text_slices(texts, _SLICE_BYTES) if self.languages else ():
            log_joint = np.tile(self.log_priors, (len(scores[chunk]), 1))
            has_letters = False
            for features, offsets in self.hashing.sparse_parts(texts[chunk]):
                has_letters |= np.diff(offsets) > 0
                for language_scores, weights in zip(log_joint.T, self.log_likelihoods):
                    language_scores += segment_sums(weights.take(features), offsets)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
            labels[chunk] = np.where(has_letters, predictions, UNDETERMINED)
            scores[chunk] = posterior * has_letters
        return labels, scores


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on full-text n-gram counts per ``lang``, adding ``smoothing`` to every count.

    Rows with a null ``lang``, null text or no letters are ignored. Rows are not deduplicated.
    Raises ``ValueError`` if there are more languages than fit in the broadcast matrix.
    """
    train_df = docs.select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8().alias("text")
    )
    train_df = train_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    num_features = 2**hasher.bits
    max_languages = _MAX_MATRIX_CELLS // num_features
    language_counts = dict(
        sorted(train_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"{hasher.bits} hash bits allow {max_languages} languages; choose fewer bits"
        )
    languages = list(language_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_features, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in text_slices(texts, _SLICE_BYTES):
                    for features, _ in hasher.sparse_parts(texts[chunk]):
                        totals[language] += np.bincount(
                            features, minlength=num_features
                        )
        for language, feature_counts in totals.items():
            nonzero_indices = np.flatnonzero(feature_counts)
            row_offset = languages.index(language) * num_features
            yield pa.record_batch(
                {
                    "cell": row_offset + nonzero_indices,
                    "n": feature_counts[nonzero_indices],
                }
            )

    partial_counts_df = train_df.mapInArrow(count_ngrams, "cell long, n long")
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), num_features), smoothing)
    counts.flat[to_numpy(cell_counts["cell"])] += to_numpy(cell_counts["n"])
    doc_counts = np.array(list(language_counts.values()), float)
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods, hasher
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score`` to each row, based only on the full text.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by ascending language name. Existing columns with the output
    names are replaced; all others are preserved, including nulls and duplicate rows. Empty input
    produces empty output. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs, model)
    output_columns = ["lang_pred", "score"]

    @arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        languages, scores = model_broadcast.value.classify(texts)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], output_columns
        )

    return with_struct_fields(docs, classify(sanitize_utf8()), output_columns)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows classified as a known language with a posterior of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    filtered out.
    """
    if not model.languages:
        return docs.filter(sanitize_utf8().rlike(_LETTER_PATTERN))
    scored_df = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")
