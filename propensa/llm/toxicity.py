"""Score toxicity with a support vector machine (SVM) and a subsequence string kernel.

The Nystrom method approximates the sentence kernel with explicit features over landmarks: the
character n-grams most associated with toxic rows, whether or not they are words. Long sentences are
scored as overlapping passages, so texts do not need whitespace or punctuation.

Labels may apply to sentences or whole documents. Every sentence of a clean text is clean, and a
toxic text has at least one toxic sentence. Training therefore alternates between two steps (Andrews
et al., "Support vector machines for multiple-instance learning"): Spark finds the highest-scoring
sentence of each labelled text, then the SVM is fitted to these sentences using their texts' labels.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from propensa.llm.arrays import (
    code_points,
    offsets_to_segment_ids,
    packed,
    concat_ranges,
    segment_sums,
    sort_and_group_hashes,
    text_batches,
    text_slices,
    to_numpy,
)
from propensa.llm.frames import (
    broadcast_model,
    stage,
    sanitize_utf8,
    with_struct_fields,
)
from propensa.llm.string_kernel import (
    Landmarks,
    Matches,
    Passages,
    SubsequenceKernel,
    split_sentences,
)
from propensa.llm.words import combine_hashes

_SLICE_BYTES = 2**20
_SENTENCES_PER_BATCH = 1024
_DEFAULT_CALIBRATION = (1.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Up to ``rows_per_class`` rows of each class are sampled by hash.

    Each of the ``passes`` collects one passage per row, of at most twice ``stride`` characters.
    ``landmarks`` caps the landmark count. ``cost`` weighs squared hinge loss against the margin.
    """

    rows_per_class: int = 3000
    landmarks: int = 512
    stride: int = 32
    passes: int = 3
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A passage's margin is its landmark kernel values dot ``coefficients``, minus 1.

    The intercept is fixed at -1, so a passage unlike any landmark is clean for any training data.
    A text's log-odds are the dot product of its :func:`_calibration_features` and ``calibration``.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    stride: int
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION

    def margins(self, texts: pa.Array) -> tuple[Passages, np.ndarray]:
        passages = Passages(split_sentences(texts), self.stride)
        matches = self.landmarks.matches(passages.sentences)
        return passages, passages.sums(matches, self.shares(matches)) - 1

    def shares(self, matches: Matches) -> np.ndarray:
        """Return each subsequence match's contribution to the margin."""
        weights = self.landmarks.subsequence_weights(self.coefficients)
        return matches.weights * weights[matches.subsequences]

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for text_slice in text_slices(texts, _SLICE_BYTES):
            passages, margins = self.margins(texts[text_slice])
            features = _calibration_features(margins, passages.offsets)
            scores[text_slice][np.diff(passages.offsets) > 0] = _sigmoid(
                features @ self.calibration
            )
        return scores


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Join a training-sized label sample to documents on ``doc_id``; return ``text`` and ``toxic``.

    The ids are sampled first and broadcast to avoid shuffling the corpus.
    """
    keyed = labels.selectExpr(
        "doc_id", "int(toxic) AS toxic", "xxhash64(doc_id) AS key"
    )
    sampled_labels = _limit_per_class(keyed, config.rows_per_class)
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity_model(
    labelled: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``text`` and ``toxic`` (0, 1 or boolean) columns.

    Rows with any other label or a null text are ignored, and duplicates count once. Words and
    sentences may have any length. Without toxic examples, the model classifies every text as clean.
    """
    df = labelled.select(
        sanitize_utf8().alias("text"), col("toxic").cast("int").alias("toxic")
    )
    sample = _sample_per_class(df.filter("text IS NOT NULL"), config.rows_per_class)
    fragments = _top_toxic_fragments(sample, config.kernel.length + 1, config.landmarks)
    landmarks = Landmarks(fragments, config.kernel)
    if not fragments:
        return ToxicityModel(landmarks, np.zeros(0), config.stride)
    model = _fit_kernel_svm(set(fragments), set(), landmarks, config)

    clean: set[str] = set()
    for _ in range(config.passes):
        top_passages = (
            _most_toxic_passages(sample, model).select("toxic", "passage").collect()
        )
        clean |= {passage for label, passage in top_passages if not label}
        toxic = {passage for label, passage in top_passages if label}
        toxic |= _augment_toxic_passages(sorted(toxic), model, config.seed)
        model = _fit_kernel_svm(toxic, clean, landmarks, config)

    scored = sorted(_most_toxic_passages(sample, model).drop("passage").collect())
    features = np.reshape(
        [row.evidence for row in scored], (-1, len(_DEFAULT_CALIBRATION))
    )
    return replace(
        model, calibration=_calibrate(features, np.array([row.toxic for row in scored]))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to every row.

    The score covers every sentence and depends only on the text. Null texts and texts without words
    score 0. Other columns pass through, including nulls and duplicate rows, unless they share a
    name with a new column. Empty input gives an empty result. No shuffle is needed, and the
    training config bounds the model's size.
    """
    model_broadcast = broadcast_model(docs, model)
    field_names = ["score", "predicted"]

    @arrow_udf("score double, predicted int")
    def score(texts: pa.Array) -> pa.Array:
        scores = model_broadcast.value.scores(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], field_names
        )

    return with_struct_fields(docs, score(sanitize_utf8()), field_names)


def _sample_per_class(df: DataFrame, rows_per_class: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each class, sorting only the hashes."""
    keyed = stage(
        df.filter("toxic IN (0, 1)").withColumn("key", xxhash64("toxic", "text"))
    )
    sampled_keys = _limit_per_class(keyed.drop("text"), rows_per_class)
    # The sample is small but is scanned several times, so repartition it across all cores.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return stage(
        keyed.join(sampled_keys, ["key", "toxic"])
        .drop("key")
        .distinct()
        .repartition(n_partitions)
    )


def _limit_per_class(df: DataFrame, limit: int) -> DataFrame:
    """Return each class's first ``limit`` distinct rows by ``key``, with a broadcast hint."""
    class_dfs = (df.filter(col("toxic") == label).distinct() for label in (0, 1))
    clean, toxic = (class_df.orderBy("key").limit(limit) for class_df in class_dfs)
    return broadcast(clean.union(toxic))


def _top_toxic_fragments(sample: DataFrame, length: int, limit: int) -> list[str]:
    """Return the top character n-grams by the Wilson lower bound of their texts' toxic rate."""

    def count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            sentences, text_offsets = split_sentences(batch["text"])
            chars, offsets = code_points(sentences)
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            starts = concat_ranges(offsets[:-1], counts)
            text_ids = offsets_to_segment_ids(text_offsets).repeat(counts)
            hashes = np.zeros(len(starts), np.uint64)
            for step in range(length):
                hashes = combine_hashes(hashes, chars[starts + step])

            order, group_offsets = sort_and_group_hashes(hashes)
            text_ids = text_ids[order]
            first_in_text = np.diff(text_ids, prepend=-1) != 0
            first_in_text[group_offsets[:-1]] = True
            fragment_chars = chars[
                starts[order[group_offsets[:-1]], None] + np.arange(length)
            ].ravel()
            columns = {
                "fragment": packed(
                    fragment_chars, np.arange(len(group_offsets)) * length
                ),
                "hits": segment_sums(
                    first_in_text * to_numpy(batch["toxic"])[text_ids],
                    group_offsets,
                    np.int64,
                ),
                "n": segment_sums(first_in_text, group_offsets, np.int64),
            }
            yield pa.record_batch(columns)

    partial_counts = sample.mapInArrow(
        count_fragments, "fragment binary, hits long, n long"
    )
    totals = partial_counts.groupBy("fragment").agg(
        F.sum("hits").alias("hits"), F.sum("n").alias("n")
    )
    lower_bound = expr("(hits + 2 - 2 * sqrt(hits * (n - hits) / n + 1)) / (n + 4)")
    ranked = (
        totals.filter("2 * hits > n")
        .orderBy(lower_bound.desc(), "fragment")
        .take(limit)
    )
    # Correct for multiple testing: among millions of fragments, many look toxic by chance.
    base_rate, n_tests = sample.selectExpr("avg(toxic)", "sum(length(text))").first()
    log_ratios = [_log_likelihood_ratio(row.hits, row.n, base_rate) for row in ranked]
    threshold = min(math.log(n_tests or 1), max(log_ratios, default=0))
    selected = (
        row.fragment
        for row, log_ratio in zip(ranked, log_ratios)
        if log_ratio >= threshold
    )
    return [fragment.decode("utf-32-le") for fragment in selected]


def _log_likelihood_ratio(hits: int, n: int, base_rate: float) -> float:
    """Return the binomial log-likelihood ratio of ``hits / n`` against ``base_rate``, in nats."""
    outcomes = (hits, base_rate), (n - hits, 1 - base_rate)
    return sum(count * math.log(count / n / prob) for count, prob in outcomes if count)


def _most_toxic_passages(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``toxic``, ``evidence`` and the top-scoring ``passage`` for each text with words."""
    model_broadcast = broadcast_model(sample, model)

    def select_top_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SLICE_BYTES):
            passages, margins = model_broadcast.value.margins(batch["text"])
            text_ranges = pairwise(np.unique(passages.offsets))
            top_passages = [
                passages.string(start + margins[start:end].argmax())
                for start, end in text_ranges
            ]
            features = list(_calibration_features(margins, passages.offsets))
            columns = {
                "toxic": batch["toxic"].filter(np.diff(passages.offsets) > 0),
                "evidence": pa.array(features, pa.list_(pa.float64())),
                "passage": pa.array(top_passages, pa.string()),
            }
            yield pa.record_batch(columns)

    return sample.mapInArrow(
        select_top_passages, "toxic int, evidence array<double>, passage string"
    )


def _augment_toxic_passages(
    passages: list[str], model: ToxicityModel, seed: int
) -> set[str]:
    """Create two variants per passage by inserting a letter or a space into its strongest match."""
    matches = model.landmarks.matches(pa.array(passages, pa.string()))
    top_matches = {
        matches.strings[i]: i for i in np.argsort(model.shares(matches), kind="stable")
    }
    rng, examples = random.Random(seed), set()
    for passage_idx, match_idx in sorted(top_matches.items()):
        for char in (rng.choice(string.ascii_lowercase), " "):
            position = rng.randint(
                matches.firsts[match_idx] + 1, matches.lasts[match_idx]
            )
            examples.add(
                passages[passage_idx][:position]
                + char
                + passages[passage_idx][position:]
            )
    return examples


def nystrom_features(
    strings: list[str], landmarks: Landmarks
) -> tuple[np.ndarray, np.ndarray]:
    """Return kernel features whitened by the landmark Gram matrix, and the whitening matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.similarities(pa.array(landmarks.strings))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.empty((len(strings), whitening.shape[1]), np.float32)
    for start in range(0, len(strings), _SENTENCES_PER_BATCH):
        batch_slice = slice(start, start + _SENTENCES_PER_BATCH)
        features[batch_slice] = (
            landmarks.similarities(pa.array(strings[batch_slice])) @ whitening
        )
    return features, whitening


def _fit_kernel_svm(
    toxic: set[str],
    clean: set[str],
    landmarks: Landmarks,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    features, whitening = nystrom_features(sorted(toxic) + sorted(clean), landmarks)
    labels = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    weights = _solve_svm(features, labels, config.cost)
    return ToxicityModel(landmarks, whitening @ weights, config.stride)


def _solve_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the squared hinge loss with Keerthi and DeCoste's finite Newton method."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights.astype(np.float32) - 1), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * (slack(weights) ** 2).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        violating = slack(weights) > 0
        support = features[violating]
        hessian = support.T @ support + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, 2 * support[labels[violating] > 0].sum(axis=0))
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(best_weights) >= objective(weights) * (1 - 1e-5):
            break
        weights = best_weights
    return weights


def _calibration_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the max margin, scaled mean passage score and a bias term per text with sentences.

    The mean prevents one borderline sentence among thousands from flagging a text as toxic.
    """
    bounds = np.unique(offsets)
    max_margins = np.maximum.reduceat(margins, bounds[:-1])
    mean_scores = segment_sums(np.clip((margins + 1) / 2, 0, 1), bounds) / np.diff(
        bounds
    )
    return np.column_stack([max_margins, 10 * mean_scores, np.ones(len(mean_scores))])


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit Platt scaling: logistic regression weakly regularised towards the raw max margin."""
    weights = prior = np.array(_DEFAULT_CALIBRATION)
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        weights = weights - step / max(np.abs(step).max(), 1) / 2
    return tuple(weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
