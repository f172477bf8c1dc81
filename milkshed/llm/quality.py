"""Rank documents by quality with a Bradley-Terry model, and filter them at a quantile.

A document's merit (its raw score) is linear in its text features, and one document is preferred to
another with probability ``sigmoid(merit - other merit)``. The weights minimise the logistic loss on
the feature differences of preference pairs. Merits are only defined up to a constant, so the
quality threshold is a quantile of the merits of the whole corpus.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, struct, when

from milkshed.llm.learning import SampleLimits, sample_labelled_texts, minimise, sigmoid
from milkshed.llm.tasks import map_texts, offsets_to_run_ids, make_text_udf
from milkshed.llm.words import hash_strings, mix64, split_words, to_utf8_bytes
from milkshed.sources.scratch import materialize

PAIRS_PER_DOCUMENT = 16
L2_PENALTY = 1e-5
# Bin width of the merit histogram, which makes quantiles exact and cheap at any corpus size.
SCORE_BIN_WIDTH = 0.01

CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    bytes(range(128, 256)),
    *(char.encode() for char in " \n\t" + string.punctuation),
)
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 128
REPEATED_NGRAM_SIZES = (1, 3)
WORD_COUNT_KNOTS = np.log([1, 3, 10, 30, 100, 300, 1000, 10_000])


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def merits(self, texts: pa.Array) -> np.ndarray:
        # Sum per row so that identical texts get identical merits at any position in a batch.
        return (features(texts) * self.weights).sum(axis=1)


@dataclass(frozen=True)
class QualityScores:
    """A fitted ``ranker``, each document's ``doc_id`` and ``merit``, and the merit threshold."""

    ranker: Ranker
    merits: DataFrame
    threshold: float

    def scores(self) -> DataFrame:
        """Add a ``score``: the probability of being preferred to a document at the threshold."""
        return self.merits.withColumn("score", self._score(col("merit")))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score at least 0.5, with all their columns and without a shuffle."""
        return docs.filter(self._score(_build_score_column(self.ranker)) >= 0.5)

    def _score(self, merit: Column) -> Column:
        return 1 / (1 + exp(self.threshold - merit))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    limits: SampleLimits = SampleLimits(),
) -> QualityScores:
    """Train a ranker on ``labels``, where a higher ``label`` is better, and score all ``docs``.

    The bottom ``reject_share`` of the corpus falls below the threshold; ties in merit are never
    split. It defaults to the fraction that best separates label 0 from the higher labels.

    Training uses a sample capped by ``limits``. Null labels are ignored; with fewer than two
    distinct labels, all merits are equal and nothing is rejected. Null text is scored as empty
    text. Each input row produces one output row, regardless of its id or text length. Extra columns
    of any name are ignored, and an empty input gives an empty result.
    """
    ranker = _train_ranker(docs, labels, limits)
    merits = materialize(
        map_texts(
            docs.select("doc_id", "text"),
            lambda texts: [ranker.merits(texts)],
            "merit double",
        )
    )
    return QualityScores(
        ranker, merits, _choose_threshold(merits, labels, reject_share)
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Filter ``docs`` like ``score_quality`` followed by ``keep``, scoring each text only once."""
    merit = _build_score_column(_train_ranker(docs, labels, limits)).alias("merit")
    scored_df = materialize(docs.select("doc_id", merit, struct("*").alias("document")))
    threshold = _choose_threshold(scored_df.drop("document"), labels, reject_share)
    return scored_df.filter(col("merit") >= threshold).select("document.*")


def sample_preference_pairs(labels: np.ndarray) -> np.ndarray:
    """Return (winner, loser) index pairs of each document and random ones with other labels."""
    rng = np.random.default_rng(0)
    pairs = [np.empty((0, 2), np.int64)]
    for label in np.unique(labels) if len(set(labels)) > 1 else ():
        anchors = np.repeat(np.flatnonzero(labels == label), PAIRS_PER_DOCUMENT)
        others = rng.choice(np.flatnonzero(labels != label), len(anchors))
        pairs.append(
            np.where(labels[others] < label, [anchors, others], [others, anchors]).T
        )
    return np.concatenate(pairs)


def fit_ranker(feature_rows: Sequence[np.ndarray], preferences: np.ndarray) -> Ranker:
    """Fit a ranker to (winner, loser) pairs of indices into ``feature_rows``."""
    if not len(preferences):
        return Ranker(np.zeros(1))
    feature_rows, (winners, losers) = (
        np.stack(feature_rows, dtype=np.float64),
        preferences.T,
    )

    def logistic_loss(weights):
        merits = feature_rows @ weights
        margins = merits[winners] - merits[losers]
        residuals = sigmoid(-margins) / len(margins)
        merit_grad = np.bincount(losers, residuals, len(merits)) - np.bincount(
            winners, residuals, len(merits)
        )
        return np.logaddexp(0, -margins).mean(), merit_grad @ feature_rows

    return Ranker(minimise(logistic_loss, np.zeros(feature_rows.shape[1]), L2_PENALTY))


def features(texts: pa.Array) -> np.ndarray:
    """Extract character, word length, hashed word, repetition and word count features in [0, 1]."""
    data, byte_offsets = to_utf8_bytes(texts)
    byte_freqs = _compute_proportions(
        offsets_to_run_ids(byte_offsets), data, len(texts), 256
    )
    char_freqs = [
        byte_freqs[:, list(char_class)].sum(axis=1) for char_class in CHARACTER_CLASSES
    ]

    words = split_words(texts)
    text_idx = offsets_to_run_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    hashes = hash_strings(words.vocabulary)[words.codes]
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), MAX_WORD_LENGTH)[
        words.codes
    ]
    adjacent_repeats = text_idx[1:][
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    ]
    repeats = [
        adjacent_repeats,
        *(_find_repeated_ngrams(hashes, text_idx, n) for n in REPEATED_NGRAM_SIZES),
    ]
    proportions = np.column_stack(
        [
            *char_freqs,
            _compute_proportions(text_idx, lengths - 1, len(texts), MAX_WORD_LENGTH),
            _compute_proportions(
                text_idx,
                (hashes % WORD_BUCKETS).view(np.int64),
                len(texts),
                WORD_BUCKETS,
            )
            / 4,
            *(
                np.bincount(idx, minlength=len(texts)) / np.maximum(word_counts, 1)
                for idx in repeats
            ),
        ]
    )
    knot_distances = np.log(np.maximum(word_counts, 1))[:, None] - WORD_COUNT_KNOTS[:-1]
    return np.hstack(
        [
            np.sqrt(proportions),
            np.clip(knot_distances / np.diff(WORD_COUNT_KNOTS), 0, 1) / 4,
        ]
    )


def _train_ranker(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Ranker:
    features_udf = make_text_udf(
        lambda texts: list(features(texts).astype(np.float32)), "array<float>"
    )
    feature_rows, sample_labels = sample_labelled_texts(
        docs, labels, limits, features_udf
    )
    return fit_ranker(
        feature_rows.to_numpy(zero_copy_only=False),
        sample_preference_pairs(sample_labels),
    )


def _build_score_column(ranker: Ranker) -> Column:
    return make_text_udf(ranker.merits, "double")("text")


def _choose_threshold(
    merits: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    bins, counts = _build_histogram(merits, F.count("*"))
    if reject_share is None:
        reject_share = counts[bins < _find_best_threshold(merits, labels)].sum() / max(
            counts.sum(), 1
        )
    return _histogram_quantile(bins, counts, reject_share)


def _compute_proportions(
    text_idx: np.ndarray, buckets: np.ndarray, n_texts: int, n_buckets: int
) -> np.ndarray:
    counts = np.bincount(
        text_idx * n_buckets + buckets, minlength=n_texts * n_buckets
    ).reshape(n_texts, n_buckets)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _find_repeated_ngrams(
    hashes: np.ndarray, text_idx: np.ndarray, n: int
) -> np.ndarray:
    """Return the text index of each word n-gram that repeats an earlier one in the same text."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = mix64(ngram_hashes) ^ hashes[offset : offset + count]
    keys = text_idx[:count] << 40 | (ngram_hashes >> 24).view(np.int64)
    keys = np.sort(keys[text_idx[:count] == text_idx[n - 1 :]])
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _build_histogram(merits: DataFrame, agg_expr: Column) -> np.ndarray:
    """Return sorted non-empty bins and their totals. Bounded features keep the bin count small."""
    totals = (
        merits.groupBy(floor(col("merit") / SCORE_BIN_WIDTH)).agg(agg_expr).collect()
    )
    return np.array(sorted(totals), np.int64).reshape(-1, 2).T


def _find_best_threshold(merits: DataFrame, labels: DataFrame) -> float:
    """Return the rejection threshold, in bins, that misclassifies the fewest labelled documents."""
    labelled_df = merits.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    bins, gains = _build_histogram(
        labelled_df, F.sum(when(col("label") > 0, -1).otherwise(1))
    )
    split_idx = np.argmax(np.cumsum(np.concatenate([[0], gains[:-1]])))
    return (bins[split_idx - 1] + 1 + bins[split_idx]) / 2 if split_idx else -np.inf


def _histogram_quantile(bins: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the merit, midway between two bins, with at most ``fraction`` of documents below it."""
    split_idx = np.searchsorted(
        np.cumsum(counts), fraction * counts.sum() * (1 + 1e-12), "right"
    )
    edges = (
        np.concatenate([bins[:1] - 1, bins, bins[-1:] + 1]) if len(bins) else [-1, 0]
    )
    return float(edges[split_idx] + 1 + edges[split_idx + 1]) / 2 * SCORE_BIN_WIDTH
