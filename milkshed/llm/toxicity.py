"""Score documents for toxicity and locate toxic sentences, using only document-level labels.

This is multiple-instance learning. A logistic model gives each sentence a probability of being
toxic, and a document is toxic if any sentence is, so its score is the noisy-OR ``1 - prod(1 - p)``.
Fitting this to the document labels finds the word and subword features (``cues``) that explain the
toxic documents. Weights are non-negative and sentences with no features are ignored, so benign
text of any length neither dilutes a toxic sentence nor accumulates into a false positive.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milkshed.llm.learning import SampleLimits, sample_labelled_texts, minimise, sigmoid
from milkshed.llm.tasks import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    offsets_to_run_ids,
    concat_ranges,
    iter_text_slices,
)
from milkshed.llm.words import hash_strings, mix64, to_utf8_bytes

SENTENCE_TERMINATORS = b".!?\n"
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# UTF-8 prefix of dashes, curly quotes and other general punctuation.
PUNCTUATION_PREFIX = b"\xe2\x80"
SUBWORD_LENGTHS = range(4, 9)
COUNT_BATCH_BYTES = 512 << 10
# Minimum G statistic for a feature's association with toxic documents; 6.6 is significant at 1%.
MIN_EVIDENCE = 6.6
# About one feature in a million reaches this by chance. Weaker features are penalised more heavily.
STRONG_EVIDENCE = 25
SPARSITY_PENALTY = 0.1
# Number of random half-samples of each document used in training, alongside the full document.
NUM_HALF_SAMPLES = 8
INITIAL_BIAS = -7.0
# Training-time probability that a document is labelled toxic although no feature explains it.
LEAK_PROBABILITY = 0.01
TOXIC_THRESHOLD = 0.5

SENTENCE_SCHEMA = "struct<start: bigint, end: bigint, score: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: feature hashes (``cues``), their ``weights`` and a ``bias``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(
        self, texts: pa.Array, threshold: float = TOXIC_THRESHOLD
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's score and its sentences that score at least ``threshold``."""
        sentences = Sentences(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.cues)
        candidates, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        logits = self.bias + np.bincount(sentence_idx, self.weights[feature_idx])
        hazards = np.bincount(
            sentences.text_of[candidates], np.logaddexp(0, logits), len(texts)
        )
        probs = sigmoid(logits)
        flagged = candidates[probs >= threshold]
        scored_spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged), probs[probs >= threshold]],
            ["start", "end", "score"],
        )
        span_counts = np.bincount(sentences.text_of[flagged], minlength=len(texts))
        return np.abs(np.expm1(-hazards)), to_list_array(
            scored_spans, sizes_to_offsets(span_counts)
        )


def train(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on a sample of ``docs`` capped by ``limits``, where a ``label`` of 1 means toxic.

    Null labels are ignored, and duplicate (text, label) pairs count once. Unless both classes are
    present, the model has no features and flags nothing as toxic.
    """
    texts, targets = sample_labelled_texts(docs, labels, limits)
    return fit_model(texts, targets == 1)


def fit_model(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    # Deduplicate first: copies of a toxic text would make all of its words look predictive.
    _, unique_idx = np.unique(
        2 * texts.dictionary_encode().indices.to_numpy() + is_toxic, True
    )
    texts = texts.take(unique_idx)
    is_toxic = is_toxic[unique_idx]
    features, g_stats = _select_features(texts, is_toxic)
    text_idx = []
    sentence_idx = []
    feature_idx = []
    offset = 0
    for rows, batch in iter_text_slices(texts):
        sentences = Sentences(batch)
        batch_sentence_idx, batch_feature_idx = sentences.occurrences(features)
        candidates, batch_sentence_idx = np.unique(
            batch_sentence_idx, return_inverse=True
        )
        text_idx.append(sentences.text_of[candidates] + rows.start)
        sentence_idx.append(batch_sentence_idx + offset)
        feature_idx.append(batch_feature_idx)
        offset += len(candidates)
    weights, bias = _fit(
        *map(np.concatenate, (text_idx, sentence_idx, feature_idx)), is_toxic, g_stats
    )
    return ToxicityModel(features[weights > 0.01], weights[weights > 0.01], bias)


def judge(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``sentences``.

    Each sentence has an end-exclusive span in code points and its own score. Null texts and texts
    with no words score 0. Texts are not truncated, each input row yields one output row regardless
    of its id, and there is no shuffle. Extra columns are ignored; empty input gives empty output.
    """
    result_schema = f"score double, sentences array<{SENTENCE_SCHEMA}>"
    texts = docs.select("doc_id", "text")
    return map_texts(texts, lambda batch: model.judge(batch, threshold), result_schema)


class Sentences:
    """Texts split into sentences of words. ``text_of`` maps each sentence to its text index."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = to_utf8_bytes(_wrap_strings("", texts, "\n"))
        in_word = _table(WORD_BYTES).take(self._data)
        punct_starts = np.flatnonzero(self._data == PUNCTUATION_PREFIX[0])
        punct_starts = punct_starts[
            self._data[punct_starts + 1] == PUNCTUATION_PREFIX[1]
        ]
        in_word[punct_starts[:, None] + np.arange(3)] = False
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        word_bytes = pa.py_buffer(self._data[in_word])
        offsets = pa.py_buffer(sizes_to_offsets(self._ends - self._starts))
        words = pa.LargeStringArray.from_buffers(len(self._starts), offsets, word_bytes)
        encoded = words.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary

        terminators = np.flatnonzero(_table(SENTENCE_TERMINATORS).take(self._data))
        self._first_word = np.unique(
            np.append(0, np.searchsorted(self._starts, terminators))
        )
        self._sentence_of = offsets_to_run_ids(self._first_word)
        sentence_starts = self._starts[self._first_word[:-1]]
        self.text_of = np.searchsorted(self._bounds, sentence_starts, "right") - 1

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for matches of ``features``."""
        vocab_idx, hashes = self._word_parts()
        feature_idx = (
            pc.index_in(pa.array(hashes), pa.array(features)).fill_null(-1).to_numpy()
        )
        is_known = feature_idx >= 0
        return self._held(self._sentence_of, vocab_idx[is_known], feature_idx[is_known])

    def cues_by_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all observed feature hashes and the distinct (text index, feature index) pairs."""
        vocab_idx, hashes = self._word_parts()
        features, feature_idx = np.unique(hashes, return_inverse=True)
        return features, *self._held(
            self.text_of[self._sentence_of], vocab_idx, feature_idx
        )

    def spans(self, sentence_idx: np.ndarray) -> list[np.ndarray]:
        """Return each sentence's start and end in code points, from its first word to its last."""
        first = self._first_word[sentence_idx]
        last = self._first_word[sentence_idx + 1] - 1
        byte_offsets = self._starts[first], self._ends[last]
        continuations = np.flatnonzero(self._data >> 6 == 2)
        text_starts = self._bounds[self.text_of[sentence_idx]]
        text_starts = text_starts - np.searchsorted(continuations, text_starts)
        return [
            offset - np.searchsorted(continuations, offset) - text_starts
            for offset in byte_offsets
        ]

    def _word_parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (vocabulary index, hash) pairs for each lowercased word and its byte n-grams."""
        wrapped = _wrap_strings("<", pc.utf8_lower(self._vocabulary), ">")
        data, offsets = to_utf8_bytes(wrapped)
        byte_to_word = offsets_to_run_ids(offsets)
        packed = data.astype(np.uint64)
        vocab_idx = [np.arange(len(wrapped))]
        hashes = [hash_strings(wrapped)]
        for length in range(2, max(SUBWORD_LENGTHS) + 1):
            packed = packed[:-1] << np.uint64(8) | data[length - 1 :]
            if length in SUBWORD_LENGTHS:
                within_word = byte_to_word[: len(packed)] == byte_to_word[length - 1 :]
                vocab_idx.append(byte_to_word[: len(packed)][within_word])
                hashes.append(mix64(packed[within_word]))
        return np.concatenate(vocab_idx), np.concatenate(hashes)

    def _held(
        self, word_to_group: np.ndarray, vocab_idx: np.ndarray, feature_idx: np.ndarray
    ):
        counts = np.bincount(vocab_idx, minlength=len(self._vocabulary))
        word_idx = np.flatnonzero(counts[self._codes])
        codes = self._codes[word_idx]
        matches = feature_idx[np.argsort(vocab_idx)][
            concat_ranges(sizes_to_offsets(counts)[codes], counts[codes])
        ]
        pairs = np.sort(
            np.repeat(word_to_group[word_idx], counts[codes]) << 32 | matches
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _wrap_strings(prefix: str, texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def _find_repeated_features(texts: pa.Array) -> np.ndarray:
    """Return features found in at least two texts. Most occur once and need no further counting."""
    batches = (
        Sentences(batch).cues_by_text()
        for _, batch in iter_text_slices(texts, COUNT_BATCH_BYTES)
    )
    seen = np.hstack(
        [
            features.repeat(np.minimum(np.bincount(idx), 2))
            for features, _, idx in batches
        ]
    )
    seen.sort()
    return np.unique(seen[1:][seen[1:] == seen[:-1]])


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features significantly associated with toxicity, and their G statistics."""
    features = _find_repeated_features(texts.filter(is_toxic))
    n_toxic, n_total = np.zeros((2, len(features)), np.int64)
    for rows, batch in iter_text_slices(texts, COUNT_BATCH_BYTES):
        found, text_idx, feature_idx = Sentences(batch).cues_by_text()
        _, local_idx, global_idx = np.intersect1d(
            found, features, assume_unique=True, return_indices=True
        )
        n_toxic[global_idx] += np.bincount(
            feature_idx[is_toxic[rows][text_idx]], minlength=len(found)
        )[local_idx]
        n_total[global_idx] += np.bincount(feature_idx)[local_idx]
    above_base_rate = n_toxic > n_total * is_toxic.mean()
    features, n_toxic, n_total = (
        features[above_base_rate],
        n_toxic[above_base_rate],
        n_total[above_base_rate],
    )
    g_stats = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (n_total * rate))
        for observed, rate in (
            (n_toxic, is_toxic.mean()),
            (n_total - n_toxic, 1 - is_toxic.mean()),
        )
    )
    return features[g_stats >= MIN_EVIDENCE], g_stats[g_stats >= MIN_EVIDENCE]


def _fit(
    text_idx, sentence_idx, feature_idx, is_toxic, g_stats
) -> tuple[np.ndarray, float]:
    """Maximise the noisy-OR likelihood. Weights are squared parameters, so L2 induces sparsity.

    One known insult explains away its whole document, so other insults in it would never be
    learned. Strong features are therefore also fitted to random halves of each document's sentences.
    Weak features are excluded, since any word in a toxic document could proxy for a dropped insult.
    """
    is_strong = g_stats[feature_idx] >= STRONG_EVIDENCE
    full_loss = _build_bag_loss(
        text_idx, sentence_idx, feature_idx, is_toxic, views=1, share=1
    )
    half_loss = _build_bag_loss(
        text_idx,
        sentence_idx[is_strong],
        feature_idx[is_strong],
        is_toxic,
        views=NUM_HALF_SAMPLES,
        share=0.5,
    )

    def total_loss(parameters):
        return map(np.add, full_loss(parameters), half_loss(parameters))

    initial = np.append(np.sqrt(-INITIAL_BIAS * g_stats / g_stats.max(initial=1)), 0)
    penalty_scale = np.append(np.maximum(STRONG_EVIDENCE / g_stats, 1) ** 3, 1)
    solution = minimise(total_loss, initial, SPARSITY_PENALTY * penalty_scale)
    return solution[:-1] ** 2, float(INITIAL_BIAS + solution[-1])


def _build_bag_loss(
    text_idx, sentence_idx, feature_idx, is_toxic, views: int, share: float
) -> Callable:
    """Build the loss and gradient for ``views`` bags per document, sampled at rate ``share``."""
    view_idx, sampled = np.nonzero(
        np.random.default_rng(0).random((views, len(text_idx))) < share
    )
    bag_idx = view_idx * len(is_toxic) + text_idx[sampled]
    is_toxic_bag = np.tile(is_toxic, views)
    # Sampling may drop a toxic bag's only insult, so raise the leak to avoid fitting other words.
    leak = LEAK_PROBABILITY + np.log1p((1 - share) * is_toxic.sum() / (~is_toxic).sum())

    def negative_log_likelihood(parameters):
        sqrt_weights = parameters[:-1]
        bias = INITIAL_BIAS + parameters[-1]
        logits = bias + np.bincount(
            sentence_idx, (sqrt_weights**2)[feature_idx], len(text_idx)
        )
        hazards = (
            np.bincount(bag_idx, np.logaddexp(0, logits)[sampled], len(is_toxic_bag))
            + leak
        )
        probs = -np.expm1(-hazards)
        hazard_grad = np.where(is_toxic_bag, 1 - 1 / probs, 1)
        logit_grad = np.bincount(
            sampled, hazard_grad[bag_idx], len(text_idx)
        ) * sigmoid(logits)
        sqrt_weight_grad = (
            2
            * sqrt_weights
            * np.bincount(feature_idx, logit_grad[sentence_idx], len(sqrt_weights))
        )
        loss = np.where(is_toxic_bag, -np.log(probs), hazards).sum()
        return loss / views, np.append(sqrt_weight_grad, logit_grad.sum()) / views

    return negative_log_likelihood
