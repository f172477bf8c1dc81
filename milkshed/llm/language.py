"""Identify document languages in two stages: first the family, then the language within it.

Families are easy to separate, so a softmax regression classifies them. Related languages share most
of their character n-grams, so each pair gets its own linear SVM, which can weight just the n-grams
that differ. The language with the most one-vs-one votes is chosen.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milkshed.llm.learning import (
    SampleLimits,
    fit_softmax,
    sample_labelled_texts,
    log_softmax,
    minimise,
    sigmoid,
)
from milkshed.llm.tasks import map_texts, offsets_to_run_ids, share, iter_text_slices
from milkshed.llm.words import to_utf8_bytes

UNDETERMINED = "und"
# ISO 639-1 codes by family. Unlisted languages are grouped into an "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 11
FAMILY_PENALTY = 1e-6
PAIRWISE_PENALTY = 1e-4
# Scales SVM scores so that a sample exactly on the margin gets 98% confidence.
MARGIN_LOGIT = 4


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifier for the ``languages`` of a family.

    ``duels`` has one column of SVM weights per language pair; a positive score favours the first.
    """

    languages: np.ndarray
    duels: np.ndarray

    def choose(self, feature_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and that language's lowest pairwise confidence."""
        num_languages = len(self.languages)
        margins = np.full((len(feature_matrix), num_languages, num_languages), np.inf)
        first, second = np.triu_indices(num_languages, 1)
        margins[:, first, second] = feature_matrix @ self.duels
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(MARGIN_LOGIT * margins.min(axis=2))
        winners = np.argmax((margins > 0).sum(axis=2) + confidence, axis=1)
        return (
            self.languages[winners],
            confidence[np.arange(len(feature_matrix)), winners],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: Mapping[str, LanguageFamily]
    family_weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the family, language and confidence for each text."""
        family_names = np.full(len(texts), None)
        languages = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.families:
            feature_matrix = features(texts)
            family_probs = np.exp(log_softmax(feature_matrix @ self.family_weights))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            for index, (name, family) in enumerate(self.families.items()):
                mask = has_letter & (family_probs.argmax(axis=1) == index)
                family_names[mask], (languages[mask], language_confidence) = (
                    name,
                    family.choose(feature_matrix[mask]),
                )
                confidence[mask] = family_probs[mask, index] * language_confidence
        return family_names, languages, confidence


def train(
    docs: DataFrame,
    labels: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Train a model for the languages in ``labels`` on a sample of ``docs`` capped by ``limits``.

    Null labels and texts without letters are ignored.
    """
    texts, languages = sample_labelled_texts(docs, labels, limits)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    texts, languages = texts.filter(has_letter), languages[has_letter.to_numpy(False)]
    if not len(texts):
        return LanguageModel({}, np.empty(0))
    feature_matrix = np.empty((len(texts), 1 + (1 << FEATURE_BITS)), np.float32)
    for rows, batch in iter_text_slices(texts):
        feature_matrix[rows] = features(batch)
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    family_names, family_ids = np.unique(
        [family_by_language.get(code, "other") for code in languages], False, True
    )
    family_models = {
        name: _fit_family(
            feature_matrix[family_ids == index], languages[family_ids == index]
        )
        for index, name in enumerate(family_names.tolist())
    }
    family_weights = fit_softmax(
        feature_matrix, np.eye(len(family_names))[family_ids], FAMILY_PENALTY
    )
    return LanguageModel(family_models, family_weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``family``, ``language`` and a ``confidence`` from 0 to 1.

    Null texts, texts without letters and all texts under an empty model get the language ``und``,
    a null family and zero confidence. Texts are read in full, each input row yields one output row
    regardless of its id, and there is no shuffle. Ties in votes are broken by the highest minimum
    pairwise margin, then by language name. Extra columns are ignored whatever their names, and
    empty input gives an empty result.
    """
    shared_model = share(docs.sparkSession, model)
    result_schema = "family string, language string, confidence double"
    texts = docs.select("doc_id", "text")
    return map_texts(
        texts, lambda batch: shared_model.value.predict(batch), result_schema
    )


def features(texts: pa.Array) -> np.ndarray:
    """Return square-root frequencies of hashed byte n-grams in lowercased words, plus a bias term."""
    padding = " " * MAX_NGRAM_LENGTH
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), padding, ""
    )
    data, offsets = to_utf8_bytes(padded)
    letters = data * ((data >= 128) | (data >= ord("a")) & (data <= ord("z")))
    num_features = 1 << FEATURE_BITS
    num_positions = len(data) - MAX_NGRAM_LENGTH
    row_offsets = offsets_to_run_ids(offsets)[:num_positions] * num_features
    counts = np.zeros(len(texts) * num_features)
    hashes = np.zeros(num_positions, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes += letters[shift : shift + num_positions]
        hashes *= np.uint32(0x9E3779B1)
        counts += np.bincount(
            row_offsets + (hashes >> 32 - FEATURE_BITS), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), num_features)
    # Discard bucket zero, since all n-grams without letters hash to it.
    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack([np.sqrt(frequencies), np.ones(len(texts))])


def _fit_family(feature_matrix: np.ndarray, languages: np.ndarray) -> LanguageFamily:
    classes = np.unique(languages)
    pairwise_weights = np.empty(
        (feature_matrix.shape[1], len(classes) * (len(classes) - 1) // 2)
    )
    for index, (positive, negative) in enumerate(combinations(classes, 2)):
        targets = (languages == positive).astype(np.float32) - (languages == negative)
        pairwise_weights[:, index] = _fit_linear_svm(
            feature_matrix[targets != 0], targets[targets != 0]
        )
    return LanguageFamily(classes, pairwise_weights)


def _fit_linear_svm(feature_matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights."""

    def squared_hinge(weights):
        slack = np.maximum(
            1 - targets * (feature_matrix @ weights.astype(np.float32)), 0
        )
        loss = np.mean(slack**2, dtype=np.float64)
        return loss, -2 * (targets * slack) @ feature_matrix / len(targets)

    return minimise(squared_hinge, np.zeros(feature_matrix.shape[1]), PAIRWISE_PENALTY)
