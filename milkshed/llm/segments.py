"""Pigeonhole signatures for shingle sets (after Deng, Li, Wen and Feng, VLDB 2015).

Two sets with a high Jaccard similarity differ in at most H shingles. Partition the shingle universe
into segments, and allocate 0, 1 or 2 points to each segment, H + 1 in total. In some segment the
sets then differ by fewer shingles than it has points: their subsets are equal, or differ by one
shingle. The index therefore stores each set under its *exact* subsets and their *one-deletion*
neighbours, and a set can allocate its points to the shortest posting lists.

The number of segments depends on a power-of-two size band. A pair is matched in the band of its
smaller set, so a set has an *entry* in its own band and in any lower band that could hold a match.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milkshed.llm.tasks import sizes_to_offsets, offsets_to_run_ids, concat_ranges
from milkshed.llm.words import hash_strings, mix64, split_words

# Use more segments than points, so that a set can skip empty segments and common phrases.
SEGMENTS_PER_POINT = 1.35
EXTRA_SEGMENTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``words``-word shingles reach the Jaccard ``threshold``.

    ASCII letters are lowercased. A text with fewer words has a single shingle containing all of
    them, and a text without words has no shingles and never matches.
    """

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def holds(self, left: bytes, right: bytes) -> bool:
        """Check the Jaccard threshold exactly, comparing words rather than their hashes."""
        a, b = self._shingles(left), self._shingles(right)
        overlap, (numer, denom) = len(a & b), self.ratio
        return overlap > 0 and overlap * denom >= (len(a) + len(b) - overlap) * numer

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct 64-bit shingle hashes as a flat array and offsets."""
        words = split_words(pc.ascii_lower(texts.fill_null("")))
        word_counts = np.diff(words.bounds)
        padding = self.words - 1
        starts = sizes_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(
            words.vocabulary
        )[words.codes]
        rolling_hashes = padded[: starts[-1]].copy()
        for shift in range(1, self.words):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes ^= padded[shift : shift + starts[-1]]
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets]

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )


class Segments:
    """The (text, size band) entries and segment subsets for a block of texts.

    Entry ``i`` belongs to text ``text_of[i]``. Its segments start at ``first_segment[i]`` and its
    shingles at ``first_shingle[i]``. A matching set differs from it in at most ``reach[i]``
    shingles, or at most ``reach_down[i]`` if that set is no larger.
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self.hashes, self.bounds = similarity.hashed_sets(texts)
        self.sizes, (numer, denom) = np.diff(self.bounds), similarity.ratio
        own_band = _get_size_band(self.sizes)
        lowest_band = _get_size_band(-(-self.sizes * numer // denom))
        num_bands = (own_band - lowest_band + 1) * (self.sizes > 0)
        self.text_of = offsets_to_run_ids(sizes_to_offsets(num_bands))
        band = concat_ranges(lowest_band, num_bands)
        self.is_own_band = band == own_band[self.text_of]

        size = self.sizes[self.text_of]
        band_max = (1 << band) - 1
        max_match_size = np.where(self.is_own_band, size * denom // numer, band_max)
        self.reach = (size + max_match_size) * (denom - numer) // (denom + numer)
        self.reach_down = (
            (size + np.minimum(size, band_max)) * (denom - numer) // (denom + numer)
        )

        points = band_max * (denom - numer) / numer
        num_segments = (points * SEGMENTS_PER_POINT).astype(np.int64) + EXTRA_SEGMENTS
        self.first_segment = sizes_to_offsets(num_segments)
        self.first_shingle = sizes_to_offsets(size)
        self._shingles = self.hashes[concat_ranges(self.bounds[self.text_of], size)]
        segment_idx = (self._shingles >> 32).view(np.int64) * np.repeat(
            num_segments, size
        ) >> 32
        self.segment_of = np.repeat(self.first_segment[:-1], size) + segment_idx
        self._sums = mix64(concat_ranges(band << 40, num_segments))
        np.add.at(self._sums, self.segment_of, self._shingles)

    @cached_property
    def subsets(self) -> np.ndarray:
        """The hash key of each segment's subset."""
        return mix64(self._sums)

    @cached_property
    def deletions(self) -> np.ndarray:
        """For each shingle, the hash key of its segment's subset with that shingle removed."""
        return mix64(self._sums[self.segment_of] - self._shingles)

    @cached_property
    def text_of_segment(self) -> np.ndarray:
        return np.repeat(self.text_of, np.diff(self.first_segment))

    def per_place(self, segment_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(segment_values)[self.first_segment])


def allocate_points(
    first_costs: np.ndarray, second_costs: np.ndarray, points: int
) -> np.ndarray:
    """Return the points per segment, allocated greedily by lowest marginal cost."""
    costs = np.concatenate([first_costs, np.maximum(first_costs, second_costs)])
    cheapest = np.argsort(costs, kind="stable")[:points]
    return np.bincount(cheapest % len(first_costs), minlength=len(first_costs))


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
