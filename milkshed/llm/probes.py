"""Passes that add a block of documents to the segment index and select posting lists to probe."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milkshed.llm.segments import Segments, SimilarityConfig, allocate_points
from milkshed.llm.tally import Columns
from milkshed.llm.tasks import sizes_to_offsets, offsets_to_run_ids

# Counts are floats to avoid integer overflow. A key is contested if its texts' labels differ.
COUNT = (np.float32, np.add)
LOWEST = (np.int64, np.minimum)
HIGHEST = (np.int64, np.maximum)
FAVOURITE_LEADERS = 2
LONGEST_LIST = 32

LookUp = Callable[[np.ndarray, Columns], Columns]


@dataclass(frozen=True)
class ScreeningPass:
    """Screen out texts that cannot have a match, indexing whole subsets only.

    A text has no match if posting lists that contain only that text cover its probe budget. The
    remaining texts are passed on with a ``digest`` of their shingle set and their ``rarity``: the
    mean inverse length of the posting lists that contain them.
    """

    similarity: SimilarityConfig
    totals = {"whole": COUNT}
    entries_per_byte = 0.125
    results = (
        "doc_id bigint, n_shingles bigint, text string, digest binary, rarity double"
    )

    def post(self, block: pa.Table):
        return self._entries(_segments(block, self.similarity))

    def use(self, block: pa.Table, lookup: LookUp) -> pa.Table:
        segments = _segments(block, self.similarity)
        list_lengths = lookup(*self._entries(segments))["whole"]
        candidate_rows = [None] * len(block)
        digests = [None] * len(block)
        for row in np.unique(
            segments.text_of[segments.per_place(list_lengths == 1) <= segments.reach]
        ):
            shingles = segments.hashes[segments.bounds[row] : segments.bounds[row + 1]]
            candidate_rows[row], digests[row] = row, hashlib.sha256(shingles).digest()
        rarity_sums = np.bincount(
            segments.text_of_segment, 1 / list_lengths, len(block)
        )
        list_counts = np.bincount(segments.text_of_segment, minlength=len(block))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": segments.sizes,
                "text": block["text"].take(pa.array(candidate_rows, pa.int64())),
                "digest": pa.array(digests, pa.binary()),
                "rarity": rarity_sums / np.maximum(list_counts, 1),
            }
        )

    @staticmethod
    def _entries(segments: Segments):
        return segments.subsets, {"whole": np.ones(len(segments.subsets), bool)}


@dataclass(frozen=True)
class LeaderSearchPass:
    """Select a few likely matches for each text: the lowest labels that share its subsets.

    Texts that have no possible match after exact deduplication are dropped.
    """

    similarity: SimilarityConfig
    totals = {"whole": COUNT, "lowest": LOWEST}
    entries_per_byte = 0.125
    results = "doc_id bigint, text string, label bigint, leaders array<bigint>"

    def post(self, block: pa.Table):
        return self._entries(block, _segments(block, self.similarity))

    def use(self, block: pa.Table, lookup: LookUp) -> pa.Table:
        segments = _segments(block, self.similarity)
        labels = block["label"].to_numpy()
        totals = lookup(*self._entries(block, segments))
        leaders = {}
        is_nonempty = (
            np.bincount(segments.segment_of, minlength=len(segments.subsets)) > 0
        )
        for place in np.flatnonzero(
            segments.per_place(totals["whole"] == 1) <= segments.reach
        ):
            span = slice(*segments.first_segment[place : place + 2])
            row = segments.text_of[place]
            min_labels, counts = np.unique(
                totals["lowest"][span][is_nonempty[span]], return_counts=True
            )
            top_labels = min_labels[
                np.argsort(-counts, kind="stable")[:FAVOURITE_LEADERS]
            ]
            leaders.setdefault(row, set()).update(top_labels[top_labels < labels[row]])
        candidates = block.select(["doc_id", "text", "label"]).take(
            np.array(list(leaders), np.int64)
        )
        leader_lists = pa.array(map(sorted, leaders.values()), pa.list_(pa.int64()))
        return candidates.append_column("leaders", leader_lists)

    @staticmethod
    def _entries(block: pa.Table, segments: Segments):
        labels = block["label"].to_numpy()[segments.text_of_segment]
        return segments.subsets, {"whole": np.ones(len(labels), bool), "lowest": labels}


@dataclass(frozen=True)
class ProbePass:
    """Emit one row for each contested posting list that a text probes or is indexed in.

    A match with a different label can share only the text's contested shingles, which bounds the
    size of the ``largest`` candidate worth comparing in the list. ``after`` is the preceding list,
    or 0 for none: two texts with the same preceding list have already been paired there.
    """

    similarity: SimilarityConfig
    totals = {"whole": COUNT, "deleted": COUNT, "lowest": LOWEST, "highest": HIGHEST}
    entries_per_byte = 0.6
    results = """doc_id bigint, label bigint, size bigint, probes boolean,
        list bigint, largest bigint, after bigint"""

    def post(self, block: pa.Table):
        return _build_index_entries(block, _segments(block, self.similarity))

    def use(self, block: pa.Table, lookup: LookUp) -> pa.Table:
        segments = _segments(block, self.similarity)
        index = _PostingLists(block, segments, self.similarity.ratio, lookup)
        places = index.open_places()
        postings = [
            get_lists(place)
            for place in places
            for get_lists in (index.listed, index.probed)
        ]
        place_idx, is_probe = np.divmod(
            offsets_to_run_ids(
                sizes_to_offsets([lists.shape[1] for lists in postings])
            ),
            2,
        )
        list_ids, max_sizes, previous_ids = np.hstack(
            [np.empty((3, 0), np.int64), *postings]
        )
        rows = segments.text_of[places[place_idx]]
        return pa.table(
            {
                "doc_id": block["doc_id"].take(rows),
                "label": block["label"].take(rows),
                "size": segments.sizes[rows],
                "probes": is_probe == 1,
                "list": list_ids,
                "largest": max_sizes,
                "after": previous_ids,
            }
        )


class _PostingLists:
    """One block's view of the index. Entries are ordered as subsets, deletions, then shingles.

    A key identifies the posting list of sets that have it as a whole subset, and its bitwise
    complement identifies the list of sets that have it as a deletion. Lists are returned as an
    array of three rows: list id, maximum candidate size, and preceding list id.

    In a large cluster of texts just below the threshold, even the cheapest allocation probes lists
    that contain the whole cluster. Such texts fall back to prefix filtering on their rarest
    shingles, with no loss of recall: similar sets share a prefix shingle, and the position of the
    first shared one bounds their overlap (Xiao, Wang, Lin and Yu, WWW 2008).
    """

    def __init__(
        self, block: pa.Table, segments: Segments, ratio: tuple, lookup: LookUp
    ):
        self._segments = segments
        self._subsets = len(segments.subsets)
        self._ratio = ratio
        self._keys, values = _build_index_entries(block, segments)
        totals = lookup(self._keys, values)
        self._contested = totals["lowest"] != totals["highest"]
        self._lengths = totals["whole"]
        self._whole = (self._lengths - values["whole"]) * self._contested
        self._deleted = totals["deleted"] * self._contested
        deletion_costs = np.bincount(
            segments.segment_of, self._whole[values["deleted"]], self._subsets
        )
        self._costs = (
            self._whole[: self._subsets],
            self._deleted[: self._subsets] + deletion_costs,
        )

        self._first_shingle = segments.bounds + self._subsets + len(segments.deletions)
        max_overlap = np.diff(sizes_to_offsets(self._contested)[self._first_shingle])[
            segments.text_of
        ]
        self._sizes = segments.sizes[segments.text_of]
        self._smallest = -(-self._sizes * ratio[0] // ratio[1])
        self._largest = self._largest_partner(self._sizes, max_overlap)

    def open_places(self) -> np.ndarray:
        """Return the places that may have a match, as zero-cost probes do not cover their budget."""
        first_free, second_free = (costs == 0 for costs in self._costs)
        free_points = self._segments.per_place(first_free * (1 + second_free))
        return np.flatnonzero(
            (free_points <= self._segments.reach) & (self._largest >= self._smallest)
        )

    def probed(self, place: int) -> np.ndarray:
        (subsets, deletions), max_distance = (
            self._entries_of(place),
            self._segments.reach_down[place],
        )
        points = allocate_points(
            *(costs[subsets] for costs in self._costs), max_distance + 1
        )
        shingle_points = points[
            self._segments.segment_of[deletions - self._subsets] - subsets[0]
        ]
        whole = np.concatenate([subsets[points > 0], deletions[shingle_points > 1]])
        whole = whole[self._whole[whole] > 0]
        deleted = subsets[points > 1]
        if (
            np.concatenate([self._lengths[whole], self._deleted[deleted], [0]]).max()
            > LONGEST_LIST
        ):
            return self._rarest_shingles(place, self._smallest[place])
        return self._named(place, whole, deleted[self._deleted[deleted] > 0])

    def listed(self, place: int) -> np.ndarray:
        """Return the posting lists that the text is indexed in.

        The larger text of a pair does the probing, so a text is indexed only if such a match can
        exist.
        """
        if (
            not self._segments.is_own_band[place]
            or self._largest[place] < self._sizes[place]
        ):
            return np.empty((3, 0), np.int64)
        whole, deleted = self._entries_of(place)
        whole = whole[self._contested[whole] & (self._lengths[whole] <= LONGEST_LIST)]
        deleted = deleted[
            (self._whole[deleted] > 0) & (self._deleted[deleted] <= LONGEST_LIST)
        ]
        prefix_lists = self._rarest_shingles(place, self._sizes[place])
        return np.hstack([self._named(place, whole, deleted), prefix_lists])

    def _rarest_shingles(self, place: int, min_candidate_size: int) -> np.ndarray:
        size = self._sizes[place]
        start = self._first_shingle[self._segments.text_of[place]]
        shingles = start + np.argsort(
            self._lengths[start : start + size], kind="stable"
        )
        max_sizes = self._largest_partner(size, size - np.arange(size))
        can_match = (max_sizes >= min_candidate_size) & self._contested[shingles]
        list_ids = self._keys[shingles[can_match]].view(np.int64)
        return np.stack([list_ids, max_sizes[can_match], np.append(0, list_ids)[:-1]])

    def _named(self, place: int, whole: np.ndarray, deleted: np.ndarray) -> np.ndarray:
        list_ids = np.concatenate([self._keys[whole], ~self._keys[deleted]]).view(
            np.int64
        )
        return np.stack(
            [
                list_ids,
                np.full(len(list_ids), self._largest[place]),
                np.zeros_like(list_ids),
            ]
        )

    def _largest_partner(self, size, overlap):
        numerator, denominator = self._ratio
        return overlap * (denominator + numerator) // numerator - size

    def _entries_of(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        subsets = np.arange(*self._segments.first_segment[place : place + 2])
        return subsets, self._subsets + np.arange(
            *self._segments.first_shingle[place : place + 2]
        )


def _segments(block: pa.Table, similarity: SimilarityConfig) -> Segments:
    return Segments(block["text"].combine_chunks(), similarity)


def _build_index_entries(
    block: pa.Table, segments: Segments
) -> tuple[np.ndarray, Columns]:
    keys = [segments.subsets, segments.deletions, segments.hashes]
    entry_type = np.repeat([0, 1, 2], list(map(len, keys)))
    text_labels = block["label"].to_numpy()
    subset_labels = text_labels[segments.text_of_segment]
    labels = np.concatenate(
        [
            subset_labels,
            subset_labels[segments.segment_of],
            np.repeat(text_labels, segments.sizes),
        ]
    )
    values = {
        "whole": entry_type != 1,
        "deleted": entry_type == 1,
        "lowest": labels,
        "highest": labels,
    }
    return np.concatenate(keys), values
