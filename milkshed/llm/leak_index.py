"""Index benchmark passages to find text windows that may be approximate copies of them.

Passages are grouped by length, and each group is matched against windows of nearly that length.
Text windows start at a fixed stride and passages are indexed at every shift within it, so an exact
copy always has a window with the same keys as its passage. CGK random walks tolerate scattered
edits but rarely a contiguous insertion or deletion, so a shorter window is also indexed at each end
of a passage; one of the two avoids any such run. Walks are added until calibration copies with the
maximum number of edits are found at the target recall for every kind of edit.

Embedding is expensive, so windows first pass a q-gram count filter. Among a passage's
non-overlapping q-grams, k edits destroy at most k and shift the rest by at most k relative to each
other. A span of text without the remaining q-grams cannot contain a copy.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from milkshed.llm.cgk import CgkEmbedding
from milkshed.llm.tasks import sizes_to_offsets, concat_ranges

WINDOW_WIDTHS = (16, 20, 25, 32, 40, 50, 64, 80, 100, 128, 160, 200, 256, 320)
STRIDE = 8
MIN_PASSAGE_LENGTH = WINDOW_WIDTHS[0] + STRIDE
# Longer passages are split into pieces; at least one has no more than its share of the edits.
MAX_PIECE_LENGTH = 400
MAX_QGRAM_LENGTH = 12
# This many aligned q-grams rarely match by chance, so a piece's most frequent ones are not indexed.
MIN_INTACT_QGRAMS = 4
SYMBOL_COUNT_LIMIT = 1 << 16
WALKS_PER_ROUND = 4
CALIBRATION_COPIES = 100
# Number of contiguous edit runs per calibration copy; the last value scatters the edits fully.
CALIBRATION_EDIT_RUNS = (1, 2, 4, MAX_PIECE_LENGTH)
MIN_END_LENGTH = 6


def fold_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to byte values from 1 to 255."""
    return np.maximum(code_points.astype(np.uint8), 1)


class LeakIndex:
    """Index of symbol ``passages`` that tolerates edits in up to ``edit_ratio`` of their length."""

    def __init__(
        self, passages: Sequence[np.ndarray], edit_ratio: float, recall: float
    ):
        pieces, passage_ids, offsets = [], [], []
        for passage_id, passage in enumerate(passages):
            parts = np.array_split(passage, math.ceil(len(passage) / MAX_PIECE_LENGTH))
            pieces += parts
            passage_ids += [passage_id] * len(parts)
            offsets += sizes_to_offsets([len(part) for part in parts])[:-1].tolist()
        self._owners = np.array(passage_ids)
        self._offsets = np.array(offsets)
        lengths = np.array([len(piece) for piece in pieces])
        max_edits = allowed_edits(lengths, edit_ratio)
        self._grams = _QGramIndex(pieces, lengths, max_edits)
        widths = np.array(WINDOW_WIDTHS)[
            np.digitize(lengths - STRIDE + 1, WINDOW_WIDTHS) - 1
        ]
        self._edits = max_edits
        self._widths = widths
        self._views = []
        for width in np.unique(widths).tolist():
            group_ids = np.flatnonzero(widths == width)
            group_pieces = [pieces[piece_id] for piece_id in group_ids]
            end_width = max(
                int((width + STRIDE - 1) * (1 - edit_ratio) / 2) - STRIDE + 1,
                MIN_END_LENGTH,
            )
            walks = range(
                _estimate_required_walks(
                    width, end_width, group_pieces, max_edits[group_ids], recall
                )
            )
            full_embedding = CgkEmbedding(width, walks)
            end_embedding = CgkEmbedding(end_width, walks)
            head_starts = np.zeros_like(lengths)
            tail_starts = lengths - end_width - STRIDE + 1
            for embedding, starts in (
                (full_embedding, head_starts),
                (end_embedding, head_starts),
                (end_embedding, tail_starts),
            ):
                self._views.append(
                    (
                        width,
                        group_ids,
                        starts,
                        _LshTables(embedding, group_pieces, starts[group_ids]),
                    )
                )

    def candidates(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the passage index, estimated copy start and window start of each LSH collision."""
        candidate_ids, positions = self._grams.possible_copies(symbols)
        for width, group_ids, view_starts, tables in self._views:
            in_group = self._widths[candidate_ids] == width
            expected_starts = np.unique(
                positions[in_group] + view_starts[candidate_ids[in_group]]
            )
            slack = self._edits[group_ids].max()
            windows = _get_window_starts(
                np.maximum(expected_starts - slack, 0), expected_starts + slack + STRIDE
            )
            collisions = np.stack(
                tables.collisions(symbols, windows[windows < len(symbols)])
            )
            starts, local_ids, shifts = collisions[
                :, np.isin(group_ids[collisions[1]], candidate_ids[in_group])
            ]
            piece_ids = group_ids[local_ids]
            piece_starts = starts - shifts - view_starts[piece_ids]
            copy_starts = piece_starts - self._offsets[piece_ids]
            yield from zip(
                self._owners[piece_ids].tolist(), copy_starts.tolist(), starts.tolist()
            )
            # Positions already emitted for verification need no further window lookups.
            matched_keys = np.sort((piece_ids << 32) + piece_starts)
            candidate_keys = (candidate_ids << 32) + positions
            is_unmatched = matched_keys.searchsorted(
                candidate_keys - STRIDE
            ) == matched_keys.searchsorted(candidate_keys + STRIDE)
            candidate_ids = candidate_ids[is_unmatched]
            positions = positions[is_unmatched]


class _QGramIndex:
    """Index of each piece's rarest non-overlapping q-grams, enough for a few to survive the edits."""

    def __init__(
        self, pieces: list[np.ndarray], lengths: np.ndarray, max_edits: np.ndarray
    ):
        # Use the largest q for which every copy keeps at least two q-grams intact.
        self._gram = int(min(MAX_QGRAM_LENGTH, np.min(lengths // (max_edits + 2))))
        self._gram_bits = min(int(lengths.sum()).bit_length() + 4, 24)
        self._edits = max_edits
        self._needed = np.minimum(lengths // self._gram - max_edits, MIN_INTACT_QGRAMS)
        grams = list(map(self._gram_slots, pieces))
        num_indexed = max_edits + self._needed
        unique_grams, counts = np.unique(np.concatenate(grams), return_counts=True)
        offsets = [
            counts[unique_grams.searchsorted(piece_grams[:: self._gram])].argsort(
                stable=True
            )[:limit]
            * self._gram
            for piece_grams, limit in zip(grams, num_indexed)
        ]
        slots = np.concatenate(
            [
                piece_grams[gram_offsets]
                for piece_grams, gram_offsets in zip(grams, offsets)
            ]
        )
        order = np.argsort(slots)
        # Entries are packed so that adding a q-gram's text position gives the piece and copy start.
        piece_ids = np.repeat(np.arange(len(pieces)), num_indexed)
        self._entries = (
            (piece_ids << 32) + MAX_PIECE_LENGTH - np.concatenate(offsets)
        )[order]
        used_slots, sizes = np.unique(slots, return_counts=True)
        self._bounds = sizes_to_offsets(sizes)
        self._list_of_slot = np.zeros(
            1 << self._gram_bits, np.min_scalar_type(len(used_slots))
        )
        self._list_of_slot[used_slots] = np.arange(1, len(used_slots) + 1)

    def possible_copies(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate piece ids and text positions.

        Every copy starts within its piece's maximum edit distance of a returned position.
        """
        results = [np.empty((2, 0), np.int64)]
        for chunk_start in range(0, len(symbols), SYMBOL_COUNT_LIMIT):
            chunk = symbols[
                chunk_start : chunk_start + SYMBOL_COUNT_LIMIT + 2 * MAX_PIECE_LENGTH
            ]
            list_ids = self._list_of_slot.take(self._gram_slots(chunk))
            hit_positions = np.flatnonzero(list_ids)
            list_starts = self._bounds[list_ids[hit_positions] - 1]
            sizes = self._bounds[list_ids[hit_positions]] - list_starts
            votes = np.sort(
                self._entries[concat_ranges(list_starts, sizes)]
                + np.repeat(hit_positions, sizes)
            )
            piece_ids = votes >> 32
            last_vote = np.arange(len(votes)) + self._needed[piece_ids] - 1
            is_close = (
                votes.take(last_vote, mode="clip") - votes <= self._edits[piece_ids]
            )
            piece_ids, positions = np.divmod(
                votes[is_close & (last_vote < len(votes))], 1 << 32
            )
            results.append(
                np.stack(
                    [
                        piece_ids,
                        np.maximum(chunk_start + positions - MAX_PIECE_LENGTH, 0),
                    ]
                )
            )
        return tuple(np.hstack(results))

    def _gram_slots(self, symbols: np.ndarray) -> np.ndarray:
        num_grams = max(len(symbols) - self._gram + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self._gram):
            hashes += symbols[offset : offset + num_grams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._gram_bits)


def allowed_edits(lengths, edit_ratio: float):
    return np.floor(np.multiply(lengths, edit_ratio) + 1e-9).astype(np.int64)


class _LshTables:
    """LSH tables over one window per piece, stored as a single sorted array.

    The low bits of an entry encode its piece and shift, and the high bits hold its hash key.
    """

    def __init__(
        self, embedding: CgkEmbedding, pieces: list[np.ndarray], starts: np.ndarray
    ):
        symbols = np.concatenate(pieces)
        offsets = sizes_to_offsets([len(piece) for piece in pieces])
        shifted_starts = concat_ranges(
            offsets[:-1] + starts, np.full(len(pieces), STRIDE)
        )
        self._walks = embedding
        self._low_bits = np.uint64((1 << len(shifted_starts).bit_length()) - 1)
        keys = np.vstack(
            [
                self._walks.keys(symbols, batch)
                for batch in self._walks.batches(shifted_starts)
            ]
        )
        entries = (
            keys & ~self._low_bits
            | np.arange(len(shifted_starts), dtype=np.uint64)[:, None]
        )
        self._entries = np.sort(entries, axis=None)

    def collisions(
        self, symbols: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct window starts, pieces and shifts that collide in any table."""
        results = [np.empty(0, np.int64)]
        radix = int(self._low_bits) + 1
        for starts in self._walks.batches(windows):
            keys = self._walks.keys(symbols, starts) & ~self._low_bits
            order = np.argsort(keys, axis=None)
            query_keys = keys.ravel()[order]
            bucket_starts = np.searchsorted(self._entries, query_keys)
            counts = (
                np.searchsorted(self._entries, query_keys | self._low_bits, "right")
                - bucket_starts
            )
            entries = (
                self._entries[concat_ranges(bucket_starts, counts)] & self._low_bits
            ).view(np.int64)
            hit_starts = np.repeat(starts[order // keys.shape[1]], counts)
            results.append(np.unique(hit_starts * radix + entries))
        starts, entries = np.divmod(np.concatenate(results), radix)
        return starts, *np.divmod(entries, STRIDE)


def _estimate_required_walks(
    width: int,
    end_width: int,
    pieces: list[np.ndarray],
    max_edits: np.ndarray,
    recall: float,
) -> int:
    """Estimate the walks needed to miss at most ``(1 - recall) / 2`` of each kind of edited copy."""
    rng = np.random.default_rng(width)
    originals = []
    copies = []
    for num_runs in np.repeat(CALIBRATION_EDIT_RUNS, CALIBRATION_COPIES):
        piece_id = rng.integers(len(pieces))
        originals.append(pieces[piece_id])
        copies.append(
            _apply_random_edits(pieces[piece_id], max_edits[piece_id], num_runs, rng)
        )
    symbols = np.concatenate(originals + copies)
    offsets = sizes_to_offsets([*map(len, originals + copies)])
    shifts = np.tile(rng.integers(STRIDE, size=len(copies)), 2)
    head_starts = offsets[:-1] + shifts
    tail_starts = offsets[1:] - end_width - shifts
    missed, num_walks = np.arange(len(copies)), 0
    while (
        np.bincount(missed // CALIBRATION_COPIES).max(initial=0)
        > CALIBRATION_COPIES * (1 - recall) / 2
    ):
        for window_width, starts in (
            (end_width, head_starts),
            (end_width, tail_starts),
            (width, head_starts),
        ):
            pair_starts = starts[np.concatenate([missed, missed + len(copies)])]
            keys = CgkEmbedding(
                window_width, range(num_walks, num_walks + WALKS_PER_ROUND)
            ).keys(symbols, pair_starts)
            missed = missed[(keys[: len(missed)] != keys[len(missed) :]).all(axis=1)]
        num_walks += WALKS_PER_ROUND
    return num_walks


def _apply_random_edits(
    piece: np.ndarray, num_edits: int, num_runs: int, rng
) -> np.ndarray:
    """Return a copy with runs totalling ``num_edits`` symbols inserted, substituted or deleted."""
    edited = piece.tolist()
    filler = rng.choice(piece, num_edits).tolist()
    operations = rng.integers(
        (3, len(piece)), size=(min(num_runs, num_edits), 2)
    ).tolist()
    for index, (edit_type, position) in enumerate(operations):
        run = filler[index :: len(operations)]
        edited[position : position + len(run) * (edit_type > 0)] = run * (edit_type < 2)
    return np.array(edited, np.uint8)


def _get_window_starts(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the distinct multiples of ``STRIDE`` covering the ranges; both bounds must be sorted."""
    starts = lows // STRIDE
    stops = highs // STRIDE + 1
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    return concat_ranges(starts, stops - starts) * STRIDE
