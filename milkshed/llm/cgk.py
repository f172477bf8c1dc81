"""Locality-sensitive hashing (LSH) for edit distance, and exact search to verify candidates.

The hash keys are based on the random-walk embedding of Chakraborty, Goldenberg and Koucky (STOC
2016). Each step emits the character under a pointer, and a random bit for that step and character
decides whether the pointer advances. Walks over two similar strings resynchronise after every edit,
so their outputs have a small Hamming distance and often agree at a few sampled positions.
"""

import numpy as np

from milkshed.llm.words import mix64

STEPS_PER_CHARACTER = 2
TABLES_PER_WALK = 8
SAMPLED_POSITIONS = 6
MAX_CELLS_PER_BATCH = 1 << 23


class CgkEmbedding:
    """Random walks over fixed-width windows, each with several LSH tables of sampled positions."""

    def __init__(self, width: int, walk_ids: range):
        self.width = width
        num_steps = STEPS_PER_CHARACTER * width
        rngs = [np.random.default_rng([width, walk_id]) for walk_id in walk_ids]
        moves = np.stack(
            [rng.integers(0, 2, (num_steps, 256), np.uint8) for rng in rngs], 1
        )
        # Symbol 0 terminates every window, so the pointer never advances past it.
        moves[:, :, 0] = 0
        self._moves = moves.reshape(num_steps, -1)
        # Sample one position per segment of the output, since nearby positions are correlated.
        shape = TABLES_PER_WALK, SAMPLED_POSITIONS
        jitter = np.stack([rng.random(shape) for rng in rngs])
        positions = (
            (np.arange(SAMPLED_POSITIONS) + jitter) * num_steps / SAMPLED_POSITIONS
        )
        self._positions = positions.astype(np.int64)
        self._tables = np.arange(
            walk_ids.start * TABLES_PER_WALK,
            walk_ids.stop * TABLES_PER_WALK,
            dtype=np.uint64,
        )

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one LSH key per table for the window at each start. Symbols must be 1 to 255."""
        num_walks = len(self._positions)
        num_steps = len(self._moves)
        windows = np.zeros((len(starts), self.width + 1), np.uint8)
        windows[:, :-1] = symbols.take(
            starts[:, None] + np.arange(self.width), mode="clip"
        )
        pointers = np.tile(np.arange(0, windows.size, self.width + 1), (num_walks, 1))
        move_offsets = np.arange(num_walks)[:, None] * 256
        embeddings = np.empty((num_steps, num_walks, len(starts)), np.uint8)
        for moves, output in zip(self._moves, embeddings):
            windows.take(pointers, out=output, mode="clip")
            pointers += moves.take(move_offsets + output, mode="clip")
        keys = np.repeat(self._tables, len(starts)).reshape(
            num_walks, TABLES_PER_WALK, -1
        )
        for positions in np.moveaxis(self._positions, 2, 0):
            keys = (
                keys << np.uint64(8)
                | embeddings[positions, np.arange(num_walks)[:, None]]
            )
        return mix64(keys.reshape(len(self._tables), -1).T)

    def batches(self, starts: np.ndarray) -> list[np.ndarray]:
        """Split ``starts`` into batches whose embeddings fit in a few megabytes."""
        batch_size = max(
            MAX_CELLS_PER_BATCH // (len(self._positions) * len(self._moves)), 1
        )
        return [starts[i : i + batch_size] for i in range(0, len(starts), batch_size)]


def find_closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance and span of the substring of ``text`` closest to ``pattern``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def edit_distance(source: str, target: str) -> int:
    """Compute the Levenshtein distance by dynamic programming. Intended for short strings."""
    if source == target:
        return 0
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the first end offset that achieves it.

    Uses Myers' bit-parallel search (JACM 1999).
    """
    char_masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        match_mask = char_masks.get(character, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best
