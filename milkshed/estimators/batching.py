"""Stack the series of an Arrow batch into matrices for vectorised processing with NumPy."""

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import batched

import numpy as np


def get_padded_width(n_months: int, step: int = 144) -> int:
    """Round a series' length up to a multiple of ``step``.

    The width depends only on the series, so the rest of the batch cannot affect its floating-point
    rounding. ``step`` must span whole years. A larger step adds padding but lets more series share
    a block.
    """
    return math.ceil(n_months / step) * step


def pad_and_stack(
    series: list[np.ndarray], width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one series per row, and a mask of its observed entries."""
    lengths = np.array([len(values) for values in series])
    observed = np.arange(width or lengths.max()) < lengths[:, None]
    matrix = np.zeros(observed.shape)
    matrix[observed] = np.concatenate(series)
    return matrix, observed


def pieces(n_rows: int, max_size: int) -> list[slice]:
    """Split ``n_rows`` rows into the fewest evenly sized slices of at most ``max_size`` rows."""
    n_chunks = math.ceil(n_rows / max_size)
    return [
        slice(i * n_rows // n_chunks, (i + 1) * n_rows // n_chunks)
        for i in range(n_chunks)
    ]


def fit_in_blocks(
    rows: list[dict], key_fn: Callable, fit_block: Callable, block_size: int
) -> list[dict]:
    """Group rows by ``key_fn`` and call ``fit_block(rows, *key)`` per block; keep input order."""
    _raise_malloc_threshold()
    indices_by_key = defaultdict(list)
    for idx, row in enumerate(rows):
        indices_by_key[key_fn(row)].append(idx)
    results = [None] * len(rows)
    for key, indices in indices_by_key.items():
        for block in batched(indices, block_size):
            for idx, result in zip(block, fit_block([rows[i] for i in block], *key)):
                results[idx] = result
    return results


def _raise_malloc_threshold() -> None:
    """Allocate and free a large array so that glibc reuses the memory of all smaller ones.

    This raises its dynamic mmap threshold. Otherwise, each step's arrays are returned to the OS
    and have to be zeroed again.
    """
    np.empty(31 * 2**20, np.uint8)
