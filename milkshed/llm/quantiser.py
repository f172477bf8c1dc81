"""Binary codes by iterative quantisation (Gong and Lazebnik, CVPR 2011), for multi-index hashing.

Vectors are normalised, centred and projected onto their principal components. A learned rotation
moves them close to the vertices of a hypercube, which balances the bits, and the nearest vertex is
the code. Additional randomly initialised rotations extend the code. It is then split into
substrings, each the key of one hash table (Norouzi, Punjani and Fleet, CVPR 2012): codes whose
Hamming distance is less than the number of tables must collide in at least one table, and more
distant codes are still likely to.

The collision probability is measured on calibration pairs whose cosine equals the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np

PCA_COMPONENTS = 64
ROTATION_STEPS = 20
# The key space exceeds the vector count by two to this power, so chance collisions are rare.
EXTRA_KEY_BITS = 4
MAX_KEY_BITS = 48
# Keys are shortened until this many tables reach the target recall. Zero-bit keys always reach it.
MAX_TABLES = 48
CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors so that similar ones share a key and are within Hamming ``radius``."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int

    @property
    def width(self) -> int:
        return len(self.centre)

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (normalise_rows(vectors) - self.centre) @ self.projection > 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's code as one integer key per hash table."""
        key_bits = self.projection.shape[1] // self.tables
        substrings = self.bits(vectors).reshape(len(vectors), self.tables, key_bits)
        return substrings @ (1 << np.arange(key_bits))


def fit_quantiser(
    sample: np.ndarray, n_rows: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser for ``n_rows`` vectors, holding out half of ``sample`` for calibration."""
    rng = np.random.default_rng(0)
    sample = normalise_rows(sample)
    train = sample[: math.ceil(len(sample) / 2)]
    held_out = sample[len(sample) // 2 :]
    centre = train.mean(axis=0)
    components = np.linalg.eigh((train - centre).T @ (train - centre))[1][
        :, -PCA_COMPONENTS:
    ]
    points = ((train - centre) @ components).astype(np.float32)
    max_key_bits = min(n_rows.bit_length() + EXTRA_KEY_BITS, MAX_KEY_BITS)
    n_rotations = math.ceil(MAX_TABLES * max_key_bits / components.shape[1])
    projection = components @ np.hstack(
        [learn_rotation(points, rng) for _ in range(n_rotations)]
    )

    full_quantiser = Quantiser(centre, projection, 1, 0)
    originals = held_out[rng.integers(len(held_out), size=CALIBRATION_PAIRS)]
    # A near-duplicate may deviate in any direction, or along the axes in which the data varies.
    direction_sets = rng.normal(size=originals.shape), rng.permutation(originals)
    trial_diffs = [
        full_quantiser.bits(originals)
        != full_quantiser.bits(_rotate_towards(originals, directions, threshold))
        for directions in direction_sets
    ]
    key_bits, n_tables = _choose_index_shape(trial_diffs, max_key_bits, recall)
    code_bits = key_bits * n_tables
    max_distance = max(
        bit_diffs[:, :code_bits].sum(axis=1).max() for bit_diffs in trial_diffs
    )
    return Quantiser(
        centre,
        projection[:, :code_bits],
        n_tables,
        int(max_distance + math.sqrt(code_bits)),
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0].astype(
        points.dtype
    )
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, so squares cannot overflow and no precision is lost."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate_towards(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = normalise_rows(
        directions
        - unit_vectors * (unit_vectors * directions).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _choose_index_shape(
    trial_diffs: list[np.ndarray], max_key_bits: int, recall: float
) -> tuple[int, int]:
    """Return the longest key, then the fewest tables, that reach ``recall`` on every trial set."""
    for key_bits in range(max_key_bits, 0, -1):
        min_recall = np.ones(MAX_TABLES)
        for bit_diffs in trial_diffs:
            by_table = bit_diffs[:, : MAX_TABLES * key_bits].reshape(
                -1, MAX_TABLES, key_bits
            )
            missed = np.logical_and.accumulate(by_table.any(axis=2), axis=1)
            min_recall = np.minimum(min_recall, 1 - missed.mean(axis=0))
        if min_recall[-1] >= recall:
            return key_bits, 1 + int(np.argmax(min_recall >= recall))
    return 0, 1
