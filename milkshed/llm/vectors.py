"""Validation, sampling and matrix conversion for rows of ``vec_id`` and ``embedding``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

IS_FINITE_NONZERO = """forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))
    AND exists(embedding, x -> x != 0)"""


def sample_vectors(vectors: DataFrame, max_rows: int, salt: str) -> pa.Table:
    """Sample up to ``max_rows`` vectors by id hash. Tasks send only about twice that many."""
    id_hash = pmod(xxhash64("vec_id", lit(salt)), lit(1 << 40))
    total = vectors.count()
    prefiltered = vectors.filter(id_hash / (1 << 40) * total < 2 * max_rows)
    return prefiltered.orderBy(id_hash, "vec_id").limit(max_rows).toArrow()


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    return matrix[:, :width]
