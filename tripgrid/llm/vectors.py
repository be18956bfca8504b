"""Embedding conversion, normalization and sampling shared by the two vector searches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgrid.kernels import ragged
from tripgrid.llm.frames import bounded_sample

IS_USABLE = (
    "coalesce(forall(vector, x -> x IS NOT NULL AND abs(x) < DOUBLE('inf')) "
    "AND exists(vector, x -> x != 0), false)"
)
# Maximum number of scalar values in a sample, regardless of vector dimension.
_MAX_SAMPLE_VALUES = 2**23


def as_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` as ``id`` and ``embedding`` as ``vector``, keeping float32 to save space."""
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector_type = "array<float>" if is_float32 else "array<double>"
    return embeddings.selectExpr(
        "BIGINT(vec_id) AS id", f"CAST(embedding AS {vector_type}) AS vector"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < ragged.list_lengths(vectors)[:, None]] = (
        ragged.flatten_lists(vectors)
    )
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


class Shape(NamedTuple):
    """Row count and maximum vector dimension of a table."""

    n_rows: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Shape":
        return cls(
            *vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()
        )


def sample_limit(size: int, width: int) -> int:
    """Cap ``size`` at the number of vectors that fit in 64 MB."""
    return max(min(size, _MAX_SAMPLE_VALUES // width), 1)


def sample_unit_vectors(vectors: DataFrame, size: int, width: int) -> np.ndarray:
    """Sample at most ``sample_limit`` vectors and L2-normalize them."""
    sample = bounded_sample(vectors, sample_limit(size, width), "id", "vector")
    return l2_normalize(to_matrix(sample.select("vector").toArrow()["vector"], width))
