"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors of the whole table have; the smaller of equally common ones, 1 without vectors."""
    sizes = vectors.select(F.size("embedding").alias("size")).where("size > 0").groupBy("size").count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 1


def matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are usable vectors of this length, in double precision, and their numbers.

    Null and zero vectors and those with null or non-finite parts are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == length)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(-1, length)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return values[good], rows[good]


def norms(values: np.ndarray) -> np.ndarray:
    return np.sqrt((values * values).sum(axis=1))


def from_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length from a binary column of doubles."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.float64).reshape(len(parts), -1)


def to_bytes(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())
