"""Reading embedding columns inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """True for vectors without null, NaN or infinite components that are not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows with an id and a usable vector."""
    return vectors.where(F.col(id_column).isNotNull() & usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))


def by_length(column: pa.Array | pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix of doubles) for each vector length in a list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    found = []
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        found.append((at, values[starts[at][:, None] + np.arange(n)]))
    return found
