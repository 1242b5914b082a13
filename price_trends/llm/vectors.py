"""Vector columns as numpy sees them, and which of their rows can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str, length: int) -> Column:
    """Whether a vector has ``length`` components, all finite and not all zero."""
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    column = F.col(vector)
    return F.coalesce((F.size(column) == length) & ~F.exists(column, broken) & F.exists(column, lambda x: x != 0), F.lit(False))


def usual_length(table: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors; 0 if there are none."""
    found = (table.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
             .orderBy(F.col("count").desc(), "length").first())
    return found["length"] if found else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def sample(table: DataFrame, key: str, vector: str, limit: int, total: int) -> np.ndarray:
    """About ``limit`` vectors, chosen by a hash of their key, for fitting an index."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / float(1 << 53)
    rows = table.where(place < limit / max(1, total)).select(key, vector).limit(2 * limit).toArrow()
    rows = rows.sort_by(key)
    return matrix(rows.column(vector))
