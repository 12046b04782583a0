"""Reading vector columns: which rows take part, and their values as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has numbers only: no null, NaN or infinite entry."""
    size = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < size, F.lit(False))), F.lit(False))


def common_length(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """The length that most vectors have, the longer one of equally common ones, and how many have it; (0, 0) for no rows."""
    lengths = df.groupBy(F.size(f"`{vector_col}`").alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return (row["length"], row["count"]) if row else (0, 0)


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors of equal length, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
