"""Join helpers that broadcast a side only behind a checked size bound.

A broadcast copies a table to every executor, so it is only safe when its
size is known to be small. `fits_broadcast` checks a row count against a
limit at run time, and callers otherwise leave the join to Spark's shuffle
join (with AQE free to convert it later from real statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast explicitly (a few MB of narrow rows).
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows; counting stops after `max_rows + 1`."""
    return df.limit(max_rows + 1).count() <= max_rows


def hashed(df: DataFrame) -> DataFrame:
    """The side of a join that is kept in hash tables, so that the other, larger side is never sorted.

    Up to `DEFAULT_BROADCAST_ROWS` rows are broadcast; beyond that each task holds its part.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def by_size_bound(df: DataFrame, bound_rows: int) -> DataFrame:
    """`broadcast(df)` for a side whose row count is bounded by construction.

    Used for results of a top-k or limit, whose size is the parameter itself.
    """
    if bound_rows > DEFAULT_BROADCAST_ROWS:
        return df
    return F.broadcast(df)


def materialize_bounded(df: DataFrame) -> DataFrame:
    """Write a small result whose size is bounded by construction (a top-k) to the
    shared checkpoint folder and read it from there.

    A plan that uses the same top-k several times (keys for a lookup, a union,
    an anti join) then computes it once, and its lineage is cut.
    """
    from tunecast.sources.tables import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
