"""Ordering operators: positions over a whole sorted table and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions within a partition live in the low 33 bits of monotonically_increasing_id.
_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add 1-based positions in `order` over the whole table, without one-task windows.

    The table is range-partitioned and sorted within partitions; each row's
    position is its partition's offset (from per-partition counts, one small
    row per partition) plus its index inside the partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    out = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int")
    )
    return out.drop("_mid", "_pid", "_off")


# Parts of a group whose first rows are found separately.
PARTS = 64


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], limit: int,
                  name: str = "rank") -> DataFrame:
    """The first `limit` rows of each group in `order`, numbered 1..limit.

    Spark applies the limit per group before the shuffle (WindowGroupLimit), so
    a hot group sends at most `limit` rows per task across the network. Longer
    lists are first cut within 64 parts of each group, so that no single task
    merges the lists of all others.
    """
    if limit > 1:
        part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(PARTS))
        w = Window.partitionBy(*keys, "_part").orderBy(*order)
        df = df.withColumn("_part", part).withColumn(name, F.row_number().over(w))
        df = df.filter(F.col(name) <= limit).drop("_part", name)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= limit)


def top_k(df: DataFrame, order: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """The first `limit` rows of the whole table, numbered 1..limit.

    The limit runs as a per-task top-k and a merge (TakeOrderedAndProject);
    numbering afterwards touches only `limit` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
