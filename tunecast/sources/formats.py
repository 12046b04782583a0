"""CSV against Parquet: write one table both ways, load both, record size and load time."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.sources import files, fs

# The load targets keep counts as int, as the comparison tables declare them.
NARROW_CATALOG = (
    "artist string, title string, play_cnt int, listener_cnt int, tag1 string, tag2 string, "
    "tag3 string, tag4 string, tag5 string, load_time timestamp_ntz"
)
METRICS = (
    "run_id string, format string, record_count bigint, file_size_mb double, path string, "
    "load_secs double"
)


def narrow_counts(catalog: DataFrame) -> DataFrame:
    """Counts narrowed to int (an out-of-range count fails loudly under ANSI mode)."""
    return catalog.withColumn("play_cnt", F.col("play_cnt").cast("int")).withColumn(
        "listener_cnt", F.col("listener_cnt").cast("int")
    )


def generate_tracks(spark: SparkSession, size_mb: float, as_of) -> DataFrame:
    """size_mb * 1048576 // 150 identical catalog rows, for load tests."""
    n = int(size_mb * 1048576 // 150)
    return spark.range(n).select(
        F.lit("dummy_artist").alias("artist"), F.lit("dummy_title").alias("title"),
        F.lit(123).cast("bigint").alias("play_cnt"), F.lit(45).cast("bigint").alias("listener_cnt"),
        *[F.lit(t).alias(f"tag{i + 1}") for i, t in enumerate(["rock", "pop", "jazz", "metal", "folk"])],
        F.lit(as_of).cast("timestamp_ntz").alias("load_time"),
    )


def _timed_load(action) -> float:
    start = time.perf_counter()
    action()
    return round(time.perf_counter() - start, 2)


def compare_formats(spark: SparkSession, catalog: DataFrame, root: str,
                    run_id: str | None = None) -> DataFrame:
    """Write the table as CSV and as Snappy Parquet, load each into its own table,
    append one metrics row per format, and return this run's metrics rows."""
    run_id = run_id or uuid.uuid4().hex[:12]
    data = narrow_counts(catalog.select(*[c.split()[0] for c in schemas.CATALOG.split(", ")]))
    csv_path = f"{root}/files/{run_id}/tracks_csv"
    pq_path = f"{root}/files/{run_id}/tracks_parquet"
    files.write_csv(data, csv_path)
    files.write_parquet(data, pq_path)

    csv_table = f"{root}/tables/data_csv"
    pq_table = f"{root}/tables/data_parquet"
    csv_secs = _timed_load(lambda: files.append_csv(spark, csv_path, csv_table, NARROW_CATALOG))
    pq_secs = _timed_load(lambda: files.append_parquet(spark, pq_path, pq_table, NARROW_CATALOG))

    rows = []
    for fmt, path, secs, suffix in (("csv", csv_path, csv_secs, ".csv"),
                                    ("parquet", pq_path, pq_secs, ".parquet")):
        size_mb = round(fs.total_size(spark, path, suffix) / 1048576, 2)
        rows.append((run_id, fmt, path, size_mb, max(secs, 0.01)))
    meta = spark.createDataFrame(rows, "run_id string, format string, path string, "
                                       "file_size_mb double, load_secs double")
    counts = (
        files.read_csv(spark, csv_path, NARROW_CATALOG).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("csv").alias("format"), "n")
        .unionByName(
            spark.read.parquet(pq_path).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("parquet").alias("format"), "n")
        )
    )
    metrics = meta.join(counts, "format").select(
        "run_id", "format", F.col("n").alias("record_count"),
        F.greatest(F.col("file_size_mb"), F.lit(0.01)).alias("file_size_mb"), "path", "load_secs",
    )
    files.write_parquet(metrics, f"{root}/tables/format_metrics", mode="append")
    return spark.read.schema(METRICS).parquet(f"{root}/tables/format_metrics").filter(
        F.col("run_id") == run_id
    )
