"""File sinks and sources: CSV and Parquet batches, the grid CSV, JSON snapshots.

CSV is written and read with options that round-trip text exactly: NULL is
written as a marker, '' as a quoted empty string, and leading or trailing
spaces and tabs are kept. Every read declares its schema, so nothing is
inferred (e.g. a time '0030' stays text).
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.sources import fs

NULL_MARKER = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def batch_suffix() -> str:
    """Eight lower-case hex digits naming one write batch."""
    return secrets.token_hex(4)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header by column position into a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


# Backslash and line breaks are written as two characters, so that a record stays on one line (and
# files stay splittable) and no text equals the NULL marker.
CSV_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def _texts(df: DataFrame, change) -> DataFrame:
    """`change` applied to every text column."""
    return df.select(*[change(F.col(f"`{n}`")).alias(n) if t == "string" else F.col(f"`{n}`") for n, t in df.dtypes])


def _escaped(text: Column) -> Column:
    for plain, written in CSV_ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _restored(text: Column) -> Column:
    # An escaped backslash is set aside as a NUL character pair first, so that "\\\\n" is not read as a line break.
    aside = F.lit("\x00\x01")
    text = F.replace(text, F.lit("\\\\"), aside)
    text = F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.replace(text, aside, F.lit("\\"))


def read_batch_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV that `write_csv` wrote, with its texts restored."""
    return _texts(read_csv(spark, path, schema), _restored)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write CSV with a header; with `partition_by`, only the partitions written are replaced."""
    kept = set(partition_by or [])
    texts = df.select(*[_escaped(F.col(f"`{n}`")).alias(n) if t == "string" and n not in kept else F.col(f"`{n}`") for n, t in df.dtypes])
    writer = texts.write.options(**CSV_WRITE_OPTIONS).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write a Snappy Parquet batch."""
    writer = df.write.option("compression", "snappy").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_grid(spark: SparkSession, path: str) -> DataFrame:
    """The district grid CSV as typed rows; a missing district name becomes ''."""
    grid = read_csv(spark, path, schemas.GRID)
    return grid.select("level1", F.coalesce(F.col("level2"), F.lit("")).alias("level2"), "nx", "ny")


def load_staging(spark: SparkSession, batch_path: str, table_path: str) -> DataFrame:
    """Replace the staging table with one landed Parquet batch read with the staging schema."""
    batch = spark.read.schema(schemas.STAGING).parquet(batch_path)
    write_parquet(batch, table_path, mode="overwrite")
    return spark.read.schema(schemas.STAGING).parquet(table_path)


def append_parquet(spark: SparkSession, batch_path: str, table_path: str, schema: str,
                   partition_by: list[str] | None = None) -> None:
    """Append a Parquet batch to a table (no dedup)."""
    write_parquet(spark.read.schema(schema).parquet(batch_path), table_path, "append", partition_by)


def append_csv(spark: SparkSession, csv_path: str, table_path: str, schema: str,
               partition_by: list[str] | None = None) -> None:
    """Append a CSV batch to a Parquet table by column position (no dedup)."""
    write_parquet(read_batch_csv(spark, csv_path, schema), table_path, "append", partition_by)


def snapshot_json(spark: SparkSession, compute, path: str, schema: str) -> DataFrame:
    """Serve rows from a saved JSON snapshot, computing and saving it only when absent.

    An existing complete snapshot is returned unchanged and never expires or
    gets overwritten; an empty result is not saved.
    """
    if not fs.is_complete(spark, path):
        rows = compute()
        if rows.limit(1).count() > 0:
            # What is there without its marker is left from an interrupted write: replace it.
            rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        else:
            return rows
    return spark.read.schema(schema).json(path)
