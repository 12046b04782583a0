"""Reading the named Parquet tables under a root folder, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tunecast.functions import schemas

# Declared schemas of the input tables; reading with them means no inference
# and a clear error when a landed file drifts.
TABLE_SCHEMAS = {
    "grid": schemas.GRID,
    "weather_hourly": schemas.WEATHER,
    "forecast_payloads": schemas.FORECAST_PAYLOADS,
    "chart_payloads": schemas.CHART_PAYLOADS,
    "info_payloads": schemas.INFO_PAYLOADS,
    "tag_payloads": schemas.TAG_PAYLOADS,
    "track_catalog": schemas.CATALOG,
    "track_staging": schemas.STAGING_BATCHES,
    "lyrics_scores": schemas.LYRICS_SCORES,
    "headlines": schemas.HEADLINES,
    "track_lyrics": schemas.TRACK_LYRICS,
}


def table_path(root: str, name: str) -> str:
    """Path of a named table under a tables folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read `<root>/<name>.parquet`; known tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    A session on one machine that names none gets a fresh local folder, which is
    registered as the checkpoint folder. On a cluster that is an error: executors
    would write to disks that no other node can read.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        registered = context._jsc.sc().getCheckpointDir()
        path = registered.get() if registered.isDefined() else None
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
        path = tempfile.mkdtemp(prefix="tunecast-")
        context.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/tunecast/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so that plans that use it several times compute it once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
