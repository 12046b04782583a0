"""When the forecast feed of a cell was down, kept up to date from the stream of landed responses.

Every micro-batch adds what it knows about slots and then writes the outages of the cells that it
brought responses for, as they are now. A late response so corrects what was reported before, and a
micro-batch that is repeated after a failure replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.sources import files, fs
from tunecast.sources.payloads import moment_of, with_parsed
from tunecast.streaming.ingest_streams import file_stream, run_stream

CELL = ["nx", "ny"]
SLOTS = "nx int, ny int, slot timestamp_ntz, good boolean, responses bigint, batch_id bigint"
REPORT = "nx int, ny int, outages array<struct<outage_start: timestamp_ntz, outage_end: timestamp_ntz, slots: bigint, responses: bigint>>, batch_id bigint"


def response_slots(forecast_payloads: DataFrame) -> DataFrame:
    """Per cell and forecast slot: whether some response was good, and the number of responses.

    A good response has status 200 and a list with at least one item. Rows whose date or time does not exist are ignored.
    """
    moment = F.when(F.col("base_time").endswith("30"), moment_of("base_date", "base_time"))
    parsed = with_parsed(forecast_payloads.select(*CELL, moment.alias("slot"), "status", "body").where("slot is not null"), "body", schemas.FORECAST_ITEMS_BODY)
    good = F.coalesce((F.col("status") == 200) & (F.size("b.response.body.items.item") > 0), F.lit(False))
    return parsed.groupBy(*CELL, "slot").agg(F.max(good).alias("good"), F.count("*").alias("responses"))


def outages(slots: DataFrame) -> DataFrame:
    """Per cell, its unbroken runs of hourly slots without a good response; an empty list for a cell without any."""
    known = slots.groupBy(*CELL, "slot").agg(F.max("good").alias("good"), F.sum("responses").alias("responses"))
    down = known.where("not good")
    # Slots of a run are as far from the first one as their numbers.
    place = F.row_number().over(Window.partitionBy(*CELL).orderBy("slot"))
    run = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:30:00").cast("timestamp_ntz"), "slot") - place
    runs = down.withColumn("run", run).groupBy(*CELL, "run").agg(
        F.min("slot").alias("outage_start"), F.max("slot").alias("outage_end"), F.count("*").alias("slots"), F.sum("responses").alias("responses"))
    found = F.array_sort(F.collect_list(F.struct("outage_start", "outage_end", "slots", "responses"))).alias("outages")
    return known.select(*CELL).distinct().join(runs.groupBy(*CELL).agg(found), CELL, "left").select(
        *CELL, F.coalesce("outages", F.array().cast("array<struct<outage_start: timestamp_ntz, outage_end: timestamp_ntz, slots: bigint, responses: bigint>>")).alias("outages"))


def reported_outages(spark: SparkSession, root: str) -> DataFrame:
    """The outages as last reported: nx, ny, outage_start, outage_end, slots, responses."""
    there = fs.list_children(spark, f"{root}/reports")
    reports = spark.read.schema(REPORT).parquet(f"{root}/reports") if there else spark.createDataFrame([], REPORT)
    newest = reports.groupBy(*CELL).agg(F.max(F.struct("batch_id", "outages")).alias("last"))
    return newest.select(*CELL, F.inline("last.outages"))


def stream_outages(spark: SparkSession, payload_folder: str, root: str, checkpoint: str, glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Read all newly landed forecast responses and return the outages known then."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files.write_parquet(response_slots(batch), f"{root}/slots/batch_id={batch_id}", mode="overwrite")
        known = spark.read.schema(SLOTS).parquet(f"{root}/slots").where(F.col("batch_id") <= batch_id)
        touched = known.where(F.col("batch_id") == batch_id).select(*CELL).distinct()
        files.write_parquet(outages(known.join(touched, CELL, "left_semi")), f"{root}/reports/batch_id={batch_id}", mode="overwrite")

    run_stream(file_stream(spark, payload_folder, schemas.FORECAST_PAYLOADS, glob, files_per_trigger), handle, checkpoint)
    return reported_outages(spark, root)
