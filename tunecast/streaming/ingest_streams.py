"""Incremental ingest with Structured Streaming over landed payload files.

Each stream reads landed files with a declared schema, keeps its progress
in a checkpoint folder and writes every micro-batch with `foreachBatch`.
Outputs are keyed by the micro-batch id, so a micro-batch replayed after a
failure overwrites only its own output. The catalog streams land rows and then
apply whole batches or runs in order, however their files arrived. No watermark is
needed: late forecast rows are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.functions.text import STAGING_COLUMNS
from tunecast.operators.history import catalog_after
from tunecast.operators.weather import forecast_weather
from tunecast.plans import ingest
from tunecast.plans.recommend import recommendation_service
from tunecast.sources import files, fs


def file_stream(spark: SparkSession, folder: str, schema: str, glob: str | None,
                files_per_trigger: int | None) -> DataFrame:
    """Landed files as a stream of rows with a declared schema.

    `glob` picks entries of the folder: files, or tables that are folders of files themselves.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # In braces the entry is a pattern even without wildcards; a plain path would have to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand everything new in a stream to `handler`, batch by batch, and return when it is consumed."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_weather_stream_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The streamed weather table's rows in column order; none if nothing has landed yet."""
    cols = [c.split()[0] for c in schemas.WEATHER_CLASSIFIED.split(", ")]
    return _landed(spark, table_root, schemas.WEATHER_CLASSIFIED).select(*cols)


def stream_weather(spark: SparkSession, payload_folder: str, grid: DataFrame, table_root: str,
                   checkpoint: str, glob: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Append typed, classified weather rows for every newly landed forecast file.

    Each micro-batch writes to `batch_id=<id>/date=<day>` under the table; a
    replayed micro-batch overwrites its own folder. Returns the table.
    """
    source = file_stream(spark, payload_folder, schemas.FORECAST_PAYLOADS, glob, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = forecast_weather(grid, batch)
        files.write_parquet(rows, f"{table_root}/batch_id={batch_id}", mode="overwrite",
                            partition_by=["date"])

    run_stream(source, handle, checkpoint)
    return read_weather_stream_table(spark, table_root)


def _land(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Write every new micro-batch to `batch_id=<id>`; one that is replayed replaces its own rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files.write_parquet(batch, f"{folder}/batch_id={batch_id}", mode="overwrite")

    run_stream(stream, handle, checkpoint)


def stream_catalog_upserts(spark: SparkSession, staging_folder: str, catalog: DataFrame,
                           out_root: str, checkpoint: str, glob: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Keep the catalog upserted from landed staging batches, in ascending batch name.

    The stream only lands rows. When it has drained the folder, whole batches
    are applied in name order; rows of an earlier or already applied batch take
    the catalog back to the state before it. The new history is complete last,
    so a stopped run does the same work again. Returns the newest catalog.
    """
    landed_root = f"{out_root}/stream_batches"
    source = file_stream(spark, staging_folder, schemas.STAGING_BATCHES, glob, files_per_trigger)
    _land(source, landed_root, checkpoint)
    done, past = ingest.newest_history(spark, out_root)
    landed = _landed(spark, landed_root, schemas.STAGING_BATCHES)
    new = landed.where(F.col("batch_id") > done).agg(F.min("batch_name").alias("first"), F.max("batch_id").alias("last")).first()
    if new.first is None:
        return catalog if past is None else catalog_after(past)
    landed = landed.drop("batch_id")
    ingest.quarantine_batches(landed.where(F.col("batch_name") >= new.first), out_root)
    return ingest.redo_from(spark, catalog, ingest.placed(landed), F.lit(new.first), out_root, new.last)


def _landed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All landed rows with their batch_id; none if nothing has landed yet."""
    full = f"{schema}, batch_id bigint"
    return spark.read.schema(full).parquet(folder) if fs.list_children(spark, folder) else spark.createDataFrame([], full)


def stream_chart_runs(spark: SparkSession, chart_folder: str, info_payloads: DataFrame,
                      catalog: DataFrame, out_root: str, checkpoint: str,
                      glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed chart run in fetch order: stage, upsert, quarantine, dead-letter.

    The stream only lands pages. When it has drained the folder, runs are found
    over all landed pages, so a run whose pages come in several files is one
    run. Runs from the first changed one on are enriched in one pass and applied
    in order, on the catalog before them. Returns the newest catalog.
    """
    landed_root = f"{out_root}/pages"
    source = file_stream(spark, chart_folder, schemas.CHART_PAYLOADS, glob, files_per_trigger)
    _land(source, landed_root, checkpoint)
    done, past = ingest.newest_history(spark, out_root)
    pages = _landed(spark, landed_root, schemas.CHART_PAYLOADS)
    new = pages.where(F.col("batch_id") > done)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is None:
        return catalog if past is None else catalog_after(past)
    pages = pages.drop("batch_id")
    place = F.struct("run_start", "window")
    changed = ingest.runs_of_pages(pages, new.drop("batch_id")).agg(F.min(place).alias("run")).first().run
    first = F.struct(F.lit(changed.run_start).alias("run_start"), F.lit(changed.window).alias("window"))
    buckets = ingest.run_buckets(pages)
    entries = ingest.run_entries(pages, buckets=buckets.where(place >= first))
    landed = ingest.land_runs(spark, entries, info_payloads, f"{out_root}/landed/upto={last}", f"{out_root}/dead_letter/upto={last}")
    ingest.quarantine_runs(landed, out_root)
    batches = landed.select(place.alias("place"), F.col("run_start").alias("load_time"), *STAGING_COLUMNS)
    return ingest.redo_from(spark, catalog, batches, first, out_root, last)


def refresh_recommendations(spark: SparkSession, landed_folder: str, grid: DataFrame, weather: DataFrame, info_payloads: DataFrame, catalog: DataFrame,
                            out_root: str, forecast_glob: str | None = None, chart_glob: str | None = None) -> DataFrame:
    """Bring the service up to date with all landed responses, and write and return every district's recommendations.

    New forecasts are appended to the streamed weather table, which extends the loaded history; new chart
    runs give the next version of the catalog, with their quarantined rows and dead letters. Called again on
    the same folder without new responses, it returns the same rows.
    """
    new = stream_weather(spark, landed_folder, grid, f"{out_root}/weather", f"{out_root}/_weather_checkpoint", glob=forecast_glob)
    tracks = stream_chart_runs(spark, landed_folder, info_payloads, catalog, f"{out_root}/tracks", f"{out_root}/_tracks_checkpoint", glob=chart_glob)
    history = weather.unionByName(new.drop("weather_condition"))
    path = f"{out_root}/recommendations"
    files.write_parquet(recommendation_service(history, tracks, info_payloads), path, mode="overwrite")
    return spark.read.parquet(path)
