"""Ingest jobs: forecast responses into weather history, chart runs into the catalog.

Catalog versions. Plain Parquet has no in-place update, so a single upsert
writes the whole next catalog to a new `v<seq>_<batch>` folder and marks it
complete with `_SUCCESS`; readers take the newest complete version, so the
previous one stays readable until the next is done. A rerun finds its
version complete and skips it. Many batches at once go into one history table
that holds the catalog after each of them (`operators.history`). Side outputs
(quarantine, dead letters) are written per batch into their own folders and
overwritten on a rerun, never appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.functions.text import CATALOG_COLUMNS, STAGING_COLUMNS
from tunecast.operators import catalog as cat
from tunecast.operators import history as hist
from tunecast.operators import lookups
from tunecast.operators.weather import forecast_weather
from tunecast.plans.joins import DEFAULT_BROADCAST_ROWS
from tunecast.sources import files, fs, payloads
from tunecast.sources.tables import stored

VERSION_PREFIX = "v"


# ----------------------------------------------------------------------------- weather

def slot_file_name() -> Column:
    """weather_data_<yyyyMMdd>_<HHmm>.csv, the batch file of a forecast slot."""
    return F.concat(
        F.lit("weather_data_"), F.date_format("date", "yyyyMMdd"), F.lit("_"), F.col("time"),
        F.lit(".csv"),
    )


def write_slot_batches(weather: DataFrame, csv_root: str) -> None:
    """Write each (date, time) slot's rows as one CSV batch with a header.

    Files live in `batch_file=weather_data_<date>_<time>.csv` folders; writing a
    slot again replaces only that slot's file (dynamic partition overwrite).
    """
    named = weather.withColumn("batch_file", slot_file_name())
    files.write_csv(named.repartition("batch_file"), csv_root, partition_by=["batch_file"])


def load_slot_batches(spark: SparkSession, csv_root: str, table_root: str,
                      schema: str = schemas.WEATHER_CLASSIFIED) -> DataFrame:
    """Append every slot batch under a folder to the weather table, partitioned by date, by column position."""
    batches = files.read_batch_csv(spark, csv_root, schema + ", batch_file string").drop("batch_file")
    files.write_parquet(batches, table_root, mode="append", partition_by=["date"])
    return read_weather_table(spark, table_root)


def read_weather_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The weather table's rows in column order."""
    cols = [c.split()[0] for c in schemas.WEATHER_CLASSIFIED.split(", ")]
    return spark.read.parquet(table_root).select(*cols)


def weather_ingest(spark: SparkSession, grid_csv: str, forecast_payloads: DataFrame,
                   work_root: str) -> DataFrame:
    """Forecast responses + grid CSV -> slot CSV batches -> appended weather table.

    Each call has a batch folder of its own and appends only what it wrote.
    Returns the weather table after the load.
    """
    grid = files.scan_grid(spark, grid_csv)
    rows = forecast_weather(grid, forecast_payloads)
    batches = f"{work_root}/batches/load-{files.batch_suffix()}"
    write_slot_batches(rows, batches)
    return load_slot_batches(spark, batches, f"{work_root}/weather")


# ----------------------------------------------------------------------------- catalog versions

def version_dirs(spark: SparkSession, catalog_root: str) -> list[str]:
    """Complete catalog versions, oldest first."""
    names = [n for n in fs.list_children(spark, catalog_root) if n.startswith(VERSION_PREFIX)]
    return [n for n in sorted(names) if fs.is_complete(spark, f"{catalog_root}/{n}")]


def version_name(seq: int, batch_name: str) -> str:
    """Folder name of a catalog version: sequence number and batch name."""
    return f"{VERSION_PREFIX}{seq:08d}_{batch_name}"


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A catalog version read with the declared catalog schema."""
    return spark.read.schema(schemas.CATALOG).parquet(path)


def publish_version(catalog: DataFrame, catalog_root: str, name: str) -> str:
    """Write a complete catalog version; `_SUCCESS` marks it readable."""
    path = f"{catalog_root}/{name}"
    files.write_parquet(catalog.select(*CATALOG_COLUMNS), path, mode="overwrite")
    return path


def apply_batch(spark: SparkSession, base: DataFrame, batch: DataFrame, batch_name: str,
                as_of, out_root: str, seq: int, batch_rows: int | None = None,
                quarantined: bool = False) -> DataFrame:
    """Upsert one staging batch onto `base`, writing its version and side outputs.

    Quarantined rows go to `quarantine/batch=<name>`; a rerun overwrites them.
    `batch_rows`, when known, decides the broadcast without another count;
    `quarantined` says the batch's quarantine rows were already written.
    """
    catalog_root = f"{out_root}/catalog"
    name = version_name(seq, batch_name)
    path = f"{catalog_root}/{name}"
    if not fs.is_complete(spark, path):
        batch = batch.select(*STAGING_COLUMNS)
        # Side output first: a version is complete only once everything of its batch is written.
        if not quarantined:
            bad = cat.quarantine_tracks(batch, as_of)
            files.write_parquet(bad, f"{out_root}/quarantine/batch={batch_name}", mode="overwrite")
        small = None if batch_rows is None else batch_rows <= DEFAULT_BROADCAST_ROWS
        publish_version(cat.upsert_catalog(base, batch, as_of, small), catalog_root, name)
    return read_catalog(spark, path)


def catalog_upsert(spark: SparkSession, catalog: DataFrame, staging_batches: DataFrame,
                   batch_name: str, as_of, out_root: str) -> DataFrame:
    """The next catalog for one batch, written as a new complete version."""
    batch = cat.batch_rows(staging_batches, batch_name)
    return apply_batch(spark, catalog, batch, batch_name, as_of, out_root, 1)


def newest_history(spark: SparkSession, out_root: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest complete catalog history; -1 and None before the first."""
    numbers = [int(n.split("=")[1]) for n in fs.list_children(spark, f"{out_root}/history")]
    for number in sorted(numbers, reverse=True):
        path = f"{out_root}/history/upto={number}"
        if fs.is_complete(spark, path):
            return number, spark.read.parquet(path)
    return -1, None


def redo_from(spark: SparkSession, catalog: DataFrame, batches: DataFrame, first: Column, out_root: str, number: int) -> DataFrame:
    """Write history `number`: the newest one before the batch at `first`, then `batches` from there on.

    Returns the newest catalog. A stopped write leaves the previous history in
    force, so the same call does the work again.
    """
    past = newest_history(spark, out_root)[1]
    if past is None:
        past = hist.start_history(catalog, batches.schema["place"].dataType)
    later = batches.where(F.col("place") >= first)
    files.write_parquet(hist.apply_batches(hist.history_before(past, first), later), f"{out_root}/history/upto={number}")
    return hist.catalog_after(newest_history(spark, out_root)[1])


LISTING_PAGE = 1000


def name_time_column(batch_name: Column) -> Column:
    """The yyyyMMdd_HHmmss time in a batch name column, as a wall-clock timestamp."""
    stamp = F.regexp_extract(batch_name, r"(\d{8}_\d{6})", 1)
    return F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd_HHmmss"))


def quarantine_batches(staging_batches: DataFrame, out_root: str) -> None:
    """Quarantine the invalid rows of many batches in one job, each at its batch's time.

    Rows land in `quarantine/batch=<name>`, the folder a single-batch upsert
    writes; only the batches present are replaced on a rerun.
    """
    bad = cat.quarantine_tracks(staging_batches, name_time_column(F.col("batch_name")))
    out = bad.withColumn("batch", F.col("batch_name")).drop("batch_name")
    out.write.option("compression", "snappy").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).partitionBy("batch").parquet(f"{out_root}/quarantine")


def name_time(batch_name: str) -> dt.datetime:
    """The yyyyMMdd_HHmmss time in a batch name, as a wall-clock datetime."""
    import re

    m = re.search(r"(\d{8}_\d{6})", batch_name)
    if not m:
        raise ValueError(f"batch name without a time: {batch_name!r}")
    return dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")


def placed(staging_batches: DataFrame) -> DataFrame:
    """Staging rows with their batch's place in the order (its name) and its time."""
    name = F.col("batch_name")
    return staging_batches.select(name.alias("place"), name_time_column(name).alias("load_time"), *STAGING_COLUMNS)


def catalog_replay(spark: SparkSession, catalog: DataFrame, staging_batches: DataFrame, out_root: str) -> DataFrame:
    """Apply every staging batch in batch-name order; the history keeps the catalog after each.

    Called again on the same folder, it goes on from the first batch that was
    not applied yet.
    """
    number, _ = newest_history(spark, out_root)
    names = staging_batches.select("batch_name").distinct()
    new = names
    if number >= 0:
        new = names.join(spark.read.parquet(f"{out_root}/applied/upto={number}"), "batch_name", "left_anti")
    first = new.agg(F.min("batch_name")).first()[0]
    if first is None:
        return catalog if number < 0 else hist.catalog_after(newest_history(spark, out_root)[1])
    quarantine_batches(staging_batches.where(F.col("batch_name") >= first), out_root)
    files.write_parquet(names, f"{out_root}/applied/upto={number + 1}")
    return redo_from(spark, catalog, placed(staging_batches), F.lit(first), out_root, number + 1)


def repair_catalog(spark: SparkSession, catalog: DataFrame, staging_batches: DataFrame, out_root: str) -> DataFrame:
    """The catalog with one good row per track where there is one, written as a new complete version."""
    versions = version_dirs(spark, f"{out_root}/catalog")
    path = f"{out_root}/catalog/{version_name(len(versions) + 1, 'repaired')}"
    files.write_parquet(cat.repair_catalog(catalog, placed(staging_batches)), path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- chart runs

RUN_GAP_MINUTES = 10


def _window_of_page() -> Column:
    return F.floor((F.col("page") - 1) / payloads.PAGES_PER_RUN).cast("int")


def _bucket(ts: Column) -> Column:
    """Index of the RUN_GAP_MINUTES-long interval holding a wall-clock time (zone-free)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    per_day = 24 * 60 // RUN_GAP_MINUTES
    return days * per_day + F.hour(ts) * (60 // RUN_GAP_MINUTES) + F.floor(F.minute(ts) / RUN_GAP_MINUTES)


BUCKETS_PER_DAY = 24 * 60 // RUN_GAP_MINUTES


def bucket_runs(chart_payloads: DataFrame) -> DataFrame:
    """(window, bucket, run_start) for every RUN_GAP_MINUTES bucket holding a chart fetch.

    A run is a page window's fetches with no gap of RUN_GAP_MINUTES or more.
    A bucket is one gap long, so it holds at most one run start: its earliest
    fetch, when the previous bucket's latest fetch is at least one gap
    earlier. Every fetch of a bucket then belongs to the latest start at or
    before that bucket, carried forward within the day (at most one row per
    bucket) and across days (one row per window and day). Only grouped
    min/max, an equi-join and windows over bounded partitions are used, so a
    hot page window is spread over its buckets.
    """
    from pyspark.sql import Window

    pages = chart_payloads.select(
        _window_of_page().alias("window"), _bucket(F.col("fetched_at")).alias("bucket"), "fetched_at"
    )
    stats = pages.groupBy("window", "bucket").agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")
    )
    previous = stats.select(
        "window", (F.col("bucket") + 1).alias("bucket"), F.col("last_fetch").alias("previous_fetch")
    )
    gap = F.expr(f"INTERVAL {RUN_GAP_MINUTES} MINUTES")
    starts = stats.join(previous, ["window", "bucket"], "left").select(
        "window", "bucket",
        F.floor(F.col("bucket") / BUCKETS_PER_DAY).alias("day"),
        F.when(
            F.col("previous_fetch").isNull() | (F.col("previous_fetch") <= F.col("first_fetch") - gap),
            F.col("first_fetch"),
        ).alias("own_start"),
    )
    within_day = Window.partitionBy("window", "day").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = starts.withColumn("local_start", F.last("own_start", ignorenulls=True).over(within_day))
    earlier_days = Window.partitionBy("window").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.groupBy("window", "day").agg(F.max("own_start").alias("day_start")).select(
        "window", "day", F.last("day_start", ignorenulls=True).over(earlier_days).alias("carried_start")
    )
    return local.join(carried, ["window", "day"]).select(
        "window", "bucket", F.coalesce("local_start", "carried_start").alias("run_start")
    )


def run_buckets(chart_payloads: DataFrame) -> DataFrame:
    """bucket_runs with each run's batch name, stored, for jobs that need both the runs and their entries."""
    return stored(bucket_runs(chart_payloads).withColumn("batch_name", run_batch_name(F.col("run_start"), F.col("window"))), "chart-runs")


def chart_runs(chart_payloads: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Chart fetches grouped into runs: (window, run_start, batch_name), one row per run."""
    buckets = run_buckets(chart_payloads) if buckets is None else buckets
    return buckets.select("window", "run_start", "batch_name").distinct()


def runs_of_pages(chart_payloads: DataFrame, some: DataFrame) -> DataFrame:
    """(window, run_start) of the runs, among those of all pages, that some pages belong to."""
    places = some.select(_window_of_page().alias("window"), _bucket(F.col("fetched_at")).alias("bucket")).distinct()
    return bucket_runs(chart_payloads).join(places, ["window", "bucket"], "left_semi").select("window", "run_start").distinct()


def run_batch_name(run_start: Column, window: Column) -> Column:
    """track_data_<Seoul time>_<8 hex>; the hex is derived from the run, so a
    rerun of the same run lands under the same name."""
    digest = F.substring(
        F.md5(F.concat_ws("|", F.date_format(run_start, "yyyyMMddHHmmssSSSSSS"), window.cast("string"))),
        1, 8,
    )
    return F.concat(F.lit("track_data_"), F.date_format(run_start, "yyyyMMdd_HHmmss"), F.lit("_"), digest)


def run_entries(chart_payloads: DataFrame, runs: DataFrame | None = None, buckets: DataFrame | None = None) -> DataFrame:
    """Chart entries of the given runs (None: all), tagged with (window, run_start, batch_name).

    Entries find their run through their page's (window, bucket); bodies are
    parsed before that, so they are never shuffled.
    """
    buckets = run_buckets(chart_payloads) if buckets is None else buckets
    if runs is not None:
        buckets = buckets.join(runs, ["window", "run_start"], "left_semi")
    entries = payloads.chart_entries(chart_payloads)
    placed = entries.withColumn("window", _window_of_page()).withColumn("bucket", _bucket(F.col("fetched_at")))
    return placed.join(buckets, ["window", "bucket"]).select(*entries.columns, "window", "run_start", "batch_name")


def land_runs(spark: SparkSession, entries: DataFrame, info_payloads: DataFrame,
              landed_root: str, dead_root: str) -> DataFrame:
    """Enrich every run's entries once, land them as Snappy Parquet batches (one folder
    per batch name) and write the dead letters; returns the landed rows.

    The rows of each hour of a run are brought together before the write, so a run has one file unless it is long.
    """
    if not fs.is_complete(spark, landed_root):
        staged = lookups.stage_tracks(stored(entries, "run-entries"), info_payloads)
        hour = F.timestamp_diff("HOUR", F.col("run_start"), F.col("fetched_at"))
        staged = staged.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_name", hour)
        files.write_parquet(
            staged.select("batch_name", "run_start", "window", "page", "fetched_at", "pos", *STAGING_COLUMNS, "failed"),
            landed_root, mode="overwrite", partition_by=["batch_name"],
        )
    landed = spark.read.parquet(landed_root)
    files.write_parquet(lookups.dead_letters(landed), dead_root, mode="overwrite")
    return landed


def quarantine_runs(landed: DataFrame, out_root: str) -> None:
    """Quarantine the invalid rows of landed runs, each at its run's time, replacing only these runs' rows."""
    bad = cat.quarantine_tracks(landed.select("batch_name", "run_start", *STAGING_COLUMNS), F.col("run_start"))
    bad.drop("run_start").withColumnRenamed("batch_name", "batch").write.option(
        "compression", "snappy"
    ).option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("batch").parquet(
        f"{out_root}/quarantine"
    )


def apply_runs(spark: SparkSession, runs: DataFrame, landed_root: str, initial: DataFrame,
               out_root: str) -> DataFrame:
    """Stage and upsert landed runs one at a time in fetch order; skip runs already applied.

    Run names are fetched a page at a time, so the driver never holds them all.
    """
    catalog_root = f"{out_root}/catalog"
    versions = version_dirs(spark, catalog_root)
    applied = {v.split("_", 1)[1] for v in versions}
    current = read_catalog(spark, f"{catalog_root}/{versions[-1]}") if versions else initial
    seq = len(versions)
    landed_rows = spark.read.parquet(landed_root)
    # Quarantine depends only on each run's rows: one job for all landed runs.
    quarantine_runs(landed_rows, out_root)
    sizes = landed_rows.groupBy("batch_name").agg(F.count(F.lit(1)).alias("rows"))
    ordered = runs.select("run_start", "window", "batch_name").join(sizes, "batch_name", "left")
    for run in paged_rows(ordered, ["run_start", "window"]):
        if run.batch_name in applied:
            continue
        landed = f"{landed_root}/batch_name={run.batch_name}"
        if not fs.exists(spark, landed):
            continue
        staging = files.load_staging(spark, landed, f"{out_root}/staging")
        seq += 1
        current = apply_batch(spark, current, staging, run.batch_name, run.run_start, out_root, seq,
                              run.rows, quarantined=True)
        applied.add(run.batch_name)
    return current


def paged_rows(df: DataFrame, order: list[str], page: int = LISTING_PAGE):
    """Rows of an ordered listing (one row per batch or run), fetched `page` rows at a time.

    Each page starts after the last key of the previous one (keyset paging), so
    no page re-reads the rows before it and the driver holds one page at a time.
    The order columns must identify a row.
    """
    key = F.struct(*[F.col(c) for c in order])
    last = None
    while True:
        if last is None:
            chunk = df
        else:
            bound = F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order, last)])
            chunk = df.filter(key > bound)
        rows = chunk.orderBy(*order).limit(page).collect()
        yield from rows
        if len(rows) < page:
            return
        last = [rows[-1][c] for c in order]


def track_ingest(spark: SparkSession, chart_payloads: DataFrame, info_payloads: DataFrame,
                 catalog: DataFrame, out_root: str, run_index: int = 0) -> DataFrame:
    """One chart run (the `run_index`-th in fetch order): stage, upsert, quarantine, dead-letter.

    Returns the next catalog.
    """
    buckets = run_buckets(chart_payloads)
    picked = chart_runs(chart_payloads, buckets).orderBy("run_start", "window").offset(run_index).limit(1)
    run = picked.first()
    if run is None:
        return catalog
    # Only the run's own pages, of the days it can touch, are read with their bodies.
    first_page = run.window * payloads.PAGES_PER_RUN + 1
    pages = chart_payloads.where(
        F.col("page").between(first_page, first_page + payloads.PAGES_PER_RUN - 1) & (F.col("fetched_at") >= F.lit(run.run_start)))
    entries = run_entries(pages, picked, buckets)
    landed = f"{out_root}/landed/run={run.batch_name}"
    land_runs(spark, entries, info_payloads, landed, f"{out_root}/dead_letter/run={run.batch_name}")
    return apply_runs(spark, picked, landed, catalog, out_root)
