"""Streams over several landed files equal the batch jobs, including after a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, same_bag
from tunecast.functions import schemas
from tunecast.operators.history import catalog_after
from tunecast.operators.weather import forecast_weather
from tunecast.plans import ingest, jobs
from tunecast.plans.recommend import recommendation_service
from tunecast.sources import files
from tunecast.sources.tables import new_work_dir, read_table
from tunecast.streaming import ingest_streams


def _land(df, folder):
    """Append one landed Parquet file to a folder."""
    files.write_parquet(df.coalesce(1), folder, mode="append")


def test_weather_stream_equals_batch_with_restart(spark, data_dir):
    root = str(data_dir / "sf0.001")
    payloads = read_table(spark, root, "forecast_payloads")
    grid = read_table(spark, root, "grid")
    work = new_work_dir(spark, "test-weather-stream")
    landed, table, ckpt = f"{work}/landed", f"{work}/weather", f"{work}/_ckpt"
    want = rows_of_spark(forecast_weather(grid, payloads))
    parts = [payloads.filter(F.pmod(F.hash("fetched_at"), F.lit(3)) == i) for i in range(3)]
    _land(parts[0], landed)
    ingest_streams.stream_weather(spark, landed, grid, table, ckpt, files_per_trigger=1)
    # After a stop, more files land; the restart reads only those.
    _land(parts[1], landed)
    _land(parts[2], landed)
    got = ingest_streams.stream_weather(spark, landed, grid, table, ckpt, files_per_trigger=1)
    assert same_bag(rows_of_spark(got), want)
    again = ingest_streams.stream_weather(spark, landed, grid, table, ckpt, files_per_trigger=1)
    assert same_bag(rows_of_spark(again), want)


def test_streams_read_tables_that_are_folders_of_files(spark):
    """A table may be one file or a folder of several; streams read all of it, beside other tables."""
    body = '{"response": {"body": {"items": {"item": [{"category": "T1H", "fcstValue": "21"}]}}}}'
    fetched = dt.datetime(2025, 5, 1, 12, 50)
    rows = spark.createDataFrame([(n, 1, "20250501", "1230", 200, body, fetched) for n in range(4)], schemas.FORECAST_PAYLOADS)
    grid = spark.createDataFrame([("a", str(n), n, 1) for n in range(4)], schemas.GRID)
    root = new_work_dir(spark, "test-table-folders")
    files.write_parquet(rows.repartition(2), f"{root}/forecast_payloads.parquet")
    files.write_parquet(grid, f"{root}/grid.parquet")
    got = ingest_streams.stream_weather(spark, root, grid, f"{root}/weather", f"{root}/_ckpt", glob="forecast_payloads.parquet")
    assert sorted(r.level2 for r in got.collect()) == ["0", "1", "2", "3"]
    none = ingest_streams.stream_weather(spark, root, grid, f"{root}/none", f"{root}/_none", glob="not_landed.parquet")
    assert none.columns == got.columns and none.count() == 0


def test_catalog_stream_equals_replay_with_restart(spark, data_dir):
    root = str(data_dir / "sf0.01")
    catalog = read_table(spark, root, "track_catalog")
    staging = read_table(spark, root, "track_staging")
    want = rows_of_spark(ingest.catalog_replay(spark, catalog, staging, new_work_dir(spark, "test-replay")))
    work = new_work_dir(spark, "test-catalog-stream")
    names = sorted(r.batch_name for r in staging.select("batch_name").distinct().collect())
    landed, ckpt = f"{work}/landed", f"{work}/_ckpt"
    half = max(1, len(names) // 2)
    for name in names[:half]:
        _land(staging.filter(F.col("batch_name") == name), landed)
    ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, ckpt, files_per_trigger=1)
    for name in names[half:]:
        _land(staging.filter(F.col("batch_name") == name), landed)
    got = ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, ckpt, files_per_trigger=1)
    assert same_bag(rows_of_spark(got), want)
    early = rows_of_spark(ingest.catalog_replay(
        spark, catalog, staging.filter(F.col("batch_name") <= names[half]), new_work_dir(spark, "test-replay")))
    assert same_bag(rows_of_spark(catalog_after(ingest.newest_history(spark, work)[1], F.lit(names[half]))), early)


def test_chart_run_stream_applies_each_run_once_across_restarts(spark, data_dir):
    root = str(data_dir / "sf0.001")
    charts = read_table(spark, root, "chart_payloads")
    info = read_table(spark, root, "info_payloads")
    catalog = read_table(spark, root, "track_catalog")
    incoming = new_work_dir(spark, "test-run-stream-in")
    work = new_work_dir(spark, "test-run-stream")
    landed, ckpt = incoming, f"{work}/_ckpt"
    # Cut the landed files between two runs: a run's pages land together.
    starts = [r.run_start for r in ingest.chart_runs(charts).orderBy("run_start").collect()]
    cut = starts[len(starts) // 2]
    _land(charts.filter(F.col("fetched_at") < cut), landed)
    ingest_streams.stream_chart_runs(spark, landed, info, catalog, work, ckpt, files_per_trigger=1)
    _land(charts.filter(F.col("fetched_at") >= cut), landed)
    got = ingest_streams.stream_chart_runs(spark, landed, info, catalog, work, ckpt, files_per_trigger=1)
    # The same runs applied in one batch pass, in fetch order, give the same catalog.
    batch_root = new_work_dir(spark, "test-run-batch")
    runs = ingest.chart_runs(charts)
    ingest.land_runs(spark, ingest.run_entries(charts, runs), info, f"{batch_root}/landed",
                     f"{batch_root}/dead_letter")
    want = ingest.apply_runs(spark, runs, f"{batch_root}/landed", catalog, batch_root)
    assert same_bag(rows_of_spark(got), rows_of_spark(want))
    assert len(ingest.version_dirs(spark, f"{batch_root}/catalog")) == runs.count()


def test_refresh_answers_from_all_landed_responses(spark, data_dir):
    """The refreshed recommendations equal those of the separate jobs, and a second call changes nothing."""
    root, out = str(data_dir / "sf0.001"), new_work_dir(spark, "test-refresh")
    grid, weather, info, catalog = (read_table(spark, root, t) for t in ("grid", "weather_hourly", "info_payloads", "track_catalog"))
    globs = {"forecast_glob": "forecast_payloads.parquet", "chart_glob": "chart_payloads.parquet"}
    got = [rows_of_spark(ingest_streams.refresh_recommendations(spark, root, grid, weather, info, catalog, out, **globs)) for _ in range(2)]
    history = weather.unionByName(forecast_weather(grid, read_table(spark, root, "forecast_payloads")).drop("weather_condition"))
    want = rows_of_spark(recommendation_service(history, jobs.track_ingest_stream(spark, root), info))
    assert same_bag(got[0], want) and same_bag(got[1], want)


def test_runs_land_in_few_files(spark, data_dir):
    """A run has one file, also when its rows come from the many tasks of a shuffle join."""
    root, out = str(data_dir / "sf0.01"), new_work_dir(spark, "test-run-files")
    charts, info = read_table(spark, root, "chart_payloads"), read_table(spark, root, "info_payloads")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(before, ("-1", "16", "false"), strict=True):
            spark.conf.set(name, value)
        landed = ingest.land_runs(spark, ingest.run_entries(charts), info, f"{out}/landed", f"{out}/dead_letter")
        files = landed.select("batch_name", F.input_file_name().alias("file")).distinct().groupBy("batch_name").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(files) == ingest.chart_runs(charts).count() and {r["count"] for r in files} == {1}


def test_paged_rows_visit_every_key_once_in_order(spark):
    import datetime as dt

    keys = {(dt.datetime(2025, 1, 1, 0, i % 7), i % 3) for i in range(40)}
    df = spark.createDataFrame([(t, w, f"b{t:%M}{w}") for t, w in keys],
                               "run_start timestamp_ntz, window int, batch_name string")
    got = [(r.run_start, r.window) for r in ingest.paged_rows(df, ["run_start", "window"], page=4)]
    assert got == sorted(keys)


def test_catalog_stream_quarantines_each_batch_once(spark, data_dir):
    from tunecast.operators import catalog as cat

    root = str(data_dir / "sf0.001")
    staging = read_table(spark, root, "track_staging")
    work = new_work_dir(spark, "test-stream-quarantine")
    landed = new_work_dir(spark, "test-stream-quarantine-in")
    _land(staging, landed)
    ckpt = f"{work}/_ckpt"
    catalog = read_table(spark, root, "track_catalog")
    ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, ckpt)
    ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, ckpt)
    got = spark.read.parquet(f"{work}/quarantine").drop("batch")
    want = cat.quarantine_tracks(staging, ingest.name_time_column(F.col("batch_name"))).drop("batch_name")
    assert same_bag(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_track_ingest_quarantines_the_run_once(spark, data_dir):
    from tunecast.operators import catalog as cat
    from tunecast.operators import lookups
    from tunecast.functions import schemas

    root = str(data_dir / "sf0.001")
    charts = read_table(spark, root, "chart_payloads")
    info = read_table(spark, root, "info_payloads")
    work = new_work_dir(spark, "test-track-ingest")
    ingest.track_ingest(spark, charts, info, read_table(spark, root, "track_catalog"), work, 0)
    runs = ingest.chart_runs(charts).orderBy("run_start", "window").limit(1)
    run = runs.first()
    staged = lookups.stage_tracks(ingest.run_entries(charts, runs), info)
    staging_cols = [c.split()[0] for c in schemas.STAGING.split(", ")]
    want = cat.quarantine_tracks(staged.select(*staging_cols), run.run_start)
    got = spark.read.parquet(f"{work}/quarantine")
    assert {r.batch for r in got.select("batch").distinct().collect()} <= {run.batch_name}
    assert same_bag(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))
