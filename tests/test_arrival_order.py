"""Landed data gives the same tables however it arrives, and texts survive parsing, formatting and files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, same_bag
from tunecast.functions import schemas
from tunecast.functions.text import decimal_text, grouped_count_text
from tunecast.operators.search import filter_by_tags
from tunecast.plans import ingest, jobs, pages, recommend
from tunecast.sources import files, payloads
from tunecast.sources.tables import new_work_dir, read_table
from tunecast.streaming import ingest_streams


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_catalog_stream_takes_whole_batches_in_name_order(spark, root):
    staging = read_table(spark, root.replace("sf0.001", "sf0.01"), "track_staging")
    catalog = read_table(spark, root, "track_catalog")
    names = [r.batch_name for r in staging.select("batch_name").distinct().orderBy("batch_name").limit(4).collect()]
    staging = staging.where(F.col("batch_name").isin(names)).cache()
    half = F.crc32(F.coalesce("title", F.lit(""))) % 2 == 0
    # The last batch lands first, then one half of the second, then everything else.
    parts = [F.col("batch_name") == names[3], (F.col("batch_name") == names[1]) & half]
    parts.append(~parts[0] & ~parts[1])
    work, landed = new_work_dir(spark, "test-order"), new_work_dir(spark, "test-order-in")
    for part in parts:
        staging.where(part).coalesce(1).write.mode("append").parquet(landed)
        got = ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, f"{work}/_ckpt")
    want = ingest.catalog_replay(spark, catalog, staging, new_work_dir(spark, "test-order-replay"))
    assert same_bag(rows_of_spark(got), rows_of_spark(want))
    again = ingest_streams.stream_catalog_upserts(spark, landed, catalog, work, f"{work}/_ckpt")
    assert same_bag(rows_of_spark(again), rows_of_spark(want))


def test_chart_stream_joins_a_run_cut_across_files(spark, root):
    charts, info = read_table(spark, root, "chart_payloads"), read_table(spark, root, "info_payloads")
    catalog = read_table(spark, root, "track_catalog")
    first = ingest.chart_runs(charts).orderBy("run_start", "window").limit(1).first()
    end = first.run_start + dt.timedelta(hours=3)
    charts = charts.where(F.col("fetched_at") < F.lit(end))
    work, landed = new_work_dir(spark, "test-cut"), new_work_dir(spark, "test-cut-in")
    for odd in (1, 0):
        charts.where(F.col("page") % 2 == odd).coalesce(1).write.mode("append").parquet(landed)
        got = ingest_streams.stream_chart_runs(spark, landed, info, catalog, work, f"{work}/_ckpt")
    runs, out = ingest.chart_runs(charts), new_work_dir(spark, "test-cut-batch")
    ingest.land_runs(spark, ingest.run_entries(charts, runs), info, f"{out}/landed", f"{out}/dead_letter")
    assert same_bag(rows_of_spark(got), rows_of_spark(ingest.apply_runs(spark, runs, f"{out}/landed", catalog, out)))


def test_each_load_appends_only_its_own_rows(spark, root):
    forecasts = read_table(spark, root, "forecast_payloads")
    grid = f"{new_work_dir(spark, 'test-grid')}/grid"
    files.write_csv(read_table(spark, root, "grid"), grid)
    days = [r.base_date for r in forecasts.select("base_date").distinct().orderBy("base_date").limit(2).collect()]
    work, total = new_work_dir(spark, "test-loads"), 0
    for day in days:
        part = forecasts.where(F.col("base_date") == day)
        total += ingest.weather_ingest(spark, grid, part, new_work_dir(spark, "test-load")).count()
        got = ingest.weather_ingest(spark, grid, part, work).count()
        assert got == total


def test_a_second_chart_run_on_the_same_folder_is_applied(spark, root):
    charts, info = read_table(spark, root, "chart_payloads"), read_table(spark, root, "info_payloads")
    work, catalog = new_work_dir(spark, "test-runs"), read_table(spark, root, "track_catalog")
    for index in (0, 1, 1):
        ingest.track_ingest(spark, charts, info, catalog, work, index)
    assert len(ingest.version_dirs(spark, f"{work}/catalog")) == 2


def test_bodies_must_be_json_and_nothing_else(spark):
    good = '{"track": {"toptags": {"tag": [{"name": "rock"}]}}}'
    bodies = [good, good + " trailing", good.replace('"', "'"), good + "}", "<html>", "", None, "[1]", good[:-2]]  # broken on purpose
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    parsed = payloads.with_parsed(df, "body", schemas.INFO_TAGS_BODY)
    assert [r.i for r in parsed.where("b.track is not null").collect()] == [0]
    assert parsed.count() == len(bodies)


def test_number_texts(spark):
    counts = {"12d": "", "0x1p3": "", "1234.9": "1,234", " 5 ": "5", "N/A": "", None: None}
    df = spark.createDataFrame([(k,) for k in counts], "t string")
    assert {r.t: r.out for r in df.select("t", grouped_count_text(F.col("t")).alias("out")).collect()} == counts
    numbers = {0.0005: "0.0005", 1.5e-7: "0.00000015", -2e-4: "-0.0002", 0.0: "0.0", 12.5: "12.5", 1e7: "10000000.0",
               123456789.5: "123456789.5", -1.25e10: "-12500000000.0"}
    df = spark.createDataFrame([(k,) for k in numbers], "v double")
    assert {r.v: r.out for r in df.select("v", decimal_text(F.col("v")).alias("out")).collect()} == numbers


def test_the_empty_tag_needs_a_slot(spark):
    now = dt.datetime(2025, 1, 1)
    rows = [("a", "x", 1, 1, None, None, None, None, None, now), ("b", "x", 1, 1, None, "", None, None, None, now)]
    assert [r.artist for r in filter_by_tags(spark.createDataFrame(rows, schemas.CATALOG), [""]).collect()] == ["b"]


def test_csv_keeps_line_breaks_and_the_null_marker(spark):
    texts = ["\\N", "a\nb", "a\r\nb", "\\n", "\\\\n", "\\", "", None, '"\n"', "\\\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = f"{new_work_dir(spark, 'test-lines')}/out"
    files.write_csv(df, path)
    assert {r.i: r.t for r in files.read_batch_csv(spark, path, "i int, t string").collect()} == dict(enumerate(texts))


def test_an_unreadable_table_is_not_present(spark):
    root = new_work_dir(spark, "test-tables")
    spark.range(3).write.parquet(f"{root}/good.parquet")
    spark.range(1).selectExpr("'x' AS value").write.text(f"{root}/bad.parquet")
    found = {r.table_name: (r.present, r.row_count) for r in jobs.table_counts(spark, root, ("good", "bad", "none")).collect()}
    assert found == {"good": (True, 3), "bad": (False, None), "none": (False, None)}


def test_a_seed_orders_the_services(spark, root):
    tables = [read_table(spark, root, t) for t in ("weather_hourly", "track_catalog", "info_payloads")]
    found = {}
    for seed in ("one", "one", "two", None):
        tracks = rows_of_spark(pages.search_service(*tables[1:], "an", 5, seed).select("rank", "artist", "title"))
        lists = rows_of_spark(recommend.recommendation_service(*tables, 3, seed).select("level1", "level2", "rank", "artist", "title"))
        assert found.setdefault(seed, (sorted(tracks), sorted(lists, key=repr))) == (sorted(tracks), sorted(lists, key=repr))
    assert found["one"][0] != found["two"][0] and found["one"][1] != found["two"][1]


def test_a_saved_chart_is_served_after_the_catalog_changed(spark, root):
    folder = new_work_dir(spark, "test-chart")
    catalog = read_table(spark, root, "track_catalog")
    read_table(spark, root, "info_payloads").write.parquet(f"{folder}/info_payloads.parquet")
    catalog.write.parquet(f"{folder}/track_catalog.parquet")
    first = rows_of_spark(jobs.chart_snapshot(spark, folder))
    catalog.where("play_cnt < 10").write.mode("overwrite").parquet(f"{folder}/track_catalog.parquet")
    assert same_bag(rows_of_spark(jobs.chart_snapshot(spark, folder)), first)
