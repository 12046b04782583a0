"""CSV and JSON round trips, snapshots, staging loads and the format comparison."""

from __future__ import annotations

import datetime as dt

from tests.conftest import rows_of_spark, same_bag
from tunecast.functions import schemas
from tunecast.plans import ingest
from tunecast.sources import files, formats
from tunecast.sources.tables import new_work_dir

T = dt.datetime(2025, 1, 1, 12, 0, 0, 123456)


def _odd_catalog(spark):
    # Made-up rows for the test with deliberately awkward text (quotes, tabs, padding).
    rows = [
        ("A", "x", 1, 2, "", None, " pad ", "\ttab", "quote \"q\"", T),
        (" ", "comma, here", 3, 4, None, None, None, None, None, T),
        ("é", "0030", None, 0, "\\", "a;b", "", "", "", T),
    ]
    return spark.createDataFrame(rows, schemas.CATALOG)


def test_csv_round_trip_keeps_empty_null_and_padding(spark):
    df = _odd_catalog(spark)
    path = f"{new_work_dir(spark, 'test-csv')}/out"
    files.write_csv(df, path)
    back = files.read_batch_csv(spark, path, schemas.CATALOG)
    assert same_bag(rows_of_spark(back), rows_of_spark(df))


def test_weather_slot_batches_round_trip(spark):
    d = dt.date(2025, 3, 1)
    rows = [(" P", "", d, "0030", 0, 1, 0.5, -1.0, 2.0, 1, "Cold"),
            ("P", None, d, "0030", 0, 1, 0.5, -1.0, 2.0, 1, "Cold"),
            ("P", "\tD ", d, "1330", 1, 1, 0.0, 30.0, 8.0, 4, "Stormy")]
    df = spark.createDataFrame(rows, schemas.WEATHER_CLASSIFIED)
    work = new_work_dir(spark, "test-slots")
    ingest.write_slot_batches(df, f"{work}/batches")
    ingest.write_slot_batches(df, f"{work}/batches")  # a rerun replaces the slot files
    back = ingest.load_slot_batches(spark, f"{work}/batches", f"{work}/weather")
    assert same_bag(rows_of_spark(back), rows_of_spark(df))


def test_snapshot_is_never_overwritten(spark):
    path = f"{new_work_dir(spark, 'test-snapshot')}/chart.json"
    schema = "rank int, tags array<string>, image_url string"
    first = spark.createDataFrame([(1, ["a"], ""), (2, [], "u")], schema)
    second = spark.createDataFrame([(9, ["z"], "z")], schema)
    got1 = rows_of_spark(files.snapshot_json(spark, lambda: first, path, schema))
    got2 = rows_of_spark(files.snapshot_json(spark, lambda: second, path, schema))
    assert same_bag(got1, rows_of_spark(first)) and same_bag(got2, got1)
    empty_path = f"{new_work_dir(spark, 'test-snapshot')}/empty.json"
    assert files.snapshot_json(spark, lambda: first.limit(0), empty_path, schema).count() == 0
    got3 = rows_of_spark(files.snapshot_json(spark, lambda: second, empty_path, schema))
    assert got3 == [(9, ("z",), "z")]


def test_staging_load_replaces_contents(spark):
    work = new_work_dir(spark, "test-staging")
    a = spark.createDataFrame([("A", "x", 1, 1, "t", None, None, None, None)], schemas.STAGING)
    b = spark.createDataFrame([("B", "", None, 0, " ", None, None, None, None)] * 2, schemas.STAGING)
    files.write_parquet(a, f"{work}/a")
    files.write_parquet(b, f"{work}/b")
    files.load_staging(spark, f"{work}/a", f"{work}/staging")
    out = files.load_staging(spark, f"{work}/b", f"{work}/staging")
    assert rows_of_spark(out) == rows_of_spark(b)


def test_format_comparison_rows(spark):
    df = _odd_catalog(spark)
    root = new_work_dir(spark, "test-formats")
    out = formats.compare_formats(spark, df, root).collect()
    assert sorted(r.format for r in out) == ["csv", "parquet"]
    assert all(r.record_count == 3 and r.file_size_mb > 0 and r.load_secs > 0 for r in out)
    assert len({r.run_id for r in out}) == 1
    csv_rows = spark.read.parquet(f"{root}/tables/data_csv")
    pq_rows = spark.read.parquet(f"{root}/tables/data_parquet")
    assert same_bag(rows_of_spark(csv_rows), rows_of_spark(pq_rows))


def test_generated_tracks_count(spark):
    assert formats.generate_tracks(spark, 1, T).count() == 1048576 // 150
