"""Complete weather, tag lift and feed outages on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tunecast.functions import schemas
from tunecast.operators import complete_weather, tag_lift
from tunecast.streaming import outages


def hour_row(name, day, hour, t1h, pty=0):
    return (name, None, dt.date(2025, 3, day), f"{hour:02d}30", pty, 50, 0.0, t1h, 1.0, 1)


def test_missing_hours_come_from_the_nearest_district(spark):
    rng = random.Random(3)
    cells = {f"d{i:02d}": (rng.randint(0, 60), rng.randint(0, 60)) for i in range(40)}
    rows = [hour_row(name, 1, hour, float(i)) for i, name in enumerate(cells) for hour in range(6) if rng.random() < 0.15 * (hour + 1)]
    rows += [hour_row("elsewhere", 1, 9, 0.0), rows[0]]
    grid = spark.createDataFrame([(n, None, *c) for n, c in cells.items()] + [("d00", None, *cells["d00"])], schemas.GRID)
    got = {(r.level1, r.time): (r.source_level1, r.distance, r.t1h) for r in complete_weather.complete_weather(grid, spark.createDataFrame(rows, schemas.WEATHER)).collect()}
    have = {(r[0], r[3]) for r in rows if r[0] in cells}
    times = {t for _, t in have}
    assert set(got) == {(n, t) for n in cells for t in times}
    for (name, time), (source, distance, t1h) in got.items():
        want = min((0.0 if n == name else math.dist(cells[name], cells[n]), n != name, n) for n, t in have if t == time)
        assert (source, t1h) == (want[2], float(list(cells).index(want[2]))) and distance == pytest.approx(want[0])


def test_districts_that_share_a_cell_are_looked_up_once(spark, monkeypatch):
    rng = random.Random(5)
    places = [(1, 1), (1, 2), (4, 1), (30, 40)]
    cells = {f"d{i:02d}": rng.sample(places, rng.choice((1, 1, 2))) for i in range(30)}
    rows = [hour_row(name, 1, hour, float(i)) for i, name in enumerate(cells) for hour in range(5) if rng.random() < 0.08 * (hour + 1)]
    grid = spark.createDataFrame([(n, None, *c) for n, found in cells.items() for c in found], schemas.GRID)
    asked, find = [], complete_weather.nearest_sources
    monkeypatch.setattr(complete_weather, "nearest_sources", lambda wanted, *rest: asked.append(wanted.count()) or find(wanted, *rest))
    got = {(r.level1, r.time): (r.source_level1, r.distance) for r in complete_weather.complete_weather(grid, spark.createDataFrame(rows, schemas.WEATHER)).collect()}
    have = {(r[0], r[3]) for r in rows}
    times = {t for _, t in have}
    assert len(got) == len(cells) * len(times) and asked[0] <= len(places) * len(times)
    for (name, time), (source, distance) in got.items():
        want = min((min(math.dist(a, b) for a in cells[name] for b in cells[n]), n != name, n) for n, t in have if t == time)
        assert (source, distance) == (want[2], pytest.approx(want[0]))


def test_history_without_rows(spark):
    grid, weather = spark.createDataFrame([("a", None, 1, 1)], schemas.GRID), spark.createDataFrame([], schemas.WEATHER)
    assert complete_weather.complete_weather(grid, weather).count() == 0
    assert complete_weather.complete_weather(grid.limit(0), weather).count() == 0


def test_a_gain_spans_two_conditions(spark):
    """300 plays between 10:00 and 13:00, with two district slots of rain and one clear one in between."""
    # Batches made up for the test; the slot at 09:30 comes before the first one.
    staging = [(f"track_data_20250301_{time}_0000abcd", "A", title, plays, 1, *tags, None, None, None)
               for time, title, plays, tags in (("100000", "one", 100, ("Jazz", None)), ("130000", "one", 400, (" jazz ", "Pop")), ("130000", "one", 350, ("pop", "")), ("130000", "two", 900, ("pop", None)))]
    weather = [hour_row("x", 1, 9, 10.0), hour_row("x", 1, 10, 10.0, 1), hour_row("x", 1, 11, 10.0, 1), hour_row("x", 1, 12, 10.0), hour_row("x", 1, 13, 10.0)]
    found = tag_lift.weather_tag_lift(spark.createDataFrame(staging, schemas.STAGING_BATCHES), spark.createDataFrame(weather, schemas.WEATHER)).collect()
    assert {(r.condition, r.tag): (r.tracks, round(r.plays, 6), round(r.lift, 6)) for r in found} == {
        (c, t): (1, plays, 1.0) for c, plays in (("Rainy", 200.0), ("Clear", 100.0)) for t in ("jazz", "pop")}
    assert tag_lift.weather_tag_lift(spark.createDataFrame([], schemas.STAGING_BATCHES), spark.createDataFrame(weather, schemas.WEATHER)).count() == 0


def test_tag_lift_reads_the_history_once(spark, tmp_path):
    """Repeated slots count once, by their smallest row; a time that does not exist counts nowhere."""
    # Batches made up for the test.
    staging = [(f"track_data_20250301_{time}_0000abcd", "A", "one", plays, 1, "jazz", None, None, None, None) for time, plays in (("100000", 100), ("130000", 400))]
    named = ("x", "d", *hour_row("x", 1, 11, 10.0, 1)[2:])
    weather = [hour_row("x", 1, 10, 10.0, 1), hour_row("x", 1, 10, 10.0), hour_row("x", 1, 11, 10.0), hour_row("x", 1, 25, 10.0), named, named]
    spark.createDataFrame(weather, schemas.WEATHER).write.parquet(str(tmp_path / "history"))
    found = tag_lift.weather_tag_lift(spark.createDataFrame(staging, schemas.STAGING_BATCHES), spark.read.schema(schemas.WEATHER).parquet(str(tmp_path / "history")))
    assert {(r.condition, r.tag): (r.tracks, round(r.plays, 6)) for r in found.collect()} == {("Clear", "jazz"): (1, 200.0), ("Rainy", "jazz"): (1, 100.0)}
    assert not [f for f in found.inputFiles() if "/history/" in f], "only the stored counts are read after the first pass"


GOOD, EMPTY = '{"response":{"body":{"items":{"item":[{"category":"T1H"}]}}}}', '{"response":{"body":{"items":{"item":[]}}}}'


def response(hour, status=500, body=None, date="20250301"):
    return (1, 2, date, f"{hour:02d}30", status, body, dt.datetime(2025, 3, 1))


def test_late_responses_correct_reported_outages(spark, tmp_path):
    """Responses made up for the test, landed in three files that are read one at a time."""
    landed = [
        [response(1, 200, GOOD), response(2), response(3, None), response(4, 200, EMPTY), response(4), response(6), response(25), response(1, date="20250230")],
        [response(3, 200, GOOD), response(5, 200, GOOD[:-3])],
        [response(6, 200, GOOD), response(2)],
    ]

    def slot(hour):
        return dt.datetime(2025, 3, 1, hour, 30)

    want = [[(slot(2), slot(4), 3, 4), (slot(6), slot(6), 1, 1)], [(slot(2), slot(2), 1, 1), (slot(4), slot(6), 3, 4)], [(slot(2), slot(2), 1, 2), (slot(4), slot(5), 2, 3)]]
    for rows, expected in zip(landed, want, strict=True):
        spark.createDataFrame(rows, schemas.FORECAST_PAYLOADS).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        found = outages.stream_outages(spark, str(tmp_path / "landed"), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
        assert sorted(tuple(r)[2:] for r in found.collect()) == expected
