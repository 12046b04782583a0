"""Gaps of the weather history equal a slot-by-slot walk through the period."""

from __future__ import annotations

import datetime as dt

from tests.conftest import rows_of_spark, same_bag
from tunecast.operators.weather import forecast_weather, stretches_of, weather_gaps
from tunecast.sources.tables import read_table


def _walk(districts, loaded, fillable):
    """Every gap, found by looking at each hour of the period."""
    both = [slot for _, _, slot in loaded | fillable]
    first, last = min(both), max(both)
    hour, out = dt.timedelta(hours=1), []
    for level1, level2 in districts:
        slot, gap = first, []
        while slot <= last + hour:
            if slot <= last and (level1, level2, slot) not in loaded:
                gap.append(slot)
            elif gap:
                out.append((level1, level2, gap[0], gap[-1], len(gap), sum((level1, level2, s) in fillable for s in gap)))
                gap = []
            slot += hour
    return out


def _slots(rows):
    return {(r.level1, r.level2 or "", dt.datetime.combine(r.date, dt.time(int(r.time[:2]), 30)))
            for r in rows.select("level1", "level2", "date", "time").distinct().collect() if r.time in {f"{h:02d}30" for h in range(24)}}


def test_gaps_on_made_up_rows(spark):
    grid = spark.createDataFrame([("P", None, 1, 1), ("P", "a", 1, 1), ("P", "a", 2, 2), ("Q", "never", 3, 3)], "level1 string, level2 string, nx int, ny int")
    day = dt.date(2025, 3, 1)
    schema = "level1 string, level2 string, date date, time string"
    loaded = [("P", "", day, "0030"), ("P", None, day, "0330"), ("P", "a", day, "0130"), ("P", "a", day, "0130"),
              ("gone", "x", day, "0530"), ("P", "a", day, "0200"), ("P", "a", day, "2430"), ("P", "a", day, None)]
    forecasts = [("P", "a", day, "0130"), ("P", "a", day, "0230"), ("Q", "never", day, "0430"), ("Q", "never", day, "0430")]
    weather, landed = spark.createDataFrame(loaded, schema), spark.createDataFrame(forecasts, schema)
    want = _walk([("P", ""), ("P", "a"), ("Q", "never")], _slots(weather), _slots(landed))
    assert same_bag(rows_of_spark(weather_gaps(grid, weather, landed)), want)
    assert ("Q", "never", dt.datetime(2025, 3, 1, 0, 30), dt.datetime(2025, 3, 1, 5, 30), 6, 1) in want
    none = spark.createDataFrame([], schema)
    assert weather_gaps(grid, none, none).count() == 0


def test_gaps_of_the_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        grid, weather, landed = (read_table(spark, str(data_dir / folder), t) for t in ("grid", "weather_hourly", "forecast_payloads"))
        forecasts = forecast_weather(grid, landed)
        districts = {(r.level1, r.level2 or "") for r in grid.select("level1", "level2").distinct().collect()}
        got = rows_of_spark(weather_gaps(grid, weather, forecasts))
        assert got and same_bag(got, _walk(districts, _slots(weather), _slots(forecasts)))


def test_a_full_day_is_one_stretch(spark):
    """What is put in order per district are stretches, not hours; fillable hours count towards the stretch before them."""
    full = (1 << 24) - 1
    days = spark.createDataFrame([("P", "a", d, full, full) for d in range(3)] + [("P", "b", 1, 0b1100100, 0b110011010)], "level1 string, level2 string, day int, loaded int, fillable int")
    got = sorted(tuple(r)[1:] for r in stretches_of(days).collect())
    assert got == [("a", 0, 23, 1, 0), ("a", 24, 47, 1, 0), ("a", 48, 71, 1, 0), ("b", 24, 24, 0, 1), ("b", 26, 26, 1, 2), ("b", 29, 30, 1, 2)]
