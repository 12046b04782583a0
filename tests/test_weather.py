"""Weather rules, forecast slots and forecast response parsing on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.functions.weather import slot_date_text, slot_time_text
from tunecast.operators import weather
from tunecast.plans import joins, pages, recommend


def test_classification_rules(spark):
    cases = [
        (3, 30.0, 9.0, 4, "Snowy"), (7, 0.0, 0.0, 1, "Snowy"), (1, 20.0, 7.1, 1, "Stormy"),
        (5, 0.0, 7.0, 1, "Rainy"), (0, 5.0, 9.0, 4, "Cold"), (0, 28.0, 9.0, 4, "Hot"),
        (0, 27.9, 6.1, 4, "Windy"), (0, 5.1, 6.0, 3, "Cloudy"), (6, 20.0, 1.0, 1, "Clear"),
        (-1, -1.0, -1.0, -1, "Cold"), (None, None, None, None, "Clear"),
    ]
    df = spark.createDataFrame(
        [("P", "D", dt.date(2025, 1, 1), "0030", p, 50, 0.0, t, w, s) for p, t, w, s, _ in cases],
        schemas.WEATHER,
    )
    got = [r.weather_condition for r in weather.classify_weather(df).collect()]
    assert got == [c[-1] for c in cases]


def test_forecast_slot(spark):
    times = [dt.datetime(2025, 7, 20, 10, 44, 59), dt.datetime(2025, 7, 20, 10, 45, 0),
             dt.datetime(2025, 1, 1, 0, 40, 0)]
    df = spark.createDataFrame([(t,) for t in times], "fetched_at timestamp_ntz")
    got = df.select(slot_date_text(F.col("fetched_at")), slot_time_text(F.col("fetched_at"))).collect()
    assert [tuple(r) for r in got] == [("20250720", "0930"), ("20250720", "1030"), ("20241231", "2330")]


def _body(items):
    return json.dumps({"response": {"header": {"resultCode": "00"},
                                    "body": {"items": {"item": items}}}}, ensure_ascii=False)


def _items(**values):
    out = []
    for cat, vals in values.items():
        for v in vals if isinstance(vals, list) else [vals]:
            out.append({"category": cat.upper(), "fcstValue": v})
    return out


def _payloads(spark, rows):
    fetched = dt.datetime(2025, 6, 1, 1, 40)
    return spark.createDataFrame(
        [(1, 1, "20250601", f"{i:02d}30", status, body, fetched) for i, (status, body) in enumerate(rows)],
        schemas.FORECAST_PAYLOADS,
    )


def test_typed_forecast_rows(spark):
    # Made-up forecast responses for the test; some are deliberately broken or truncated.
    base = dict(pty="0", reh="50", sky="1", t1h="20", wsd="2.0")
    rows = [
        (200, _body(_items(**base, rn1="강수없음"))),            # 00: rn1 0.0
        (200, _body(_items(**base, rn1="1mm 미만"))),            # 01: rn1 0.0
        (200, _body(_items(**base, rn1="2.5mm"))),               # 02: rn1 2.5
        (200, _body(_items(**base, rn1="30.0~50.0mm"))),         # 03: dropped
        (200, _body(_items(**base, rn1="-"))),                   # 04: dropped
        (200, _body(_items(**{**base, "t1h": ["20", "29"]}, rn1="0"))),  # 05: t1h 29
        (200, _body(_items(pty="0", sky="1", t1h="20", wsd="2", rn1="0"))),  # 06: reh -1
        (200, _body(_items(**{**base, "pty": "1.0"}, rn1="0"))),  # 07: dropped
        (200, _body([])),                                        # 08: all -1, Cold
        (500, "<html>error</html>"),                             # 09: dropped
        (200, '{"response": {"body": {"items": '),               # 10: truncated, dropped
        (200, json.dumps({"response": {"header": {"resultCode": "03"}, "body": {}}})),  # 11: dropped
        (None, None),                                            # 12: dropped
    ]
    grid = spark.createDataFrame([("P", None, 1, 1)], schemas.GRID)
    out = weather.forecast_weather(grid, _payloads(spark, rows)).orderBy("time").collect()
    by_time = {r.time: r for r in out}
    assert sorted(by_time) == ["0030", "0130", "0230", "0530", "0630", "0830"]
    assert by_time["0030"].rn1 == 0.0 and by_time["0130"].rn1 == 0.0
    assert by_time["0230"].rn1 == 2.5
    assert by_time["0530"].t1h == 29.0
    assert by_time["0630"].reh == -1
    empty = by_time["0830"]
    assert (empty.pty, empty.reh, empty.rn1, empty.t1h, empty.wsd, empty.sky) == (-1, -1, -1.0, -1.0, -1.0, -1)
    assert empty.weather_condition == "Cold"
    assert all(r.level2 == "" for r in out)


def test_forecast_items_keep_empty_lists_and_repeat_grid_lines(spark):
    rows = [(200, _body(_items(pty="0", reh="1"))), (200, _body([])), (500, "x")]
    grid = spark.createDataFrame([("P", "A", 1, 1), ("P", "A", 1, 1), ("P", "B", 2, 2)], schemas.GRID)
    out = weather.forecast_items(grid, _payloads(spark, rows)).collect()
    assert len(out) == 2 * (2 + 1)
    assert sum(1 for r in out if r.pos is None and r.category is None) == 2


def test_current_weather_ties_and_null_district(spark):
    d = dt.date(2025, 5, 1)
    rows = [
        ("P", "A", d, "0930", 0, 50, 0.0, 10.0, 1.0, 1),
        ("P", "A", d, "1030", 1, 60, 0.0, 10.0, 1.0, 1),
        ("P", "A", d, "1030", 0, 70, 0.0, 10.0, 1.0, 1),   # same slot, smaller pty wins
        ("P", None, d, "0030", 3, 70, 0.0, 10.0, 1.0, 1),
    ]
    df = spark.createDataFrame(rows, schemas.WEATHER)
    got = {(r.level1, r.level2): r for r in weather.current_weather(df).collect()}
    assert got[("P", "A")].time == "1030" and got[("P", "A")].pty == 0 and got[("P", "A")].humidity == 70
    assert got[("P", None)].description == "Snowy"


def test_list_districts_rejects_empty_province(spark):
    df = spark.createDataFrame([], schemas.WEATHER)
    for bad in ("", None):
        try:
            weather.list_districts(df, bad)
        except ValueError:
            continue
        raise AssertionError("expected ValueError")


def test_latest_rows_sort_the_last_days_only(spark):
    """Missing names and dates are values of their own; a repeated slot gives its smallest row."""
    day = dt.date(2025, 3, 1)
    rows = [("P", None, day, "0130", 0, 1), ("P", None, day, "2330", 0, 2), ("P", None, day, "2330", 0, 1), ("P", "a", None, "0130", 0, 3),
            ("P", "b", None, "2330", 0, 4), ("P", "b", day, "0030", 0, 5), ("P", "b", dt.date(2025, 2, 1), "2330", 0, 6)]
    table = spark.createDataFrame([(*r, 0.0, 1.0, 1.0, 1) for r in rows], schemas.WEATHER)
    got = weather.latest_slot_rows(table)
    assert {(r.level1, r.level2, r.date, r.time, r.reh) for r in got.collect()} == {("P", None, day, "2330", 1), ("P", "a", None, "0130", 3), ("P", "b", day, "0030", 5)}
    assert "LeftSemi" in got._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("many", [False, True])
def test_latest_rows_are_found_without_sorting_the_history(spark, monkeypatch, many):
    """Also where Spark itself would not broadcast, and where there are too many districts to do so."""
    rows = [("a", name, dt.date(2025, 3, day), f"{hour:02d}30", 0, 50, 0.0, float(hour), 1.0, 1) for name in ("x", None) for day in (1, 2) for hour in (3, 5)]
    if many:
        monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = weather.latest_slot_rows(spark.createDataFrame(rows, schemas.WEATHER))
        assert sorted((r.level2 or "", r.date.day, r.time) for r in got.collect()) == [("", 2, "0530"), ("x", 2, "0530")]
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and ("ShuffledHashJoin" if many else "BroadcastHashJoin") in plan


def test_times_between_slots_count_too(spark):
    """Times are compared as texts, also those that no forecast slot has."""
    days = [dt.date(2025, 3, day) for day in (1, 2)]
    times = {"a": ["0130", "2330", "2345"], "b": ["0130", "0100", "2330"], "c": ["", "9", "0030"], "d": ["0100", "x"]}
    rows = [(name, None, day, time, 0, 1, 0.0, 1.0, 1.0, 1) for name, found in times.items() for day in days for time in found if name != "d" or day == days[1]]
    rows.append(("d", None, days[0], "2330", 0, 1, 0.0, 1.0, 1.0, 1))
    got = weather.latest_slot_rows(spark.createDataFrame(rows, schemas.WEATHER)).collect()
    assert sorted((r.level1, r.date, r.time) for r in got) == [(name, days[1], max(found)) for name, found in times.items()]


def history_rows_picked(plan) -> int:
    """Rows of the weather history that the semi joins of an executed plan passed on."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return history_rows_picked(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return history_rows_picked(plan.plan())
    own = "LeftSemi" in plan.simpleString(99) and "wsd" in plan.output().toString()
    below = sum(history_rows_picked(plan.children().apply(i)) for i in range(plan.children().size()))
    return below + (plan.metrics().apply("numOutputRows").value() if own else 0)


ANSWERS = {
    "recommend_with_fallback": lambda history, catalog, lookups: recommend.recommend_with_fallback(history, catalog),
    "recommendation_service": recommend.recommendation_service,
    "weather_report": lambda history, catalog, lookups: pages.weather_report(weather.current_weather(history)),
}


@pytest.mark.parametrize("name", ANSWERS)
def test_one_slot_of_each_district_is_sorted(spark, name):
    """Two days of three districts: the rows that are sorted don't grow with the day's hours."""
    rows = [("P", place, dt.date(2025, 3, day), f"{hour:02d}30", 0, 50, 0.0, 20.0, 1.0, 1) for place in ("a", "b", None) for day in (1, 2) for hour in range(24)]
    tables = [spark.createDataFrame(r, s) for r, s in ((rows, schemas.WEATHER), ([("x", "y", 1, 1, "pop", None, None, None, None, dt.datetime(2025, 1, 1))], schemas.CATALOG), ([], schemas.INFO_PAYLOADS))]
    got = ANSWERS[name](*tables)
    assert {(r.level1, r.level2) for r in got.collect()} == {("P", "a"), ("P", "b"), ("P", None)}
    assert history_rows_picked(got._jdf.queryExecution().executedPlan()) == 3
