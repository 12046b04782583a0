"""Recommendations for every district, checked against a direct Python version of the rules."""

from __future__ import annotations

import datetime as dt

from tests.conftest import rows_of_spark, same_bag
from tunecast.functions import schemas
from tunecast.functions.vocabulary import CORE_KEYWORDS
from tunecast.plans import recommend

D = dt.date(2025, 5, 1)


def _weather(spark, rows):
    return spark.createDataFrame(
        [(l1, l2, D, "1030", pty, 50, 0.0, t1h, 1.0, 1) for l1, l2, pty, t1h in rows], schemas.WEATHER
    )


def _catalog(spark, rows):
    return spark.createDataFrame(
        [(a, t, 1, 1, tag, None, None, None, None, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h))
         for a, t, tag, h in rows],
        schemas.CATALOG,
    )


def _suits(tag, condition):
    return tag is not None and any(k in tag.lower() for k in CORE_KEYWORDS[condition])


def test_matches_brute_force(spark):
    # Clear (dry, warm), Rainy (pty 1), Cold (t1h 0): three districts.
    weather = _weather(spark, [("P", "warm", 0, 20.0), ("P", "wet", 1, 20.0), ("Q", "cold", 0, 0.0)])
    tags = ["Funk", "pop", "dark pop", "Ballad", None, "", "darkwave", "jazz", "Heartbreak"]
    rows = [(f"a{i % 3}", f"t{i}", tags[i % len(tags)], i % 17) for i in range(40)]
    rows.append(rows[0])  # a repeated catalog row is a separate row
    got = rows_of_spark(recommend.recommend_by_weather(weather, _catalog(spark, rows), 10))
    want = []
    for l1, l2, cond in (("P", "warm", "Clear"), ("P", "wet", "Rainy"), ("Q", "cold", "Cold")):
        hits = [r for r in rows if _suits(r[2], cond)]
        hits.sort(key=lambda r: (-r[3], r[0], r[1]))
        for k, (a, t, tag, _) in enumerate(hits[:10], start=1):
            want.append((l1, l2, cond, k, a, t, 1, 1, tag, None, None, None, None))
    assert same_bag(got, want)


def test_fallback_message_and_newest_five(spark):
    weather = _weather(spark, [("P", "snow", 3, 0.0), ("P", "warm", 0, 20.0)])
    rows = [(f"a{i}", "t", "pop", i) for i in range(7)]
    out = recommend.recommend_with_fallback(weather, _catalog(spark, rows), 10).collect()
    snow = sorted((r.rank, r.message, r.artist) for r in out if r.level2 == "snow")
    assert snow == [(0, "no_match", None), (1, None, "a6"), (2, None, "a5"), (3, None, "a4"),
                    (4, None, "a3"), (5, None, "a2")]
    assert sum(1 for r in out if r.level2 == "warm") == 7


def test_empty_catalog_gives_only_message(spark):
    weather = _weather(spark, [("P", "warm", 0, 20.0)])
    out = recommend.recommend_with_fallback(weather, _catalog(spark, []), 10).collect()
    assert [(r.rank, r.message, r.condition) for r in out] == [(0, "empty_catalog", "Clear")]


def test_seeded_district_request_is_repeatable(spark):
    weather = _weather(spark, [("서울특별시", "강남구", 0, 20.0)])
    rows = [(f"a{i}", f"t{i}", "pop", i) for i in range(30)]
    cat = _catalog(spark, rows)
    first = rows_of_spark(recommend.recommend_for_district(weather, cat, seed="s1"))
    again = rows_of_spark(recommend.recommend_for_district(weather, cat, seed="s1"))
    other = rows_of_spark(recommend.recommend_for_district(weather, cat, seed="s2"))
    assert first == again or same_bag(first, again)
    assert len(first) == 10 and not same_bag(first, other)
    assert recommend.recommend_for_district(weather, cat, "없는도").count() == 0


def test_locations_and_seed(spark):
    weather = _weather(spark, [("P", "a", 0, 20.0), ("P", "b", 0, 20.0), ("Q", "c", 1, 20.0)])
    rows = [(f"a{i}", f"t{i}", "pop", i) for i in range(25)]
    cat = _catalog(spark, rows)
    only = recommend.recommend_by_weather(weather, cat, 10, locations=[("P", "b")]).collect()
    assert {(r.level1, r.level2) for r in only} == {("P", "b")} and len(only) == 10
    seeded = rows_of_spark(recommend.recommend_by_weather(weather, cat, 10, seed="s", locations=[("P", "a")]))
    newest = rows_of_spark(recommend.recommend_by_weather(weather, cat, 10, locations=[("P", "a")]))
    assert len(seeded) == 10 and not same_bag(seeded, newest)
