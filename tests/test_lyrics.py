"""Lyrics scores and the lyrics search on hand-made texts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tunecast.operators import lyrics

DAY, NEXT = dt.datetime(2025, 3, 1, 7, 30), dt.datetime(2025, 3, 4)
# Lyrics made up for the test; the second é is decomposed.
ROWS = [
    ("A", "one", "Summer night, summer NIGHT!", DAY), ("A", "one", "old words", DAY - dt.timedelta(days=1)),
    ("A", "two", "night rain rain", DAY), ("B", "café", "café au lait", DAY), ("B", "none", None, DAY), ("B", "blank", " ", DAY),
    ("C", "two", "night rain rain", DAY),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(ROWS, "artist string, title string, lyrics string, run_time timestamp_ntz")


def search(texts, query, limit=20):
    return [(r.rank, r.artist, r.title, r.similarity) for r in lyrics.search_lyrics(lyrics.lyrics_index(texts), len(ROWS), query, limit).collect()]


def test_search_ignores_case_order_and_punctuation(texts):
    found = search(texts, "Summer night")
    assert found == search(texts, "night -- SUMMER?")
    rare = {w: math.log(8 / (1 + d)) + 1 for w, d in {"summer": 1, "night": 3, "rain": 2}.items()}
    size = math.hypot(rare["summer"], rare["night"])
    other = rare["night"] * rare["night"] / size / math.hypot(rare["night"], 2 * rare["rain"])
    assert found == [(1, "A", "one", 1.0), (2, "A", "two", round(other, 6)), (3, "C", "two", round(other, 6))]


def test_search_finds_composed_and_decomposed_accents(texts):
    assert [r[1:3] for r in search(texts, "CAFÉ")] == [("B", "café")] == [r[1:3] for r in search(texts, "café")]


@pytest.mark.parametrize("query", ["", None, " ?!", "unheard"])
def test_search_without_known_words_finds_nothing(texts, query):
    assert search(texts, query) == []


def test_headlines_meet_the_lyrics_of_their_run(spark, texts):
    lines = [("Seoul", "Clear", "Rain at night", DAY), ("Seoul", "Clear", "Rain at night", DAY), ("Busan", "Rainy", None, DAY), ("Busan", "Rainy", "Night", NEXT)]
    headlines = spark.createDataFrame(lines, "region string, weather string, headline string, run_time timestamp_ntz")
    got = {(r.region, r.artist_name, r.track_name): r.similarity_to_headline for r in lyrics.score_headlines(headlines, texts).collect()}
    assert len(got) == 2 * 5  # the run of the last headline collected no lyrics
    assert {v for (region, *_), v in got.items() if region == "Busan"} == {None}
    assert got["Seoul", "B", "blank"] is None and got["Seoul", "B", "café"] == 0.0
    assert got["Seoul", "A", "two"] == got["Seoul", "C", "two"] > got["Seoul", "A", "one"] > 0
