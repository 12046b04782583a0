"""Spellings, tag sets, similar tracks and artist reach on hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from tunecast.functions.vocabulary import CORE_KEYWORDS
from tunecast.operators import reach, spellings, tags

CATALOG = "artist string, title string, tag1 string, tag2 string, tag3 string, tag4 string, tag5 string"


def plain_match(a: str, b: str) -> bool:
    """Whether two title forms are equal or differ by one character that is no digit."""
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or [c for c in a if c.isdigit()] != [c for c in b if c.isdigit()]:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spellings_equal_a_comparison_of_all_titles(spark):
    rng = random.Random(4)
    titles = {"".join(rng.choice("ab1") for _ in range(rng.randint(3, 8))) for _ in range(150)}
    names = [(artist, title) for artist in ("x", "y") for title in sorted(titles)]
    got = {(r.artist, r.title): r for r in spellings.track_spellings([spark.createDataFrame(names, "artist string, title string")]).collect()}
    group = {n: n for n in names}
    for a, b in itertools.combinations(names, 2):
        if a[0] == b[0] and plain_match(a[1], b[1]):
            old, new = sorted((group[a], group[b]))
            group = {n: old if g == new else g for n, g in group.items()}
    for name in names:
        members = [n for n in names if group[n] == group[name]]
        assert (got[name].main_artist, got[name].main_title, got[name].spellings) == (*min(members), len(members))


def test_forms_of_names(spark):
    # Tracks made up for the test: accents, additions, punctuation and names without letters.
    rows = [("Beyoncé", "Déjà Vu (feat. Somebody)"), ("BEYONCE", "Deja vu - Remastered 2009"), ("Beyonce", "DEJA-VU"), ("Beyonce", "Deja vu"),
            ("!!!", "???"), ("!!!", "????"), ("가나", "노래 2"), ("가나", "노래 3")]
    table = spark.createDataFrame(rows + [rows[1]], "artist string, title string")
    got = {(r.artist, r.title): (r.main_artist, r.main_title, r.spellings) for r in spellings.track_spellings([table, table.limit(0)]).collect()}
    assert {got[r] for r in rows[:4]} == {("BEYONCE", "Deja vu - Remastered 2009", 4)}
    assert [got[r] for r in rows[4:]] == [(*r, 1) for r in rows[4:]]
    assert spellings.track_spellings([table.limit(0)]).count() == 0


@pytest.fixture(scope="module")
def tagged(spark):
    """Many tracks with one common tag, few with rare ones, and tags in different case and order."""
    rng = random.Random(1)
    rows = []
    for i in range(300):
        chosen = rng.sample(["pop", "rock", "jazz", "indie", "lo-fi", "k-pop", *[f"rare {j}" for j in range(40)]], rng.randint(0, 4)) + ["pop"] * (i % 3 == 0)
        chosen = [t.upper() if rng.random() < 0.2 else f" {t}" for t in chosen][:5]
        rows.append((f"artist {i % 50}", f"title {i}", *chosen, *[None] * (5 - len(chosen))))
    return rows + rows[:20]


def tags_of(rows):
    out = {}
    for artist, title, *slots in rows:
        out.setdefault((artist, title), set()).update(t.strip().lower() for t in slots if t and t.strip())
    return {k: v for k, v in out.items() if v}


@pytest.mark.parametrize("k", [1, 10])
def test_similar_tracks_equal_a_comparison_of_all_tracks(spark, tagged, k):
    sets = tags_of(tagged)
    weight = {t: math.log(1 + len(sets) / sum(t in s for s in sets.values())) for s in sets.values() for t in s}
    want = []
    for a, mine in sets.items():
        found = [(-round(sum(weight[t] for t in sorted(mine & s)) / sum(weight[t] for t in sorted(mine | s)), 6), *b) for b, s in sets.items() if b != a and mine & s]
        want += [(*a, rank, artist, title, -score) for rank, (score, artist, title) in enumerate(sorted(found)[:k], 1)]
    got = [tuple(r) for r in tags.similar_tracks(spark.createDataFrame(tagged, CATALOG), k).collect()]
    assert sorted(got) == sorted(want)


def test_tracks_of_many_tags_and_equal_weights(spark):
    """Tracks whose rows bring more tags than can be listed in parts are compared like all others."""
    rows = [(f"artist {i % 7}", f"title {i}", "pop", f"rare {i}", None, None, None) for i in range(40)]
    rows += [("many", f"title {i}", *[f"rare {j}" for j in range(i + 5 * n, i + 5 * n + 5)]) for i in range(3) for n in range(4)]
    test_similar_tracks_equal_a_comparison_of_all_tracks(spark, rows, 3)


def test_a_common_tag_does_not_pair_all_tracks(spark):
    sets = spark.range(500).selectExpr("cast(id as int) as id", "array(named_struct('tag', 'pop', 'weight', 0.7D), named_struct('tag', concat('rare ', id), 'weight', 6.2D)) as weights", "6.9D as total")
    assert tags._nearest_by_parts(sets, 3).count() <= 500 * 5


def test_tag_sets_equal_direct_counts(spark, tagged):
    sets = tags_of(tagged)
    counts = {}
    for s in sets.values():
        for size in range(2, 6):
            for part in itertools.combinations(sorted(s), size):
                counts[part] = counts.get(part, 0) + 1
    got = {tuple(r.tags): r for r in tags.tag_sets(spark.createDataFrame(tagged, CATALOG), 0.02).collect()}
    assert {t: r.tracks for t, r in got.items()} == {t: n for t, n in counts.items() if n >= max(2, 0.02 * len(sets))}
    for found, row in got.items():
        assert row.conditions == sorted(c for c, words in CORE_KEYWORDS.items() if any(w in t for t in found for w in words))
        assert row.unlisted == [t for t in found if not any(w in t for words in CORE_KEYWORDS.values() for w in words)]


def test_catalogs_without_tags(spark):
    empty = spark.createDataFrame([("a", "b", None, " ", None, None, None)], CATALOG)
    assert tags.tag_sets(empty, 0.005).collect() == [] and tags.similar_tracks(empty, 10).collect() == []


def test_artists_of_a_period_are_counted_once(spark):
    days = [dt.datetime(2025, 3, d, 12) for d in (1, 2, 3)]
    rows = [(day, weather, f"artist {i}") for day in days for weather, n in (("Clear", 20_000), ("Rainy", 3)) for i in range(n)]
    rows += [(None, "Clear", "x"), (days[0], None, "x"), (days[0], "Clear", None), rows[0]]
    summaries = reach.daily_artists(spark.createDataFrame(rows, "run_time timestamp_ntz, weather string, artist_name string"))
    assert summaries.count() == 6
    for first, last in ((None, None), (dt.date(2025, 3, 2), dt.date(2025, 3, 3))):
        found = dict(tuple(r) for r in reach.artist_reach(summaries, first, last).collect())
        assert found["Rainy"] == 3 and abs(found["Clear"] - 20_000) < 0.03 * 20_000
    assert reach.artist_reach(summaries, dt.date(2026, 1, 1)).count() == 0
