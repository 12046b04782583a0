"""Chart pages, tag pages and track lookups on hand-made payload rows."""

from __future__ import annotations

import datetime as dt
import json

from tunecast.functions import schemas
from tunecast.operators import lookups
from tunecast.sources import payloads

T = dt.datetime(2025, 3, 1, 0, 30)


def _info(spark, rows):
    return spark.createDataFrame(
        [(a, t, s, b, T + dt.timedelta(minutes=i)) for i, (a, t, s, b) in enumerate(rows)],
        schemas.INFO_PAYLOADS,
    )


def _track(**fields):
    return json.dumps({"track": fields}, ensure_ascii=False)


def test_run_pages_wrap():
    assert payloads.run_pages(0) == (1, 3)
    assert payloads.run_pages(66) == (199, 201)
    assert payloads.run_pages(67) == (1, 3)


def test_chart_entries_skip_bad_bodies_and_keep_repeats(spark):
    # Made-up chart pages for the test, including deliberately broken bodies.
    good = json.dumps({"tracks": {"track": [
        {"name": "s1", "artist": {"name": "a1"}},
        {"name": "s1", "artist": {"name": "a1"}},
        {"artist": {"name": "a2"}},
        {"name": "s3", "artist": {"url": "u"}},
    ]}})
    rows = [(1, T, 200, good), (2, T, 500, "<html>"), (3, T, None, None), (4, T, 200, '{"tracks":{}}')]
    df = spark.createDataFrame(rows, schemas.CHART_PAYLOADS)
    out = [(r.page, r.pos, r.artist, r.title) for r in payloads.chart_entries(df).orderBy("pos").collect()]
    assert out == [(1, 0, "a1", "s1"), (1, 1, "a1", "s1"), (1, 2, "a2", None), (1, 3, None, "s3")]
    assert payloads.chart_entries(df, run_no=1).count() == 0


def test_tag_pages_skip_failures_and_stop_at_first_empty_page(spark):
    # Made-up tag pages for the test, including a deliberately failed one.
    def page(*names, as_object=False):
        return json.dumps({"tracks": {"track": [
            {"name": n, "url": f"u/{n}", "artist": {"name": "x"} if as_object else "x"} for n in names
        ]}})

    rows = [
        ("t", 1, 200, page("a", "b"), T),
        ("t", 2, 500, "<html>", T),
        ("t", 3, 200, page("c", as_object=True), T),
        ("t", 4, 200, page(), T),
        ("t", 5, 200, page("e"), T),
        ("t", 1, 200, page("old"), T - dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, schemas.TAG_PAYLOADS)
    out = [(r.page, r.pos, r.title, r.artist) for r in payloads.tag_entries(df, 1, 5).orderBy("page", "pos").collect()]
    assert out == [(1, 0, "a", "x"), (1, 1, "b", "x"), (3, 0, "c", "x")]


def test_enrichment_failures_and_error_bodies(spark):
    # Made-up lookups for the test: error bodies, HTML and bad counts are deliberately broken input.
    rows = [
        ("e", "1", 200, '{"error":6,"message":"Track not found"}'),
        ("h", "1", 502, "<html>bad gateway</html>"),
        ("m", "1", 200, _track(playcount="many", listeners="1")),
        ("n", "1", 200, _track(playcount=None, listeners="5", toptags={"tag": [{"name": "Pop"}]})),
        ("t", "1", None, None),
        ("g", "1", 200, _track(playcount="12", listeners="3",
                               toptags={"tag": [{"name": f"t{i}"} for i in range(7)]})),
    ]
    info = _info(spark, rows)
    entries = spark.createDataFrame(
        [(1, T, i, a, "1") for i, a in enumerate(["e", "h", "m", "n", "t", "g", "missing"])],
        "page int, fetched_at timestamp_ntz, pos int, artist string, title string",
    )
    got = {r.artist: r for r in lookups.stage_tracks(entries, info).collect()}
    assert (got["e"].play_cnt, got["e"].listener_cnt, got["e"].tag1, got["e"].failed) == (0, 0, None, False)
    for a in ("h", "m", "t", "missing"):
        assert (got[a].play_cnt, got[a].listener_cnt, got[a].tag1, got[a].failed) == (0, 0, None, True), a
    assert (got["n"].play_cnt, got["n"].listener_cnt, got["n"].tag1, got["n"].failed) == (0, 5, "Pop", False)
    g = got["g"]
    assert (g.play_cnt, g.listener_cnt, g.tag1, g.tag5, g.failed) == (12, 3, "t0", "t4", False)
    dead = lookups.dead_letters(lookups.stage_tracks(entries, info)).collect()
    assert sorted(r.artist for r in dead) == ["h", "m", "missing", "t"]
    assert all(r.reason == "fetch_error" for r in dead)


def test_latest_lookup_wins(spark):
    rows = [("a", "1", 200, _track(playcount="1", listeners="1")),
            ("a", "1", 200, _track(playcount="2", listeners="2"))]
    entries = spark.createDataFrame([(1, T, 0, "a", "1")],
                                    "page int, fetched_at timestamp_ntz, pos int, artist string, title string")
    assert lookups.stage_tracks(entries, _info(spark, rows)).first().play_cnt == 2


def test_album_image_choice(spark):
    # Made-up lookups for the test, including a deliberately non-JSON body.
    def body(images):
        return _track(album={"image": [{"#text": u, "size": s} for s, u in images]})

    rows = [
        ("a", "1", 200, body([("large", "u"), ("extralarge", "")])),
        ("b", "1", 200, body([("large", "L"), ("extralarge", "XL")])),
        ("c", "1", 200, body([("small", "s")])),
        ("d", "1", 404, body([("large", "L")])),
        ("e", "1", 200, "not json"),
        ("f", "1", 200, _track(name="no album")),
    ]
    got = {r.artist: r.image_url for r in lookups.pick_album_image(_info(spark, rows)).collect()}
    assert got == {"a": "u", "b": "XL", "c": "", "d": "", "e": "", "f": ""}


def test_track_details_fields(spark):
    rows = [
        ("a", "1", 200, _track(duration="215000", playcount="10",
                               album={"title": "Al", "image": [{"#text": "", "size": "large"}]},
                               toptags={"tag": [{"name": "x"}, {"name": "y"}]},
                               wiki={"summary": "Hi <a href='u'>more</a>"})),
        ("b", "1", 200, _track(duration="0", wiki={"summary": "<a href='u'>x</a>"})),
        ("c", "1", 500, _track(duration="60000")),
    ]
    got = {r.artist: r for r in lookups.track_details(_info(spark, rows)).collect()}
    a = got["a"]
    assert (a.minutes, a.description, a.cover, a.album, a.tags, a.listeners) == (3.58, "Hi...", "", "Al", "x, y", "N/A")
    b = got["b"]
    assert (b.minutes, b.description, b.cover, b.tags) == (None, None, "N/A", "")
    c = got["c"]
    assert (c.album, c.playcount, c.minutes) == ("N/A", "N/A", None)


def test_tags_to_slots_pads_with_null(spark):
    rows = [("a", "1", 200, _track(toptags={"tag": [{"name": " Pop "}, {"name": "pop"}]})),
            ("b", "1", 200, '{"error":6}')]
    out = lookups.tags_to_slots(_info(spark, rows)).collect()
    assert [(r.artist, r.tag1, r.tag2, r.tag3) for r in out] == [("a", " Pop ", "pop", None)]


def _brute_runs(fetches, gap=dt.timedelta(minutes=10)):
    """Sessions per page window written directly: a gap of `gap` or more starts a new run."""
    by_window = {}
    for page, t in fetches:
        by_window.setdefault((page - 1) // 3, []).append(t)
    runs = {}
    for w, times in by_window.items():
        times.sort()
        start = prev = None
        for t in times:
            if prev is None or t - prev >= gap:
                start = t
            runs[(w, t)] = start
            prev = t
    return runs


def test_runs_are_gap_sessions_per_window(spark):
    from tunecast.plans import ingest

    base = dt.datetime(2025, 3, 1, 23, 0)
    fetches = [
        (1, base), (2, base + dt.timedelta(seconds=1)), (3, base + dt.timedelta(seconds=2)),
        # A chain of fetches five minutes apart across midnight stays one run.
        *[(4, base + dt.timedelta(minutes=5 * i)) for i in range(30)],
        # Exactly one gap later starts a new run; just under a gap does not.
        (1, base + dt.timedelta(minutes=10)), (2, base + dt.timedelta(minutes=19, seconds=59)),
        (3, base + dt.timedelta(minutes=40)), (3, base + dt.timedelta(minutes=40)),
        (7, base + dt.timedelta(days=2, minutes=3)),
    ]
    df = spark.createDataFrame([(p, t, 200, None) for p, t in fetches], schemas.CHART_PAYLOADS)
    pages = df.withColumn("window", ((df.page - 1) / 3).cast("int"))
    got = {}
    for r in ingest.bucket_runs(df).collect():
        got[(r.window, r.bucket)] = r.run_start
    want = _brute_runs(fetches)
    buckets = {(w, t): b for w, t, b in
               pages.select("window", "fetched_at", ingest._bucket(pages.fetched_at).alias("b")).collect()}
    for (w, t), start in want.items():
        assert got[(w, buckets[(w, t)])] == start, (w, t)
    assert ingest.chart_runs(df).count() == len({(w, start) for (w, _), start in want.items()})
