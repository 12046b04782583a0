"""Catalog upsert, quarantine and replay on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark, same_bag
from tunecast.functions import schemas
from tunecast.operators import catalog as cat
from tunecast.operators.history import catalog_after
from tunecast.plans import ingest
from tunecast.sources.tables import new_work_dir

T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2025, 2, 1)


def _catalog(spark, rows=None):
    rows = rows if rows is not None else [("A", "x", 10, 5, "pop", None, None, None, None, T0)]
    return spark.createDataFrame(rows, schemas.CATALOG)


def _staging(spark, rows):
    return spark.createDataFrame(
        [(a, t, p, l, t1, None, None, None, None) for a, t, p, l, t1 in rows], schemas.STAGING
    )


def _upsert(spark, staging_rows):
    staging = _staging(spark, staging_rows)
    nxt = rows_of_spark(cat.upsert_catalog(_catalog(spark), staging, AS_OF))
    bad = [r.error_reason for r in cat.quarantine_tracks(staging, AS_OF).collect()]
    return nxt, bad


def test_count_change_updates(spark):
    nxt, bad = _upsert(spark, [("A", "x", 11, 5, "rock")])
    assert nxt == [("A", "x", 11, 5, "rock", None, None, None, None, AS_OF)] and bad == []


def test_tag_change_alone_does_not_update(spark):
    nxt, _ = _upsert(spark, [("A", "x", 10, 5, "rock")])
    assert nxt == [("A", "x", 10, 5, "pop", None, None, None, None, T0)]


def test_failed_lookup_overwrites_and_is_quarantined(spark):
    nxt, bad = _upsert(spark, [("A", "x", 0, 0, None)])
    assert nxt == [("A", "x", 0, 0, None, None, None, None, None, AS_OF)] and bad == ["no tags"]


def test_keys_compare_exactly(spark):
    nxt, _ = _upsert(spark, [("a", "x", 1, 1, "pop")])
    assert len(nxt) == 2


def test_new_key_repeated_is_inserted_twice(spark):
    nxt, _ = _upsert(spark, [("B", "y", 0, 0, "jazz"), ("B", "y", 0, 0, "jazz")])
    assert sum(1 for r in nxt if r[0] == "B") == 2


def test_invalid_rows(spark):
    cases = [
        (("B", "y", None, 1, "jazz"), []),
        (("", None, -1, -1, None), ["invalid artist"]),
        (("B", "", 1, 1, "jazz"), ["invalid title"]),
        (("B", "y", -1, -1, "jazz"), ["negative play_cnt"]),
        (("B", "y", 1, -1, "jazz"), ["negative listener_cnt"]),
    ]
    for row, reasons in cases:
        nxt, bad = _upsert(spark, [row])
        assert nxt == [("A", "x", 10, 5, "pop", None, None, None, None, T0)], row
        assert bad == reasons, row


def test_valid_and_quarantine_are_disjoint_and_null_counts_in_neither(spark):
    staging = _staging(spark, [("A", "x", None, 1, "pop"), ("A", "x", 1, 1, "pop"), (" ", "y", 1, 1, "")])
    valid = rows_of_spark(cat.valid_tracks(staging))
    bad = rows_of_spark(cat.quarantine_tracks(staging, AS_OF))
    assert len(valid) == 2 and bad == []


def test_update_uses_greatest_source_row(spark):
    staging = _staging(spark, [("A", "x", 12, 1, "b"), ("A", "x", 12, 3, "a"), ("A", "x", None, 9, "z")])
    out = rows_of_spark(cat.update_changed(_catalog(spark), staging, AS_OF))
    assert out == [("A", "x", 12, 3, "a", None, None, None, None, AS_OF)]


def _brute_replay(catalog_rows, batches):
    """Sequential upsert written directly from the rules, one batch at a time."""
    cur = list(catalog_rows)
    for name, rows in batches:
        as_of = dt.datetime.strptime(name.split("_")[2] + name.split("_")[3], "%Y%m%d%H%M%S")

        def rank_key(r):
            return tuple((v is not None, v) for v in (r[2], r[3], *r[4:9]))

        src = {}
        for r in rows:
            k = (r[0], r[1])
            if k not in src or rank_key(r) > rank_key(src[k]):
                src[k] = r
        keys = {(r[0], r[1]) for r in cur}
        nxt = []
        for c in cur:
            s = src.get((c[0], c[1]))
            changed = s is not None and (
                (s[2] is not None and c[2] is not None and s[2] != c[2])
                or (s[3] is not None and c[3] is not None and s[3] != c[3])
            )
            nxt.append((c[0], c[1], *s[2:9], as_of) if changed else c)
        for r in rows:
            ok = (r[0] not in (None, "") and r[1] not in (None, "") and r[2] is not None and r[2] >= 0
                  and r[3] is not None and r[3] >= 0 and any(t is not None for t in r[4:9]))
            if ok and (r[0], r[1]) not in keys:
                nxt.append((*r[:9], as_of))
        cur = nxt
    return cur


def _replay_input(spark):
    catalog_rows = [
        ("A", "x", 10, 5, "pop", None, None, None, None, T0),
        ("A", "x", 10, 6, "pop", None, None, None, None, T0),
        ("B", "y", None, 5, "rock", None, None, None, None, T0),
    ]
    batches = [
        ("track_data_20250301_000000_aaaaaaaa", [
            ("A", "x", 10, 6, "jazz", None, None, None, None),
            ("C", "z", 1, 1, None, None, None, None, None),
            ("D", "w", 1, 1, "t", None, None, None, None),
            ("D", "w", 1, 1, "t", None, None, None, None),
        ]),
        ("track_data_20250302_000000_bbbbbbbb", [
            ("A", "x", None, 7, "emo", None, None, None, None),
            ("B", "y", 3, 6, "metal", None, None, None, None),
            ("C", "z", 2, 2, "pop", None, None, None, None),
        ]),
        ("track_data_20250303_000000_cccccccc", [
            ("A", "x", 11, 7, "folk", None, None, None, None),
            ("D", "w", 0, 0, None, None, None, None, None),
        ]),
    ]
    staging = spark.createDataFrame(
        [(name, *r) for name, rows in batches for r in rows], schemas.STAGING_BATCHES
    )
    return catalog_rows, batches, staging


def test_replay_matches_sequential_rules_and_resumes(spark):
    catalog_rows, batches, staging = _replay_input(spark)
    want = _brute_replay(catalog_rows, batches)
    out_root = new_work_dir(spark, "test-replay")
    got = rows_of_spark(ingest.catalog_replay(spark, _catalog(spark, catalog_rows), staging, out_root))
    assert same_bag(got, want)
    # The catalog after each batch stays readable.
    past = ingest.newest_history(spark, out_root)[1]
    for i, (name, _) in enumerate(batches, start=1):
        assert same_bag(rows_of_spark(catalog_after(past, F.lit(name))), _brute_replay(catalog_rows, batches[:i]))
    # A second run over the same folder has nothing left to do and changes nothing.
    again = rows_of_spark(ingest.catalog_replay(spark, _catalog(spark, catalog_rows), staging, out_root))
    assert same_bag(again, want)
    # Each batch's invalid rows are quarantined once, at the time in its name.
    quarantined = spark.read.parquet(f"{out_root}/quarantine").collect()
    assert sorted((r.batch, r.artist, r.error_reason, r.load_time) for r in quarantined) == [
        ("track_data_20250301_000000_aaaaaaaa", "C", "no tags", dt.datetime(2025, 3, 1)),
        ("track_data_20250303_000000_cccccccc", "D", "no tags", dt.datetime(2025, 3, 3)),
    ]


def test_replay_goes_on_after_a_stop_and_takes_late_batches(spark):
    rng = random.Random(5)
    times = [f"track_data_202503{day:02d}_000000_aaaaaaaa" for day in range(1, 13)]

    def row():
        counts = [rng.choice([None, -1, 0, 1, 2]) for _ in range(2)]
        return (rng.choice(["A", "B", "", None]), rng.choice(["x", "y", "z"]), *counts, rng.choice([None, "pop"]), *[None] * 4)

    catalog_rows = [("A", "x", n, None, None, None, None, None, None, T0) for n in (None, 1, 1)]
    batches = [(name, [row() for _ in range(6)]) for name in times]
    out_root = new_work_dir(spark, "test-replay-late")
    for kept in (range(2, 7), [*range(2, 7), 9], range(12)):
        part = [batches[i] for i in kept]
        staging = spark.createDataFrame([(name, *r) for name, rows in part for r in rows], schemas.STAGING_BATCHES)
        got = ingest.catalog_replay(spark, _catalog(spark, catalog_rows), staging, out_root)
        assert same_bag(rows_of_spark(got), _brute_replay(catalog_rows, part))
    past = ingest.newest_history(spark, out_root)[1]
    for i in (1, 5, 11):
        assert same_bag(rows_of_spark(catalog_after(past, F.lit(times[i]))), _brute_replay(catalog_rows, batches[:i + 1]))


def test_upserting_a_batch_twice_changes_nothing(spark):
    from hypothesis import given, settings, strategies as st

    row = st.tuples(st.sampled_from(["A", "B", "a", "", " "]), st.sampled_from(["x", "y", ""]),
                    st.one_of(st.none(), st.integers(-1, 3)), st.one_of(st.none(), st.integers(-1, 3)),
                    st.one_of(st.none(), st.sampled_from(["pop", "", " rock"])))

    @settings(max_examples=12, deadline=None)
    @given(st.lists(row, max_size=6, unique_by=lambda r: (r[0], r[1])))
    def check(rows):
        staging = _staging(spark, rows)
        once = cat.upsert_catalog(_catalog(spark), staging, AS_OF)
        once = spark.createDataFrame(once.collect(), schemas.CATALOG)
        twice = rows_of_spark(cat.upsert_catalog(once, staging, AS_OF))
        assert same_bag(twice, rows_of_spark(once))

    check()


def test_results_do_not_depend_on_partitioning(spark):
    _, _, staging = _replay_input(spark)
    catalog_rows = _replay_input(spark)[0]
    base = _catalog(spark, catalog_rows)
    a = rows_of_spark(cat.upsert_catalog(base.repartition(1), staging.repartition(1), AS_OF))
    b = rows_of_spark(cat.upsert_catalog(base.repartition(5), staging.repartition(7), AS_OF))
    assert same_bag(a, b)


def test_table_counts_reports_missing_tables(spark, data_dir):
    from tunecast.plans import jobs

    out = {r.table_name: (r.present, r.row_count)
           for r in jobs.table_counts(spark, str(data_dir / "sf0.001"), ("track_catalog", "no_such_table")).collect()}
    assert out["no_such_table"] == (False, None)
    assert out["track_catalog"][0] is True and out["track_catalog"][1] > 0


def test_search_needs_two_characters(spark):
    from tunecast.operators import search

    for bad in ("", "a", None):
        try:
            search.search_tracks(_catalog(spark), bad)
        except ValueError:
            continue
        raise AssertionError("expected ValueError")
    assert search.search_tracks(_catalog(spark), "po").count() == 1


def test_stamp_load_time_is_seoul_wall_clock(spark):
    staging = _staging(spark, [("A", "x", 1, 1, "pop"), ("B", "y", 2, 2, None)])
    out = cat.stamp_load_time(staging, dt.datetime(2025, 5, 31, 15, 30, 5), "0a1b2c3d").collect()
    assert {r.load_time for r in out} == {dt.datetime(2025, 6, 1, 0, 30, 5)}
    assert {r.file_name for r in out} == {"track_data_20250601_003005_0a1b2c3d"}
