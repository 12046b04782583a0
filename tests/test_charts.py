"""Tag lists, links, display texts, paging and chart search on hand-made rows."""

from __future__ import annotations

import urllib.parse

from pyspark.sql import functions as F

from tunecast.functions.text import grouped_count_text, percent_encode, percent_text, slots_to_tags


def test_slots_to_tags_drops_null_and_blank_slots(spark):
    df = spark.createDataFrame([("pop", None, " ", " rock ", "pop"), (None, "", "\t", None, None)],
                               "tag1 string, tag2 string, tag3 string, tag4 string, tag5 string")
    got = [r.tags for r in df.select(slots_to_tags().alias("tags")).collect()]
    assert got == [["pop", " rock ", "pop"], []]


def test_percent_encoding_matches_path_quoting(spark):
    texts = ["AC/DC a~b*c+d", "비 Heartbeat", "x&y=z?%", "café é", "(feat. X)!'"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(percent_encode(F.col("t"))).collect()]
    assert got == [urllib.parse.quote(t, safe="/~") for t in texts]
    assert got[0] == "AC/DC%20a~b%2Ac%2Bd"


def test_count_and_percent_texts(spark):
    rows = [("1234.9", 0.87654321), ("N/A", None), (None, 0.0), (" 12 ", 1.0), ("-7.5", 0.000125),
            ("", 0.5), ("1e3", 0.123455)]
    df = spark.createDataFrame(rows, "c string, s double")
    got = [tuple(r) for r in df.select(grouped_count_text(F.col("c")), percent_text(F.col("s"))).collect()]
    assert got == [("1,234", "87.654%"), ("", None), (None, "0.000%"), ("12", "100.000%"),
                   ("-7", f"{0.000125 * 100:.3f}%"), ("", "50.000%"), ("1,000", f"{0.123455 * 100:.3f}%")]


def _chart(spark, n):
    rows = [(i, f"a{i}", f"t{i}", 100 - i, 1, ["x"], "", "", "") for i in range(1, n + 1)]
    return spark.createDataFrame(
        rows, "rank int, artist string, title string, play_cnt bigint, listener_cnt bigint, "
              "tags array<string>, image_url string, artist_url string, track_url string")


def test_global_positions_over_many_partitions(spark):
    from tunecast.operators.ranking import global_positions

    names = [f"n{i:03d}" for i in range(57)] + [None, "", "é", "Z"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    got = [(r.pos, r.name) for r in global_positions(df, [F.col("name").asc_nulls_last()], partitions=4)
           .orderBy("pos").collect()]
    expected = sorted((n for n in names if n is not None), key=lambda s: s.encode("utf-8")) + [None]
    assert got == list(enumerate(expected, start=1))
