"""Find tracks that are held under different spellings, and the main spelling of each.

Names are compared by their forms: without accents, case, punctuation and additions such as
"(feat. ...)". Title forms may also differ by one character. Such pairs are found through keys that
they share, one for each place where a character can differ, so no title is compared with all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions.letters import without_marks
from tunecast.operators.components import components
from tunecast.sources.tables import stored

TRACK = ["artist", "title"]
# Additions to titles: everything from here on is left out.
ADDITIONS = r"(?s)(\(feat\.| - remastered).*"
SHORTEST = 5  # characters of title forms that may differ


def form(name: Column, plain: Column) -> Column:
    """Letters and digits of a lower-cased name without marks; the unchanged name if there are none."""
    kept = F.regexp_replace(plain, r"[^\p{L}\p{Nd}]", "")
    return F.when(kept == "", name).otherwise(kept)


def with_forms(tracks: DataFrame) -> DataFrame:
    """Add artist_form and title_form."""
    plain = tracks.select("*", F.lower(without_marks(F.col("artist"))).alias("_artist"), F.lower(without_marks(F.col("title"))).alias("_title"))
    title = F.regexp_replace("_title", ADDITIONS, "")
    return plain.select(*tracks.columns, form(F.col("artist"), F.col("_artist")).alias("artist_form"), form(F.col("title"), title).alias("title_form"))


def _links(forms: DataFrame) -> DataFrame:
    """Links (a, b) between forms of one artist whose titles differ by one inserted, deleted or replaced character that is no digit.

    All titles that share what lies before and after one place differ there only, and all that become
    an existing title by losing a character are linked with it.
    """
    title, digits = F.col("title_form"), F.regexp_replace("title_form", r"[^\p{Nd}]", "")
    long = forms.where(F.length(title) >= SHORTEST).select("node", "artist_form", digits.alias("digits"), "title_form")
    places = F.sequence(F.lit(1), F.length(title))

    def without(i: Column, gap: str) -> Column:
        return F.md5(F.concat(F.substring(title, F.lit(1), i - 1), F.lit(gap), F.substring(title, i + 1, F.length(title))))

    replaced = long.select("node", "artist_form", "digits", F.explode(F.transform(places, lambda i: F.struct(i.alias("place"), without(i, "\0").alias("rest")))).alias("key"))
    alike = Window.partitionBy("artist_form", "digits", "key")
    same_place = replaced.select(F.col("node").alias("a"), F.min("node").over(alike).alias("b"))
    shorter = long.select("node", "artist_form", "digits", F.explode(F.array_distinct(F.transform(places, lambda i: without(i, "")))).alias("key"), F.lit(None).cast("string").alias("whole"))
    whole = long.select("node", "artist_form", "digits", F.md5(title).alias("key"), F.col("node").alias("whole"))
    one_less = shorter.unionByName(whole).select(F.col("node").alias("a"), F.max("whole").over(alike).alias("b"))
    return same_place.union(one_less).where("b is not null and a != b")


def track_spellings(tables: list[DataFrame]) -> DataFrame:
    """Every (artist, title) of some tables with the main spelling of its group and the group's number of spellings.

    Groups hold all tracks that match, directly or through others. The main spelling is the one with the
    most rows in all tables, of equally frequent ones the smallest artist and title.
    """
    rows = reduce(DataFrame.unionByName, [t.select(*TRACK) for t in tables]).dropna()
    counted = rows.groupBy(*TRACK).agg(F.count("*").alias("rows"))
    node = F.concat("artist_form", F.lit("\0"), "title_form")
    tracks = stored(with_forms(counted).withColumn("node", node), "track-forms")
    links = _links(tracks.select("node", "artist_form", "title_form").distinct())
    group = components(links)
    grouped = tracks.join(group, tracks.node == group.id, "left").withColumn("group", F.coalesce("component", "node"))
    # The greatest struct has most rows; text can't be negated, so the smallest name is found among those.
    most = grouped.groupBy("group").agg(F.max("rows").alias("most"), F.count("*").alias("spellings"))
    best = grouped.join(most, "group").where("rows = most").groupBy("group").agg(F.min(F.struct(*TRACK)).alias("main"))
    return grouped.select("group", *TRACK).join(most, "group").join(best, "group").select(
        *TRACK, F.col("main.artist").alias("main_artist"), F.col("main.title").alias("main_title"), "spellings")
