"""Tags across the catalog: sets that occur together, and tracks with similar tags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions import vocabulary as voc
from tunecast.operators.tag_lift import clean_tags
from tunecast.sources.tables import stored

TRACK = ["artist", "title"]


def track_tags(catalog: DataFrame) -> DataFrame:
    """(artist, title, tags): the different tags of all rows of each track in order; tracks without tags are left out."""
    rows = catalog.select(*TRACK, F.explode(clean_tags()).alias("tag"))
    return rows.groupBy(*TRACK).agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def tag_sets(catalog: DataFrame, min_share: float) -> DataFrame:
    """Sets of two or more tags that at least 2 tracks, and `min_share` of all tracks with tags, have in full.

    conditions lists the weather conditions whose core keywords reach the set; unlisted are the tags that no
    keyword reaches. Sets grow from frequent tags only, so rare combinations are never built.
    """
    tracks = stored(track_tags(catalog), "track-tags")
    total = tracks.count()
    if total < 2:
        return tracks.limit(0).select("tags", F.lit(0).cast("long").alias("tracks"), F.col("tags").alias("conditions"), F.col("tags").alias("unlisted"))
    # Half a track less, so that rounding of the share can't lose a set; the exact bound follows.
    least = max((max(2.0, min_share * total) - 0.5) / total, 0.0)
    found = FPGrowth(itemsCol="tags", minSupport=least).fit(tracks).freqItemsets
    found = found.where((F.size("items") > 1) & (F.col("freq") >= 2) & (F.col("freq") / total >= min_share))
    sets = found.select(F.array_sort("items").alias("tags"), F.col("freq").cast("long").alias("tracks"))
    keywords = sorted({k for words in voc.vocabulary("core").values() for k in words})
    text = F.concat_ws("\u0001", "tags")
    return sets.select("tags", "tracks", F.array_sort(voc.matching_conditions("core", text)).alias("conditions"),
                       F.filter("tags", lambda t: ~voc.contains_any(t, keywords)).alias("unlisted"))


def _total(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, w: total + w)


# Sets of more tags than this have too many parts to list; they are compared through each of their tags.
MAX_LISTED = 8


def _parts(sets: DataFrame) -> DataFrame:
    """(part, weight, id, total): every part of each set's tags, as bits of a number pick them, with the part's weight."""
    picked = F.filter("weights", lambda w, i: F.getbit("bits", i) == 1)
    rows = sets.select("id", "total", "weights", F.explode(F.expr("sequence(1, shiftleft(1, size(weights)) - 1)")).alias("bits"))
    return rows.withColumn("picked", picked).select(F.col("picked.tag").alias("part"), _total(F.col("picked.weight")).alias("weight"), "id", "total")


def _likeness(shared: Column, total: Column, other_total: Column) -> Column:
    return F.round(shared / (total + other_total - shared), 6).alias("similarity")


def _nearest_by_parts(sets: DataFrame, k: int) -> DataFrame:
    """(id, other, similarity) with the k + 1 best of each set, the set itself included.

    Of the sets that have the same part in common with a set, those of the least total weight are most like it. So each
    part lists its k + 1 lightest sets, and those so close behind that rounding may make them equal. A pair is also found
    through smaller parts, with too low a similarity; the greatest one counts.
    """
    parts = _parts(sets)
    heaviest = sets.agg(F.max("total")).first()[0] or 0.0
    equal = parts.withColumn("place", F.row_number().over(Window.partitionBy("part", "total").orderBy("id"))).where(F.col("place") <= k + 1)
    ranked = equal.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("total", "id")))
    ranked = ranked.withColumn("bound", F.max(F.when(F.col("place") == k + 1, F.col("total"))).over(Window.partitionBy("part")))
    # Beyond this margin the similarity to any set is lower by more than one unit of the sixth decimal.
    margin = 1.1e-6 * F.pow(F.col("bound") + heaviest, 2) / F.col("weight")
    lists = ranked.where(F.col("bound").isNull() | (F.col("total") <= F.col("bound") + margin))
    lists = lists.select("part", F.col("id").alias("other"), F.col("total").alias("other_total"))
    pairs = parts.join(lists, "part").select("id", "other", _likeness(F.col("weight"), F.col("total"), F.col("other_total")))
    return pairs.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))


def _pairs_of_large(large: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, other, similarity) of all pairs of a large set and any set that share a tag, in both directions."""
    asks = large.select("id", "total", "weights", F.explode("tags").alias("tag"))
    others = sets.select(F.col("id").alias("other"), F.col("total").alias("other_total"), "tags", F.explode("tags").alias("tag"))
    both = F.filter("weights", lambda w: F.array_contains("tags", w.tag))
    pairs = asks.join(others, "tag").withColumn("both", both).where(F.get("both.tag", F.lit(0)) == F.col("tag"))
    found = pairs.select("id", "other", _likeness(_total(F.col("both.weight")), F.col("total"), F.col("other_total")))
    return found.unionByName(found.select(F.col("other").alias("id"), F.col("id").alias("other"), "similarity")).distinct()


def similar_tracks(catalog: DataFrame, k: int) -> DataFrame:
    """The `k` tracks most like each track: the weight of the tags that both have by that of the tags that either has.

    A tag that n of N tracks have weighs ln(1 + N / n). Tracks with equal tags are compared once, as a set,
    and a set needs no more than its first k + 1 tracks. Sets are numbered in the order of their first tracks,
    which decides between sets of equal similarity, and find each other through the tags that they share.
    """
    tracks = stored(track_tags(catalog), "track-tags")
    first = F.row_number().over(Window.partitionBy("tags").orderBy(*TRACK))
    shown = tracks.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("tags").agg(F.array_sort(F.collect_list(F.struct(*TRACK))).alias("tracks"))
    used = tracks.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    used = used.select("tag", F.log(1 + F.lit(tracks.count()) / F.col("n")).alias("weight"))
    # Weights are added up in the order of the tags, so that both directions give the same number.
    weighted = shown.select("tags", F.explode("tags").alias("tag")).join(used, "tag").groupBy("tags").agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("weights"))
    sets = stored(weighted.join(shown, "tags").select("tags", "weights", "tracks", _total(F.col("weights.weight")).alias("total")), "tag-sets")
    sets = stored(sets.orderBy(F.get("tracks", F.lit(0))).withColumn("id", F.monotonically_increasing_id()), "numbered-tag-sets")
    pairs = _nearest_by_parts(sets.where(F.size("tags") <= MAX_LISTED), k)
    large = sets.where(F.size("tags") > MAX_LISTED)
    if not large.isEmpty():
        pairs = pairs.unionByName(_pairs_of_large(large, sets))
    near = pairs.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other"))).where(F.col("place") <= k + 1)
    shown = near.join(sets.select(F.col("id").alias("other"), "tracks"), "other").select("id", "similarity", F.inline("tracks"))
    listed = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("order"), *TRACK)))
    best = shown.groupBy("id").agg(F.slice(listed, 1, k + 1).alias("best")).join(sets.select("id", "tags"), "id")
    others = F.filter("best", lambda t: (t.artist != F.col("artist")) | (t.title != F.col("title")))
    ranked = tracks.join(best, "tags").select(*TRACK, F.posexplode(F.slice(others, 1, k)).alias("place", "t"))
    return ranked.select(*TRACK, (F.col("place") + 1).alias("rank"), F.col("t.artist").alias("similar_artist"), F.col("t.title").alias("similar_title"), (-F.col("t.order")).alias("similarity"))
