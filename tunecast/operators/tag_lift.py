"""Which tags gain plays in which weather, from play counts staged batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions import weather as wx
from tunecast.functions.vocabulary import CONDITIONS, TAG_SLOTS
from tunecast.operators.catalog import valid_tracks
from tunecast.operators.lookups import strip_space
from tunecast.sources.tables import stored

TRACK = ["artist", "title"]


def clean_tags(slots: tuple[str, ...] = TAG_SLOTS) -> Column:
    """A row's tags without surrounding white space, lower-cased, without empty ones and repeats."""
    tags = F.transform(F.array(*slots), lambda t: F.lower(strip_space(t)))
    return F.array_distinct(F.filter(tags, lambda t: t != ""))


def condition_totals(weather: DataFrame, moments: DataFrame) -> DataFrame:
    """(moment, slots): for each given moment, how many district slots each condition has had until then, that moment included.

    Slots are counted as in condition_hours. Totals run within days, and days get what came before them,
    so no task sees more than a day of moments. Both come from the counts of each slot's moment, which are
    stored: the history is read and shuffled once, and what is kept has a row per moment, not per district.
    """
    key = F.struct(*[F.col(m) for m in wx.MEASURES])
    slots = weather.groupBy("level1", "level2", "date", "time").agg(F.min(key).alias("k"))
    at = F.concat_ws(" ", F.col("date").cast("string"), "time")
    condition = wx.condition(F.col("k.pty"), F.col("k.t1h"), F.col("k.wsd"), F.col("k.sky"))
    counts = [F.count_if(condition == c).alias(c) for c in CONDITIONS]
    hours = slots.groupBy(F.try_to_timestamp(at, F.lit("yyyy-MM-dd HHmm")).cast("timestamp_ntz").alias("moment")).agg(*counts).where("moment is not null")
    hours = stored(hours, "condition-slots")
    asked = moments.select("moment").distinct().select("moment", F.lit(True).alias("asked"), *[F.lit(0).cast("long").alias(c) for c in CONDITIONS])
    events = hours.select("moment", F.lit(False).alias("asked"), *CONDITIONS).unionByName(asked).withColumn("day", F.to_date("moment"))
    days = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in CONDITIONS])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in CONDITIONS])
    so_far = Window.partitionBy("day").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.select("day", "moment", "asked", *[F.sum(c).over(so_far).alias(c) for c in CONDITIONS]).where("asked")
    return within.join(before, "day").select("moment", F.array(*[F.col(c) + F.col(f"before_{c}") for c in CONDITIONS]).alias("slots"))


def play_gains(staging: DataFrame) -> DataFrame:
    """Rises in a track's play count from one batch to its next: artist, title, gain, the tags of the later batch, both times.

    A track's count in a batch is the greatest of its valid rows there; batches follow each other by name.
    """
    rows = valid_tracks(staging).select("batch_name", *TRACK, "play_cnt", clean_tags().alias("tags"))
    batches = rows.groupBy("batch_name", *TRACK).agg(F.max("play_cnt").alias("plays"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    in_order = Window.partitionBy(*TRACK).orderBy("batch_name")
    steps = batches.select("*", F.lag("plays").over(in_order).alias("earlier_plays"), F.lag("batch_name").over(in_order).alias("earlier"))

    def moment(name: str) -> Column:
        return F.try_to_timestamp(F.regexp_extract(name, r"(\d{8}_\d{6})", 1), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")

    gain = F.col("plays") - F.col("earlier_plays")
    return steps.where(gain > 0).select(*TRACK, gain.alias("gain"), "tags", moment("earlier").alias("since"), moment("batch_name").alias("until"))


def weather_tag_lift(staging: DataFrame, weather: DataFrame) -> DataFrame:
    """Per condition and tag: plays gained in that weather, tracks behind them, and how far that exceeds the tag's usual share.

    A gain is split over the conditions in proportion to their district slots between the two batches
    (after the earlier one, up to the later one), found from running totals at both ends; a gain
    without any slots is dropped. Every tag of the track gets each part in full.
    """
    gains = play_gains(staging)
    totals = condition_totals(weather, gains.select(F.col("since").alias("moment")).union(gains.select("until")).dropna())
    spans = gains.join(totals.select(F.col("moment").alias("since"), F.col("slots").alias("first")), "since").join(
        totals.select(F.col("moment").alias("until"), F.col("slots").alias("last")), "until")
    spans = spans.withColumn("slots", F.zip_with("last", "first", lambda b, a: b - a))
    spans = spans.withColumn("all_slots", F.aggregate("slots", F.lit(0).cast("long"), lambda total, n: total + n)).where("all_slots > 0")
    parts = spans.select(*TRACK, "gain", "tags", "all_slots", F.posexplode("slots").alias("at", "n")).where("n > 0")
    condition = F.element_at(F.array(*[F.lit(c) for c in CONDITIONS]), F.col("at") + 1)
    parts = parts.select(*TRACK, condition.alias("condition"), F.explode("tags").alias("tag"), (F.col("gain") * F.col("n") / F.col("all_slots")).alias("plays"))
    per_track = parts.groupBy("condition", "tag", *TRACK).agg(F.sum("plays").alias("plays"))
    table = per_track.groupBy("condition", "tag").agg(F.count("*").alias("tracks"), F.sum("plays").alias("plays"))
    # The table has a row per condition and tag: small enough for windows over whole columns of it.
    in_condition, of_tag = Window.partitionBy("condition"), Window.partitionBy("tag")
    table = table.select("*", F.sum("plays").over(in_condition).alias("in_condition"), F.sum("plays").over(of_tag).alias("of_tag"))
    everything = table.groupBy("condition").agg(F.first("in_condition").alias("part")).agg(F.sum("part").alias("everything"))
    lift = (F.col("plays") / F.col("in_condition")) / (F.col("of_tag") / F.col("everything"))
    return table.join(F.broadcast(everything)).select("condition", "tag", "tracks", "plays", lift.alias("lift"))
