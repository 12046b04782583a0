"""How many different artists were scored in each weather, from daily summaries that can be merged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 counters: a standard error of 0.8 %, in at most 16 KB per day and weather.
PRECISION = 14


def daily_artists(lyrics_scores: DataFrame) -> DataFrame:
    """(day, weather, artists): one mergeable summary (HyperLogLog sketch) of the artists per day and weather; rows with a NULL are left out."""
    rows = lyrics_scores.select(F.to_date("run_time").alias("day"), "weather", "artist_name").dropna()
    return rows.groupBy("day", "weather").agg(F.hll_sketch_agg("artist_name", PRECISION).alias("artists"))


def artist_reach(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Different artists per weather from first_day to last_day, both included (None: no bound), from the summaries alone."""
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    return summaries.groupBy("weather").agg(F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("artists"))
