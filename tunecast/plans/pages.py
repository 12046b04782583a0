"""Endpoint and page jobs: search, charts, the lyrics page, the main dashboard, weather texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.functions.text import (
    CATALOG_COLUMNS, decimal_text, format_pattern, join_tags, slots_to_tags,
)
from tunecast.functions.vocabulary import CONDITIONS
from tunecast.operators import charts, search
from tunecast.operators.lookups import attach_links
from tunecast.operators.weather import district_weather, rows_of_district
from tunecast.plans import recommend
from tunecast.sources import files

CHART_SCHEMA = (
    "rank int, artist string, title string, play_cnt bigint, listener_cnt bigint, "
    "tags array<string>, image_url string, artist_url string, track_url string"
)


def search_service(catalog: DataFrame, info_payloads: DataFrame, query: str,
                   limit: int = 20, seed: str | None = None) -> DataFrame:
    """Search results, newest first or in a seed's random order, with tag lists and links (looked up for the hits only)."""
    hits = search.search_tracks(catalog, query, limit, seed)
    with_tags = hits.select("rank", "artist", "title", "play_cnt", "listener_cnt",
                            slots_to_tags().alias("tags"))
    return attach_links(with_tags, info_payloads, bound_rows=limit).select(*charts.CHART_COLUMNS)


def chart_snapshot(spark: SparkSession, catalog: DataFrame, info_payloads: DataFrame,
                   path: str) -> DataFrame:
    """The top-100 chart served from a JSON snapshot, computed and saved only when absent."""
    return files.snapshot_json(
        spark, lambda: charts.chart_rank(catalog, info_payloads, 100), path, CHART_SCHEMA
    ).select(*charts.CHART_COLUMNS)


def chart_page(spark: SparkSession, catalog: DataFrame, info_payloads: DataFrame, path: str,
               query: str = "", page: int = 1) -> DataFrame:
    """Snapshot chart, searched, one page of twenty, with raw listening-search links."""
    chart = charts.filter_chart(chart_snapshot(spark, catalog, info_payloads, path), query)
    paged = charts.paginate(chart, page, 20)
    linked = charts.search_links(paged, artist="artist", title="title", encode=False)
    return linked.select(
        "page", "total_pages", "rank", "artist", "title", "play_cnt", "listener_cnt", "tags",
        "image_url", "artist_url", "track_url", "youtube_url", "spotify_url",
    )


def lyrics_page(lyrics_scores: DataFrame, limit: int = 100) -> DataFrame:
    """Every region's deduplicated lyrics chart with headline, weather, links and count texts."""
    deduped = charts.dedupe_lyrics_chart(charts.lyrics_chart(lyrics_scores, None, limit))
    heads = charts.region_headline(lyrics_scores).select(
        "region", F.col("headline").alias("page_headline"), F.col("weather").alias("page_weather")
    )
    rows = deduped.join(heads, deduped["region"].eqNullSafe(heads["region"]), "left").drop(heads["region"])
    rows = charts.chart_metrics(charts.search_links(rows, encode=True))
    return rows.select(
        "region", "pos", "track_name", "artist_name", "album_image_url", "page_headline",
        "page_weather", "youtube_url", "spotify_url", "listeners_text", "playcount_text",
        "similarity_text",
    )


def weather_report(current: DataFrame) -> DataFrame:
    """Display texts of current weather rows: label, temperature, humidity, rain, wind."""
    d = F.col("description")
    cap = F.concat(F.upper(F.substring(d, 1, 1)), F.lower(F.substring(d, 2, 1 << 30)))
    label = F.when(cap.isin(*CONDITIONS), cap).otherwise(F.lit("Clear"))
    return current.select(
        "level1", "level2", label.alias("label"),
        F.concat(format_pattern(F.col("temperature"), "0.0"), F.lit("°C")).alias("temperature_text"),
        F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("humidity_text"),
        F.concat(decimal_text(F.col("precipitation")), F.lit(" mm")).alias("precipitation_text"),
        F.concat(decimal_text(F.col("wsd")), F.lit(" m/s")).alias("wind_text"),
    )


def main_page(weather: DataFrame, catalog: DataFrame,
              level1: str | None, level2: str | None) -> DataFrame:
    """The dashboard of one district as one table of cards.

    section 'weather': one row of weather texts; 'recommendation': the district's
    recommendation cards (with fallback) and all their tags; 'chart': the
    deduplicated top-100 chart with its first three tags.
    """
    here = district_weather(weather, level1, level2)
    card = weather_report(here).select(
        F.lit("weather").alias("section"), F.lit(0).alias("pos"),
        F.col("label").alias("headline"),
        F.concat_ws(" | ", "temperature_text", "humidity_text", "precipitation_text", "wind_text")
        .alias("detail"),
        F.lit(None).cast("string").alias("artist"), F.lit(None).cast("string").alias("title"),
    )
    one = rows_of_district(weather, level1, level2)
    recs = recommend.recommend_with_fallback(one, catalog, 10)
    rec_cards = recs.select(
        F.lit("recommendation").alias("section"), F.col("rank").alias("pos"),
        F.coalesce(F.col("message"), F.col("condition")).alias("headline"),
        join_tags(slots_to_tags(), None, "No Tags").alias("detail"), "artist", "title",
    )
    chart = charts.dedupe_chart(charts.top_tracks(catalog, 100))
    chart_cards = chart.select(
        F.lit("chart").alias("section"), "pos",
        F.concat(F.lit("#"), F.col("old_rank").cast("string")).alias("headline"),
        F.col("top_tags").alias("detail"), "artist", "title",
    )
    return card.unionByName(rec_cards).unionByName(chart_cards)


def tag_summary(catalog: DataFrame) -> DataFrame:
    """Short tag texts per catalog row: first three tags and all tags."""
    tags = slots_to_tags()
    return catalog.select(
        "artist", "title", "load_time",
        join_tags(tags, 3, "N/A").alias("top_tags"),
        join_tags(tags, None, "No Tags").alias("card_tags"),
    )


def enrich_links(catalog: DataFrame, info_payloads: DataFrame) -> DataFrame:
    """Every catalog row with links from its latest lookup (a shuffle join on the key)."""
    return attach_links(catalog.select(*CATALOG_COLUMNS), info_payloads, key_filter=False)
