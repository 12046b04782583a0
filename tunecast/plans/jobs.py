"""Table-level jobs: each reads the input tables under a root folder and runs one query.

Every function takes (spark, root), where `root` holds the tables as
`<name>.parquet`, and returns a lazy DataFrame. Jobs with side outputs
(catalog versions, quarantine, snapshots, CSV batches) write them under a
fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.operators import catalog as cat
from tunecast.operators import charts, complete_weather as completion, lookups, lyrics, reach, search, spellings, tag_lift, tags, weather
from tunecast.plans import ingest, pages, recommend
from tunecast.plans.recommend import DEFAULT_LEVEL1, DEFAULT_LEVEL2
from tunecast.sources import files, formats, payloads
from tunecast.sources.tables import new_work_dir, read_table, shared_dir, stored, table_path
from tunecast.streaming import ingest_streams, outages

# Defaults of the parameterised jobs. A fixed quarantine/stamp time keeps
# results repeatable; callers pass their own clock value in production.
DEFAULT_AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)
DEFAULT_UTC_INSTANT = dt.datetime(2025, 5, 31, 15, 0, 0)
DEFAULT_TAGS = ["jazz", "Rock"]
DEFAULT_SEARCH = "love"
DEFAULT_CHART_QUERY = "heart|dawn"
DEFAULT_SEED = "tunecast"
DEFAULT_QUERY_CONDITION = "Clear"
DEFAULT_QUERY_TAGS = ["dance"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _first_batch(spark: SparkSession, root: str) -> str:
    """The smallest staging batch name (one scalar)."""
    return _t(spark, root, "track_staging").agg(F.min("batch_name")).first()[0]


def _preferred(names, wanted):
    """The wanted name if it is in the column `name`, else the smallest one; None if there is none."""
    row = names.agg(F.max(F.col("name") == F.lit(wanted)).alias("has"), F.min("name").alias("least")).first()
    return wanted if row.has else row.least


def _shown_district(spark: SparkSession, root: str, level1: str | None, level2: str | None) -> tuple[str | None, str | None]:
    """The requested district; what is left open is taken from the district that the dashboard shows first."""
    if level1 is None:
        regions = _t(spark, root, "lyrics_scores").select(F.col("region").alias("name")).where("name != ''")
        level1 = _preferred(regions, DEFAULT_LEVEL1)
    if level2 is None:
        names = _t(spark, root, "weather_hourly").where(F.col("level1") == F.lit(level1)).select(F.col("level2").alias("name"))
        level2 = _preferred(names, DEFAULT_LEVEL2 if level1 == DEFAULT_LEVEL1 else None)
    return level1, level2


def _first_district(spark: SparkSession, root: str) -> tuple[str, str]:
    """The smallest named (level1, level2) of the weather history, used as the requested district."""
    row = _t(spark, root, "weather_hourly").filter(F.col("level2").isNotNull()).agg(
        F.min(F.struct("level1", "level2")).alias("d")
    ).first()
    return row.d.level1, row.d.level2


# ----------------------------------------------------------------------------- catalog

def valid_tracks(spark, root):
    """Staging rows that may enter the catalog."""
    return cat.valid_tracks(_t(spark, root, "track_staging"))


def quarantine_tracks(spark, root):
    """Invalid staging rows with their first failed rule, appended to a quarantine table."""
    bad = cat.quarantine_tracks(_t(spark, root, "track_staging"), DEFAULT_AS_OF)
    table = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    files.write_parquet(bad, table, mode="append")
    return spark.read.parquet(table)


def quarantine_summary(spark, root):
    """Rows per staging batch lost to each validation rule, kept, or in neither."""
    return cat.quarantine_summary(_t(spark, root, "track_staging"))


def update_changed(spark, root):
    """The catalog after the first staging batch overwrites rows whose counts changed."""
    name = _first_batch(spark, root)
    staging = cat.batch_rows(_t(spark, root, "track_staging"), name)
    return cat.update_changed(_t(spark, root, "track_catalog"), staging, ingest.name_time(name))


def insert_new(spark, root):
    """Valid rows of the first staging batch whose exact key is new to the catalog."""
    name = _first_batch(spark, root)
    staging = cat.batch_rows(_t(spark, root, "track_staging"), name)
    return cat.insert_new(_t(spark, root, "track_catalog"), staging, ingest.name_time(name))


def catalog_upsert(spark, root):
    """The next catalog after the first staging batch, written as a new version."""
    name = _first_batch(spark, root)
    return ingest.catalog_upsert(
        spark, _t(spark, root, "track_catalog"), _t(spark, root, "track_staging"), name,
        ingest.name_time(name), new_work_dir(spark, "catalog-upsert"),
    )


def catalog_replay(spark, root):
    """The catalog after every staging batch in batch-name order, one version per batch."""
    return ingest.catalog_replay(
        spark, _t(spark, root, "track_catalog"), _t(spark, root, "track_staging"),
        new_work_dir(spark, "catalog-replay"),
    )


def catalog_upsert_stream(spark, root):
    """The catalog kept upserted from staging batches read as a file stream."""
    work = new_work_dir(spark, "catalog-stream")
    return ingest_streams.stream_catalog_upserts(
        spark, root, _t(spark, root, "track_catalog"), work, f"{work}/_checkpoint",
        glob="track_staging.parquet",
    )


def repair_catalog(spark, root):
    """The catalog with tracks restored that failed lookups or bad updates spoiled."""
    return ingest.repair_catalog(
        spark, _t(spark, root, "track_catalog"), _t(spark, root, "track_staging"), new_work_dir(spark, "catalog-repair"))


def load_staging_batch(spark, root):
    """The staging table after replacing its contents with the first landed batch."""
    name = _first_batch(spark, root)
    work = new_work_dir(spark, "staging")
    landed = f"{work}/landed"
    files.write_parquet(cat.batch_rows(_t(spark, root, "track_staging"), name).drop("batch_name"),
                        landed)
    return files.load_staging(spark, landed, f"{work}/staging")


def stamp_load_time(spark, root):
    """Staging rows stamped with a Seoul load time and a timestamped batch file name."""
    return cat.stamp_load_time(_t(spark, root, "track_staging"), DEFAULT_UTC_INSTANT,
                               files.batch_suffix())


def table_counts(spark, root, tables=("weather_hourly", "track_catalog", "lyrics_scores")):
    """Row count of each named table; a missing table is reported, not fatal."""
    parts = []
    for name in tables:
        path = table_path(root, name)
        try:
            rows = spark.read.parquet(path)
        except (AnalysisException, Py4JJavaError):  # missing, or nothing that reads as a table
            parts.append(spark.createDataFrame([(name, False, None)],
                                               "table_name string, present boolean, row_count bigint"))
            continue
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def format_comparison(spark, root):
    """The catalog written as CSV and as Snappy Parquet, loaded back, one metrics row per format."""
    return formats.compare_formats(spark, _t(spark, root, "track_catalog"),
                                   new_work_dir(spark, "formats"))


# ----------------------------------------------------------------------------- catalog queries

def filter_by_tags(spark, root):
    """Catalog rows with 'jazz' or 'rock' inside some tag, ignoring case."""
    return search.filter_by_tags(_t(spark, root, "track_catalog"), DEFAULT_TAGS)


def filter_by_weather(spark, root):
    """Catalog rows per weather condition whose tags hold one of its core keywords."""
    return search.filter_by_weather(_t(spark, root, "track_catalog"), "core")


def filter_by_weather_extended(spark, root):
    """filter_by_weather with the extended keyword vocabulary."""
    return search.filter_by_weather(_t(spark, root, "track_catalog"), "extended")


def recent_tracks(spark, root):
    """The ten newest catalog rows."""
    return search.recent_tracks(_t(spark, root, "track_catalog"), 10)


def random_tracks(spark, root):
    """A seeded, repeatable sample of ten catalog rows."""
    return search.random_tracks(_t(spark, root, "track_catalog"), 10, DEFAULT_SEED)


def search_tracks(spark, root):
    """The twenty newest catalog rows matching 'love' in artist, title or a tag."""
    return search.search_tracks(_t(spark, root, "track_catalog"), DEFAULT_SEARCH, 20)


def query_tracks(spark, root):
    """The ten newest catalog rows suiting Clear weather and tagged 'dance'."""
    return search.query_tracks(_t(spark, root, "track_catalog"), DEFAULT_QUERY_CONDITION,
                               DEFAULT_QUERY_TAGS, None, 10)


def tag_vocabulary_coverage(spark, root):
    """Catalog rows reached by each core keyword and by each condition."""
    return search.tag_vocabulary_coverage(_t(spark, root, "track_catalog"))


def slots_to_tags(spark, root):
    """Each catalog row's non-blank tag slots as one ordered list."""
    from tunecast.functions.text import slots_to_tags as tags

    return _t(spark, root, "track_catalog").select("artist", "title", "load_time", tags().alias("tags"))


def tag_summary(spark, root):
    """First three tags and all tags of each catalog row as short texts."""
    return pages.tag_summary(_t(spark, root, "track_catalog"))


def tag_sets(spark, root, min_share=0.005):
    """Tags that occur together on tracks, with the conditions that keywords assign them and the tags that none reaches."""
    return tags.tag_sets(_t(spark, root, "track_catalog"), min_share)


def similar_tracks(spark, root, k=10):
    """The ten tracks most like each catalog track by their tags."""
    return tags.similar_tracks(_t(spark, root, "track_catalog"), k)


def track_spellings(spark, root):
    """Every track of the catalog, batches, lookups and lyrics with the main one of its spellings."""
    return spellings.track_spellings([_t(spark, root, name) for name in ("track_catalog", "track_staging", "info_payloads", "track_lyrics")])


# ----------------------------------------------------------------------------- charts

def chart_rank(spark, root):
    """The top hundred catalog rows by plays then listeners, with tags and links."""
    return charts.chart_rank(_t(spark, root, "track_catalog"), _t(spark, root, "info_payloads"), 100)


def dedupe_chart(spark, root):
    """The top-hundred chart with repeated tracks removed, renumbered, with top tags."""
    return charts.dedupe_chart(charts.top_tracks(_t(spark, root, "track_catalog")))


def filter_chart(spark, root):
    """Chart rows whose title or artist match 'heart|dawn', or whose tags contain it."""
    return charts.filter_chart(chart_rank(spark, root), DEFAULT_CHART_QUERY)


def paginate_chart(spark, root):
    """The first page of twenty chart rows with the page count."""
    return charts.paginate(charts.filter_chart(chart_rank(spark, root), ""), 1, 20)


def _snapshot_path(spark, root):
    """Where the chart of a tables folder is saved: the same place on every call."""
    return f"{shared_dir(spark).rstrip('/')}/tunecast/chart-snapshot/{hashlib.md5(root.encode()).hexdigest()}/chart.json"


def chart_snapshot(spark, root):
    """The top-hundred chart served from a JSON snapshot made on first use."""
    path = _snapshot_path(spark, root)
    return pages.chart_snapshot(spark, _t(spark, root, "track_catalog"),
                                _t(spark, root, "info_payloads"), path)


def chart_page(spark, root):
    """The first chart page from the snapshot with raw listening-search links."""
    path = _snapshot_path(spark, root)
    return pages.chart_page(spark, _t(spark, root, "track_catalog"),
                            _t(spark, root, "info_payloads"), path, "", 1)


def lyrics_chart(spark, root):
    """Per region, the hundred lyrics rows most similar to the region's headline."""
    return charts.lyrics_chart(_t(spark, root, "lyrics_scores"), None, 100)


def dedupe_lyrics_chart(spark, root):
    """Each region's lyrics chart with each track kept once and renumbered."""
    return charts.dedupe_lyrics_chart(lyrics_chart(spark, root))


def region_headline(spark, root):
    """Each region's headline and weather from its most similar lyrics row."""
    return charts.region_headline(_t(spark, root, "lyrics_scores"))


def list_regions(spark, root):
    """Sorted regions that have lyrics scores."""
    names = _t(spark, root, "lyrics_scores").select("region").distinct()
    return weather.positions(names, "region")


def search_links(spark, root):
    """Percent-encoded listening-search links for every lyrics row."""
    rows = _t(spark, root, "lyrics_scores").select("region", "track_name", "artist_name", "run_time")
    return charts.search_links(rows, encode=True)


def format_chart_metrics(spark, root):
    """Grouped count texts and similarity percentages for every lyrics row."""
    rows = charts.chart_metrics(_t(spark, root, "lyrics_scores"))
    return rows.select("region", "track_name", "artist_name", "run_time", "listeners_text",
                       "playcount_text", "similarity_text")


def lyrics_page(spark, root):
    """Every region's lyrics page rows: deduplicated chart, headline, links, count texts."""
    return pages.lyrics_page(_t(spark, root, "lyrics_scores"))


def lyrics_headline_scoring(spark, root):
    """Every region's headlines scored against the lyrics that the same scoring run collected."""
    return lyrics.score_headlines(_t(spark, root, "headlines"), _t(spark, root, "track_lyrics"))


def recommend_by_lyrics(spark, root, query="Summer night", limit=20):
    """The tracks whose lyrics are closest to a search text, with links, from a stored index of words."""
    texts = _t(spark, root, "track_lyrics")
    index = stored(lyrics.lyrics_index(texts), "lyrics-index")
    return lyrics.recommend_by_lyrics(index, texts.count(), _t(spark, root, "info_payloads"), query, limit)


def artist_reach(spark, root, first_day=None, last_day=None):
    """Different artists scored in each weather over a period, from stored daily summaries."""
    summaries = stored(reach.daily_artists(_t(spark, root, "lyrics_scores")), "artist-summaries")
    return reach.artist_reach(summaries, first_day, last_day)


# ----------------------------------------------------------------------------- weather

def classify_weather(spark, root):
    """Every weather row with its condition."""
    return weather.classify_weather(_t(spark, root, "weather_hourly"))


def current_weather(spark, root):
    """The latest weather and condition of every district."""
    return weather.current_weather(_t(spark, root, "weather_hourly"))


def district_weather(spark, root, level1=None, level2=None):
    """Current weather of one requested district, by default the one that the dashboard shows first."""
    return weather.district_weather(_t(spark, root, "weather_hourly"), *_shown_district(spark, root, level1, level2))


def list_districts(spark, root):
    """Sorted districts of one province (the first one here)."""
    level1, _ = _first_district(spark, root)
    return weather.list_districts(_t(spark, root, "weather_hourly"), level1)


def condition_hours(spark, root):
    """Distinct district slots and districts per province, day and condition."""
    return weather.condition_hours(_t(spark, root, "weather_hourly"))


def weather_report(spark, root):
    """Display texts of every district's current weather."""
    return pages.weather_report(weather.current_weather(_t(spark, root, "weather_hourly")))


def forecast_slot(spark, root):
    """The forecast slot each fetch requests, and whether it is the slot it got."""
    p = _t(spark, root, "forecast_payloads").select("nx", "ny", "base_date", "base_time", "fetched_at")
    out = weather.forecast_slot(p, "fetched_at")
    return out.withColumn(
        "matches_base",
        F.coalesce((F.col("slot_date") == F.col("base_date")) & (F.col("slot_time") == F.col("base_time")),
                   F.lit(False)),
    )


def ingest_forecast_items(spark, root):
    """Each grid district with the items of its cell's usable forecast responses."""
    return weather.forecast_items(_t(spark, root, "grid"), _t(spark, root, "forecast_payloads"))


def clean_precipitation(spark, root):
    """Every RN1 forecast item with its cleaned text and number."""
    return weather.rn1_items(_t(spark, root, "forecast_payloads"))


def pivot_forecast(spark, root):
    """Six measure texts per usable forecast response."""
    return weather.pivot_forecast(_t(spark, root, "forecast_payloads"))


def type_forecast(spark, root):
    """Typed measures per usable forecast response; unparsable values drop it."""
    return weather.type_forecast(_t(spark, root, "forecast_payloads"))


def weather_tag_lift(spark, root):
    """Which tags gain plays in which weather, from the staged play counts."""
    return tag_lift.weather_tag_lift(_t(spark, root, "track_staging"), _t(spark, root, "weather_hourly"))


def complete_weather(spark, root):
    """Every grid district and hour of the history, gaps filled from the nearest district that has the hour."""
    return completion.complete_weather(_t(spark, root, "grid"), _t(spark, root, "weather_hourly"))


def forecast_hours(spark, root):
    """The forecast of every district for every hour, from the newest response that covers it."""
    return weather.forecast_hours(_t(spark, root, "grid"), _t(spark, root, "forecast_payloads"))


def feed_outages(spark, root):
    """When each forecast cell's feed was down, from the landed responses read as a stream."""
    work = new_work_dir(spark, "feed-outages")
    return outages.stream_outages(spark, root, work, f"{work}/_checkpoint", glob="forecast_payloads.parquet")


def weather_batch_files(spark, root):
    """Classified weather written as one CSV batch per slot and loaded back by appending."""
    rows = weather.classify_weather(_t(spark, root, "weather_hourly"))
    work = new_work_dir(spark, "weather-batches")
    ingest.write_slot_batches(rows, f"{work}/batches")
    return ingest.load_slot_batches(spark, f"{work}/batches", f"{work}/weather")


# ----------------------------------------------------------------------------- recommendations

def recommend_by_weather(spark, root):
    """The ten newest suitable tracks for every district's current weather."""
    return recommend.recommend_by_weather(_t(spark, root, "weather_hourly"),
                                          _t(spark, root, "track_catalog"), 10)


def recommend_with_fallback(spark, root):
    """recommend_by_weather, with a message and the five newest tracks when nothing suits."""
    return recommend.recommend_with_fallback(_t(spark, root, "weather_hourly"),
                                             _t(spark, root, "track_catalog"), 10)


def recommendation_service(spark, root):
    """Fallback recommendations for every district with tag lists and links."""
    return recommend.recommendation_service(_t(spark, root, "weather_hourly"),
                                            _t(spark, root, "track_catalog"),
                                            _t(spark, root, "info_payloads"), 10)


def recommend_for_first_district(spark, root):
    """The recommendation request of the first named district of the weather history."""
    return recommend_for_district(spark, root, *_first_district(spark, root))


def recommend_for_district(spark, root, level1=None, level2=None, seed=None):
    """The recommendation request of one district, by default the one shown first; without weather it gives no rows."""
    level1, level2 = _shown_district(spark, root, level1, level2)
    return recommend.recommend_for_district(_t(spark, root, "weather_hourly"), _t(spark, root, "track_catalog"), level1, level2, seed)


def refresh_recommendations(spark, root):
    """Load every landed forecast and chart run, then answer the recommendation request for every district."""
    work = new_work_dir(spark, "refresh")
    return ingest_streams.refresh_recommendations(
        spark, root, _t(spark, root, "grid"), _t(spark, root, "weather_hourly"), _t(spark, root, "info_payloads"), _t(spark, root, "track_catalog"),
        work, forecast_glob="forecast_payloads.parquet", chart_glob="chart_payloads.parquet")


def search_service(spark, root):
    """Search results for 'love' with tag lists and links."""
    return pages.search_service(_t(spark, root, "track_catalog"), _t(spark, root, "info_payloads"),
                                DEFAULT_SEARCH, 20)


def main_page(spark, root):
    """The dashboard cards of one district: weather texts, recommendations, deduplicated chart."""
    level1, level2 = _first_district(spark, root)
    return pages.main_page(_t(spark, root, "weather_hourly"), _t(spark, root, "track_catalog"), level1, level2)


# ----------------------------------------------------------------------------- payloads and tracks

def ingest_chart_pages(spark, root):
    """One row per chart entry of every landed chart page."""
    return payloads.chart_entries(_t(spark, root, "chart_payloads"), None)


def stage_tracks(spark, root):
    """Chart entries enriched with counts and tags from their latest lookups, landed as one batch per chart run."""
    pages_read, work = _t(spark, root, "chart_payloads"), new_work_dir(spark, "stage-tracks")
    entries = ingest.run_entries(pages_read)
    landed = ingest.land_runs(spark, entries, _t(spark, root, "info_payloads"), f"{work}/landed", f"{work}/dead_letter")
    return landed.drop("batch_name", "run_start", "window")


def dead_letter_tracks(spark, root):
    """Dead letters of chart entries whose lookup failed, appended to a table."""
    staged = lookups.stage_tracks(payloads.chart_entries(_t(spark, root, "chart_payloads")), _t(spark, root, "info_payloads"))
    table = f"{new_work_dir(spark, 'dead-letter')}/dead_letter"
    files.write_parquet(lookups.dead_letters(staged), table, mode="append")
    return spark.read.parquet(table)


def ingest_tag_pages(spark, root):
    """Each tag's top-track entries on pages 1-2, stopping at its first empty page."""
    return payloads.tag_entries(_t(spark, root, "tag_payloads"), 1, 2)


def tags_to_slots(spark, root):
    """Five tag slots from each lookup's tag list."""
    return lookups.tags_to_slots(_t(spark, root, "info_payloads"))


def pick_album_image(spark, root):
    """One album image URL per lookup row."""
    return lookups.pick_album_image(_t(spark, root, "info_payloads"))


def enrich_links(spark, root):
    """Every catalog row with album art, artist and track links from its latest lookup."""
    return pages.enrich_links(_t(spark, root, "track_catalog"), _t(spark, root, "info_payloads"))


def track_details(spark, root):
    """One detail record per looked-up track from its latest lookup."""
    return lookups.track_details(_t(spark, root, "info_payloads"))


def tag_track_details(spark, root):
    """Each tag's listed tracks with details from their latest lookups."""
    return lookups.tag_track_details(_t(spark, root, "tag_payloads"), _t(spark, root, "info_payloads"))


def track_ingest(spark, root):
    """The catalog after the first chart run: staged, upserted, quarantined, dead-lettered."""
    return ingest.track_ingest(spark, _t(spark, root, "chart_payloads"),
                               _t(spark, root, "info_payloads"), _t(spark, root, "track_catalog"),
                               new_work_dir(spark, "track-ingest"), 0)


def track_ingest_stream(spark, root):
    """The catalog after every landed chart run, applied in fetch order as a stream."""
    work = new_work_dir(spark, "track-stream")
    return ingest_streams.stream_chart_runs(
        spark, root, _t(spark, root, "info_payloads"), _t(spark, root, "track_catalog"), work,
        f"{work}/_checkpoint", glob="chart_payloads.parquet",
    )


def weather_gaps(spark, root):
    """Stretches of hours that each district's weather history lacks, and how much landed forecasts can fill."""
    grid = _t(spark, root, "grid")
    return weather.weather_gaps(grid, _t(spark, root, "weather_hourly"), weather.forecast_weather(grid, _t(spark, root, "forecast_payloads")))
