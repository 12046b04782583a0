"""Weather-based recommendations for every district at once.

Plan: the catalog is scanned once; every row explodes into the conditions
its tags suit (literal keyword expressions, no join), and the newest
`limit` rows are kept per condition with a per-group limit applied before
the shuffle. That leaves at most conditions x limit rows, a bound fixed
by the parameters, which are enriched (tags, links) and broadcast to
the districts' current conditions in one equi-join. Ranking happens before
districts are joined, so the plan never builds districts x catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.functions import vocabulary as voc
from tunecast.functions.text import CATALOG_COLUMNS, STAGING_COLUMNS, newest_first, slots_to_tags
from tunecast.functions.vocabulary import CONDITIONS
from tunecast.operators import search
from tunecast.operators.lookups import attach_links
from tunecast.operators.ranking import top_k, top_per_group
from tunecast.operators.weather import current_weather, rows_of_district
from tunecast.plans.joins import by_size_bound, materialize_bounded

FALLBACK_SIZE = 5
# The district that the dashboard shows first.
DEFAULT_LEVEL1, DEFAULT_LEVEL2 = "서울특별시", "강남구"
TRACK_COLUMNS = STAGING_COLUMNS
RECOMMENDATION_COLUMNS = ("level1", "level2", "condition", "rank", *TRACK_COLUMNS)
FALLBACK_COLUMNS = ("level1", "level2", "condition", "rank", "message", *TRACK_COLUMNS)


def matches_per_condition(catalog: DataFrame, limit: int = 10, seed: str | None = None) -> DataFrame:
    """Top `limit` matching catalog rows per condition, newest first or in seeded order."""
    exploded = voc.with_tag_text(catalog).select(
        F.explode(voc.matching_conditions("core")).alias("key"), *CATALOG_COLUMNS
    )
    order = newest_first() if seed is None else search.seeded_order(seed)
    return top_per_group(exploded, ["key"], order, limit)


def recommendation_lists(catalog: DataFrame, limit: int = 10, seed: str | None = None,
                         fallback: bool = False) -> DataFrame:
    """Per condition key: its ranked tracks, or with `fallback` a message row and the newest five.

    At most len(CONDITIONS) x max(limit, FALLBACK_SIZE + 1) rows.
    """
    matched = matches_per_condition(catalog, limit, seed).withColumn(
        "message", F.lit(None).cast("string")
    )
    if not fallback:
        return matched
    # Both tops are used several times below; each is computed once.
    matched = materialize_bounded(matched)
    keys = catalog.sparkSession.createDataFrame(
        [(k,) for k in CONDITIONS], "key string"
    )
    # Every table below has at most one row per condition (or FALLBACK_SIZE per
    # condition), so the joins broadcast by construction.
    unmatched = keys.join(F.broadcast(matched.select("key").distinct()), "key", "left_anti")
    newest = materialize_bounded(top_k(catalog, newest_first(), FALLBACK_SIZE))
    # The newest rows are repeated once per unmatched key by exploding the key
    # list, which keeps the fallback an equi-join on a bounded table.
    newest_by_key = newest.select(
        F.explode(F.array(*[F.lit(k) for k in CONDITIONS])).alias("key"),
        *newest.columns,
    ).join(F.broadcast(unmatched), "key", "left_semi")
    has_rows = newest_by_key.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    messages = unmatched.join(F.broadcast(has_rows), "key", "left").select(
        "key",
        F.lit(0).alias("rank"),
        F.when(F.col("_n").isNull(), "empty_catalog").otherwise("no_match").alias("message"),
        *[F.lit(None).cast(catalog.schema[c].dataType).alias(c) for c in CATALOG_COLUMNS],
    )
    fallback_rows = newest_by_key.withColumn("message", F.lit(None).cast("string"))
    return matched.unionByName(messages).unionByName(fallback_rows)


def district_conditions(weather: DataFrame, locations: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each district with its current condition, also as the key of its track list.

    `locations` restricts the answer to those (level1, level2) districts; the
    filter reaches the weather scan.
    """
    if locations is not None:
        wanted = F.lit(False)
        for level1, level2 in locations:
            wanted = wanted | ((F.col("level1") == level1) & (F.col("level2") == level2))
        weather = weather.filter(wanted)
    return current_weather(weather).select(
        "level1", "level2", F.col("description").alias("condition")
    ).withColumn("key", F.col("condition"))


def _bound(limit: int) -> int:
    return len(CONDITIONS) * max(limit, FALLBACK_SIZE + 1)


def recommend_by_weather(weather: DataFrame, catalog: DataFrame, limit: int = 10,
                         seed: str | None = None,
                         locations: list[tuple[str, str]] | None = None) -> DataFrame:
    """For every district (or the given `locations`), the newest `limit` catalog tracks
    that suit its current condition; with `seed`, a repeatable random choice instead."""
    lists = recommendation_lists(catalog, limit, seed)
    districts = district_conditions(weather, locations)
    out = districts.join(by_size_bound(lists, _bound(limit)), "key")
    return out.select(*RECOMMENDATION_COLUMNS)


def recommend_with_fallback(weather: DataFrame, catalog: DataFrame, limit: int = 10,
                            seed: str | None = None) -> DataFrame:
    """recommend_by_weather, with a message row and the newest five for unmatched districts."""
    lists = recommendation_lists(catalog, limit, seed, fallback=True)
    districts = district_conditions(weather)
    out = districts.join(by_size_bound(lists, _bound(limit)), "key")
    return out.select(*FALLBACK_COLUMNS)


def recommendation_service(weather: DataFrame, catalog: DataFrame, info_payloads: DataFrame,
                           limit: int = 10, seed: str | None = None) -> DataFrame:
    """The recommendation endpoint for all districts: fallback lists with tags and links.

    With `seed`, matching tracks come in its random order instead of newest first.

    Tags and links are attached to the bounded per-condition lists before the
    districts are joined, so each track's lookup is parsed once, not once per
    district.
    """
    lists = recommendation_lists(catalog, limit, seed, fallback=True)
    track_rows = lists.filter(F.col("rank") > 0)
    enriched = attach_links(
        track_rows.withColumn("tags", slots_to_tags()), info_payloads, bound_rows=_bound(limit)
    )
    message_rows = lists.filter(F.col("rank") == 0).select(
        *lists.columns, F.lit(None).cast("array<string>").alias("tags"),
        *[F.lit(None).cast("string").alias(c) for c in ("image_url", "artist_url", "track_url")],
    )
    lists = enriched.unionByName(message_rows)
    districts = district_conditions(weather)
    out = districts.join(by_size_bound(lists, _bound(limit)), "key")
    return out.select(
        "level1", "level2", "condition", "rank", "message", "artist", "title", "play_cnt",
        "listener_cnt", "tags", "image_url", "artist_url", "track_url",
    )


def recommend_for_district(weather: DataFrame, catalog: DataFrame, location: str | None = DEFAULT_LEVEL1,
                           sub_location: str | None = DEFAULT_LEVEL2, seed: str | None = None,
                           limit: int = 10) -> DataFrame:
    """The single-district request: its condition, then newest or seeded-random matches, with fallback."""
    return recommend_with_fallback(rows_of_district(weather, location, sub_location), catalog, limit, seed)
