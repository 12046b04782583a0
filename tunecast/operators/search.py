"""Catalog filters and lists: tags, weather keywords, text search, newest, seeded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions import vocabulary as voc
from tunecast.functions.text import CATALOG_COLUMNS, asc, like_contains, newest_first
from tunecast.functions.vocabulary import TAG_SLOTS
from tunecast.operators.ranking import top_k

SEARCH_COLUMNS = ("artist", "title", *TAG_SLOTS)


def tags_predicate(tags: list[str] | None) -> Column:
    """Some given tag, lower-cased, is a plain substring of some lower-cased slot."""
    if not tags:
        return F.lit(True)
    slot_text = voc.lowered_tag_text()
    cond = F.lit(False)
    for g in tags:
        cond = cond | slot_text.contains(F.lower(F.lit(g)))
    # The empty tag is in every text, but not in a missing one.
    return cond & F.coalesce(*TAG_SLOTS).isNotNull()


def filter_by_tags(catalog: DataFrame, tags: list[str] | None) -> DataFrame:
    """Catalog rows where some given tag occurs inside some slot, ignoring case."""
    return catalog.filter(tags_predicate(tags))


def condition_predicate(condition: str | None, vocab: str = "core") -> Column:
    """Tags contain one of the condition's keywords; an unknown or missing condition filters nothing."""
    words = voc.vocabulary(vocab).get(condition) if condition is not None else None
    if not words:
        return F.lit(True)
    return voc.contains_any(voc.lowered_tag_text(), words)


def filter_by_weather(catalog: DataFrame, vocab: str = "core") -> DataFrame:
    """One row per condition and catalog row whose tags hold one of its keywords.

    The keyword lists are literal expressions evaluated once per row (no
    join): each row explodes into the conditions it matches.
    """
    return voc.with_tag_text(catalog).select(
        F.explode(voc.matching_conditions(vocab)).alias("condition"), *CATALOG_COLUMNS
    )


def search_predicate(query: str) -> Column:
    """Lower-cased query as a LIKE pattern inside the lower-cased artist, title or a tag."""
    if query is None or len(query) < 2:
        raise ValueError("search query must have at least 2 characters")
    needle = F.lower(F.lit(query))
    cond = F.lit(False)
    for c in SEARCH_COLUMNS:
        cond = cond | F.coalesce(like_contains(F.lower(F.col(c)), needle), F.lit(False))
    return cond


def search_tracks(catalog: DataFrame, query: str, limit: int = 20, seed: str | None = None) -> DataFrame:
    """Catalog rows matching the query, newest first (or in the seeded sample order)."""
    hits = catalog.filter(search_predicate(query))
    order = newest_first() if seed is None else seeded_order(seed)
    return top_k(hits, order, limit).select("rank", *CATALOG_COLUMNS[:-1])


def query_tracks(catalog: DataFrame, condition: str | None = None, tags: list[str] | None = None,
                 query: str | None = None, limit: int = 10, seed: str | None = None) -> DataFrame:
    """AND of the given predicates, newest first (or seeded order), top `limit` with a rank."""
    cond = condition_predicate(condition) & tags_predicate(tags)
    if query is not None:
        cond = cond & search_predicate(query)
    order = newest_first() if seed is None else seeded_order(seed)
    return top_k(catalog.filter(cond), order, limit).select("rank", *CATALOG_COLUMNS[:-1])


def recent_tracks(catalog: DataFrame, limit: int = 10) -> DataFrame:
    """The newest `limit` catalog rows with their rank."""
    return top_k(catalog, newest_first(), limit).select("rank", *CATALOG_COLUMNS)


def sample_hash(seed: str) -> Column:
    """Hex MD5 of seed|artist|title: a repeatable, seed-dependent shuffle key."""
    return F.md5(F.concat_ws("|", F.lit(seed), F.col("artist"), F.col("title")))


def seeded_order(seed: str) -> list[Column]:
    """Sample order for a seed: the seeded hash, then the remaining columns."""
    return [sample_hash(seed).asc_nulls_last()] + asc(
        "play_cnt", "listener_cnt", *TAG_SLOTS, "load_time"
    )


def random_tracks(catalog: DataFrame, limit: int, seed: str) -> DataFrame:
    """A uniform sample of `limit` rows without replacement, repeatable per seed."""
    return top_k(catalog, seeded_order(seed), limit).select("rank", *CATALOG_COLUMNS)


def tag_vocabulary_coverage(catalog: DataFrame, vocab: str = "core") -> DataFrame:
    """Catalog rows reached by each keyword, and by each condition as a whole.

    One pass over the catalog: every keyword and condition is a conditional
    count in a single aggregation, then unpivoted; zero counts are kept.
    """
    words = voc.vocabulary(vocab)
    text = F.col(voc.TAG_TEXT)
    aggs, labels = [], []
    for c in voc.CONDITIONS:
        for i, kw in enumerate(words[c]):
            aggs.append(F.count_if(text.contains(kw)).alias(f"k_{len(labels)}"))
            labels.append((c, kw))
        aggs.append(F.count_if(voc.contains_any(text, words[c])).alias(f"k_{len(labels)}"))
        labels.append((c, None))
    counts = voc.with_tag_text(catalog).agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("condition"), F.lit(kw).cast("string").alias("keyword"),
                 F.col(f"k_{i}").alias("tracks"))
        for i, (c, kw) in enumerate(labels)
    ])
    return counts.select(F.inline(pairs))
