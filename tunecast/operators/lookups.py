"""Track lookups: enrichment of chart entries, links, tag slots and detail records.

A lookup is the info_payloads row of an exact (artist, title) with the
greatest fetched_at (ties: greatest body). Bodies are parsed after the
latest lookup is chosen, and only for keys the caller needs, so repeated
lookups of a popular track cost one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.functions.text import format_pattern
from tunecast.functions.vocabulary import TAG_SLOTS
from tunecast.sources import payloads
from tunecast.plans.joins import by_size_bound
from tunecast.sources.payloads import is_ok_status, parse_body
from tunecast.sources.tables import stored

KEY = ["artist", "title"]
LINK_COLUMNS = ("image_url", "artist_url", "track_url")
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def first_image(images: Column, size: str, non_empty: bool) -> Column:
    """`#text` of the first image of a size (optionally with non-empty text)."""
    def keep(img):
        cond = img["size"] == size
        if non_empty:
            cond = cond & (F.coalesce(img.getField("#text"), F.lit("")) != "")
        return cond

    return F.get(F.filter(images, keep), 0).getField("#text")


def link_fields(status: Column, b: Column) -> list[Column]:
    """image_url, artist_url and track_url of a lookup with its parsed body; '' when unavailable."""
    usable = is_ok_status(status) & b.isNotNull()
    images = b["track"]["album"]["image"]
    image = F.coalesce(first_image(images, "extralarge", True), first_image(images, "large", True))
    out = []
    for name, value in (("image_url", image), ("artist_url", b["track"]["artist"]["url"]),
                        ("track_url", b["track"]["url"])):
        out.append(F.when(usable, F.coalesce(value, F.lit(""))).otherwise(F.lit("")).alias(name))
    return out


def pick_album_image(info_payloads: DataFrame) -> DataFrame:
    """One image URL per lookup row: extra-large, then large, else ''."""
    image = link_fields(F.col("status"), F.col("b"))[0]
    return payloads.with_parsed(info_payloads, "body", schemas.INFO_LINKS_BODY).select("artist", "title", "fetched_at", image)


def latest_links(info_payloads: DataFrame, keys: DataFrame | None = None,
                 bound_rows: int | None = None) -> DataFrame:
    """(artist, title, image_url, artist_url, track_url) from each key's latest lookup.

    With `keys`, only lookups of those keys are read (semi join first), so a
    small result set never pays for the whole lookup table; when the caller
    knows the keys are at most `bound_rows` (a top-k result), they are broadcast.
    """
    src = info_payloads
    if keys is not None:
        wanted = keys.select(*KEY).distinct()
        if bound_rows is not None:
            wanted = by_size_bound(wanted, bound_rows)
        src = src.join(wanted, KEY, "left_semi")
    latest = payloads.latest_lookups(src)
    parsed = payloads.with_parsed(latest, "body", schemas.INFO_LINKS_BODY)
    return parsed.select(*KEY, *link_fields(F.col("status"), F.col("b")))


def attach_links(rows: DataFrame, info_payloads: DataFrame, key_filter: bool = True,
                 bound_rows: int | None = None) -> DataFrame:
    """Add the three links to each row by its exact (artist, title); '' without a lookup.

    `bound_rows` states that `rows` has at most that many rows (e.g. a chart's
    limit); the lookups are then cut to those keys through a broadcast.
    """
    links = latest_links(info_payloads, rows if key_filter else None, bound_rows)
    if bound_rows is not None:
        links = by_size_bound(links, bound_rows)
    joined = rows.join(links, KEY, "left")
    return joined.select(
        *rows.columns, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LINK_COLUMNS]
    )


def tags_to_slots(info_payloads: DataFrame) -> DataFrame:
    """Five tag slots from each lookup's tag list (status ignored)."""
    rows = info_payloads.select("artist", "title", "fetched_at", "body")
    parsed = payloads.with_parsed(rows, "body", schemas.INFO_TAGS_BODY)
    tags = F.col("b.track.toptags.tag")
    return parsed.filter(tags.isNotNull()).select(
        "artist", "title", "fetched_at",
        *[F.get(tags, i)["name"].alias(s) for i, s in enumerate(TAG_SLOTS)],
    )


def enrichment(status: Column, b: Column) -> Column:
    """Struct of (failed, play_cnt, listener_cnt, tag1..tag5) for one lookup with its parsed body.

    The lookup fails on a transport failure, a body that is not JSON, a count
    that is present but not an integer literal, or a tag list of another
    shape. Otherwise absent counts are 0; an error body gives 0, 0, no tags.
    """
    t = b["track"]
    play, listen, tags = t["playcount"], t["listeners"], t["toptags"]["tag"]

    def bad_count(c: Column) -> Column:
        return c.isNotNull() & ~c.rlike(INTEGER_TEXT)

    failed = (
        status.isNull() | b.isNull()
        | bad_count(play) | bad_count(listen)
        | F.coalesce(F.exists(tags, lambda x: x.isNull() | x["name"].isNull()), F.lit(False))
    )

    def count(c: Column) -> Column:
        return F.coalesce(F.trim(c).try_cast("bigint"), F.lit(0).cast("bigint"))

    fields = [
        failed.alias("failed"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(count(play)).alias("play_cnt"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(count(listen)).alias("listener_cnt"),
    ]
    for i, s in enumerate(TAG_SLOTS):
        fields.append(F.when(~failed, F.get(tags, i)["name"]).alias(s))
    return F.struct(*fields)


def stage_tracks(entries: DataFrame, info_payloads: DataFrame) -> DataFrame:
    """Chart entries enriched with counts and tags from their latest lookup.

    A missing lookup counts as failed. The lookup table is cut to the
    entries' keys before the latest lookup is chosen. Columns of `entries`
    beyond the five entry columns are carried through at the end.
    """
    keys = entries.select(*KEY).distinct()
    latest = payloads.latest_lookups(info_payloads.join(keys, KEY, "left_semi"))
    parsed = payloads.with_parsed(latest, "body", schemas.INFO_COUNTS_BODY)
    enriched = parsed.select(*KEY, enrichment(F.col("status"), F.col("b")).alias("e"))
    joined = entries.join(enriched, KEY, "left")
    e = F.col("e")
    missing = e.isNull()
    cols = [
        "page", "fetched_at", "pos", "artist", "title",
        F.when(missing, F.lit(0).cast("bigint")).otherwise(e["play_cnt"]).alias("play_cnt"),
        F.when(missing, F.lit(0).cast("bigint")).otherwise(e["listener_cnt"]).alias("listener_cnt"),
        *[e[s].alias(s) for s in TAG_SLOTS],
        (missing | F.coalesce(e["failed"], F.lit(True))).alias("failed"),
    ]
    extra = [c for c in entries.columns if c not in ("page", "fetched_at", "pos", *KEY)]
    return joined.select(*cols, *extra)


def dead_letters(staged: DataFrame) -> DataFrame:
    """One dead letter per staged entry whose lookup failed."""
    return staged.filter("failed").select(
        "artist", "title", F.lit("fetch_error").alias("reason"),
        F.col("fetched_at").alias("dropped_at"),
    )


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _na(c: Column) -> Column:
    return F.coalesce(c, F.lit("N/A"))


def detail_fields(status: Column, b: Column) -> list[Column]:
    """Detail columns of one lookup with its parsed body; a non-200 or non-JSON lookup is an empty record."""
    usable = F.coalesce(status == 200, F.lit(False)) & b.isNotNull()
    t = F.when(usable, b["track"])
    images = t["album"]["image"]
    duration = F.trim(t["duration"]).try_cast("double")
    minutes = F.when(
        duration.isNotNull() & (duration != 0),
        (format_pattern(duration / 60000, "0.00")).try_cast("double"),
    )
    names = F.transform(F.slice(F.coalesce(t["toptags"]["tag"], F.array()), 1, 5), lambda x: x["name"])
    before_link = F.substring_index(t["wiki"]["summary"], "<a", 1)
    description = F.when(
        F.coalesce(before_link, F.lit("")) != "",
        F.concat(F.substring(strip_space(before_link), 1, 200), F.lit("...")),
    )
    cover = F.coalesce(first_image(images, "large", False), F.lit("N/A"))
    return [
        _na(t["album"]["title"]).alias("album"),
        cover.alias("cover"),
        _na(t["playcount"]).alias("playcount"),
        _na(t["listeners"]).alias("listeners"),
        minutes.alias("minutes"),
        _na(t["artist"]["url"]).alias("artist_url"),
        F.array_join(names, ", ").alias("tags"),
        description.alias("description"),
    ]


def track_details(info_payloads: DataFrame) -> DataFrame:
    """One detail record per distinct looked-up (artist, title), from its latest lookup."""
    latest = payloads.latest_lookups(info_payloads)
    parsed = payloads.with_parsed(latest, "body", schemas.INFO_DETAIL_BODY)
    return parsed.select(*KEY, *detail_fields(F.col("status"), F.col("b")))


def tag_track_details(tag_payloads: DataFrame, info_payloads: DataFrame,
                      start_page: int = 1, end_page: int = 2) -> DataFrame:
    """Each tag's listed tracks with detail fields from their latest lookup.

    pos is the 1-based order across the tag's kept pages. The listed tracks are stored, so that pages are parsed once.
    """
    numbered = stored(payloads.tag_entries(tag_payloads, start_page, end_page, numbered=True), "tag-tracks")
    keys = numbered.select(F.col("artist"), F.col("title")).distinct()
    latest = payloads.latest_lookups(info_payloads.join(keys, KEY, "left_semi"))
    parsed = payloads.with_parsed(latest, "body", schemas.INFO_DETAIL_BODY)
    details = parsed.select(*KEY, *detail_fields(F.col("status"), F.col("b")))
    joined = numbered.join(details, KEY, "left")
    empty = detail_fields(F.lit(None).cast("int"), parse_body(F.lit(None).cast("string"), schemas.INFO_DETAIL_BODY))
    names = ["album", "cover", "playcount", "listeners", "minutes", "artist_url", "tags", "description"]
    filled = [
        F.when(F.col("_matched"), F.col(n)).otherwise(e).alias(n) for n, e in zip(names, empty)
    ]
    joined = joined.withColumn("_matched", F.col("cover").isNotNull())
    return joined.select(
        "tag", "pos", "title", "artist", *filled[:6],
        F.col("url").alias("track_url"), *filled[6:],
    )
