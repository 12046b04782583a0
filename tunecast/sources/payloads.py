"""Landed web-API responses as tables: parsing and flattening the JSON bodies.

Each payload table holds one response per row (key, status, body,
fetched_at). Bodies are parsed with `from_json` and declared schemas, and
lists are flattened with `posexplode`, so a failed or malformed response only
affects its own row and never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions import schemas

# A chart run reads three consecutive pages of 50 and wraps after 67 runs.
PAGES_PER_RUN = 3
RUNS_PER_CYCLE = 67


def with_parsed(df: DataFrame, body: str, schema: str, name: str = "b") -> DataFrame:
    """Add the parsed body as one column, parsed exactly once per row.

    Filters on the parsed value would otherwise be pushed below the projection
    and parse the body again; a one-element explode keeps the parse in one
    place (filters on its output cannot move below it).
    """
    return df.select("*", F.explode(F.array(parse_body(F.col(body), schema))).alias(name))


def parse_body(body: Column, schema: str) -> Column:
    """Parsed body struct; NULL when the body is not JSON or lacks the declared shape.

    The body is parsed as one member of an object that another member follows, so
    text after the body's end makes it invalid instead of being ignored.
    """
    fields = schema.removesuffix(f", {schemas.CORRUPT} string")
    wrapped = F.concat(F.lit('{"v":'), body, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, f"v struct<{fields}>, end int, {schemas.CORRUPT} string", schemas.JSON_OPTIONS)
    # The one-element list binds the parsed value, so that the two uses of it parse once.
    return F.get(F.transform(F.array(parsed), lambda p: F.when(p[schemas.CORRUPT].isNull() & (p["end"] == 1), p["v"])), 0)


def moment_of(date: str, time: str) -> Column:
    """The moment of a yyyyMMdd date and an HHmm time column; NULL if it does not exist."""
    named = F.col(date).rlike(r"^\d{8}\z") & F.col(time).rlike(r"^\d{4}\z")
    return F.when(named, F.try_to_timestamp(F.concat(F.col(date), F.col(time)), F.lit("yyyyMMddHHmm"))).cast("timestamp_ntz")


def is_ok_status(status: Column) -> Column:
    """True for a 2xx status; False for others and for a transport failure (NULL)."""
    return F.coalesce((status >= 200) & (status < 300), F.lit(False))


def run_pages(run_no: int) -> tuple[int, int]:
    """First and last chart page that run `run_no` (0-based) reads."""
    first = PAGES_PER_RUN * (run_no % RUNS_PER_CYCLE) + 1
    return first, first + PAGES_PER_RUN - 1


def chart_entries(chart_payloads: DataFrame, run_no: int | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per chart entry: page, fetched_at, pos, artist, title (plus `keep` columns).

    `run_no` keeps only that rotating run's three pages (None keeps all).
    Status is not consulted; a body without a track list gives no rows.
    """
    keep = keep or []
    df = chart_payloads
    if run_no is not None:
        first, last = run_pages(run_no)
        df = df.filter(F.col("page").between(first, last))
    parsed = df.select(
        "page", "fetched_at", *keep, parse_body(F.col("body"), schemas.CHART_BODY).alias("b")
    )
    return parsed.select(
        "page", "fetched_at", *keep, F.posexplode(F.col("b.tracks.track")).alias("pos", "e")
    ).select(
        "page",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.artist.name").alias("artist"),
        F.col("e.name").alias("title"),
        *keep,
    )


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in `order`; Spark limits each key to one row on both
    sides of the shuffle (WindowGroupLimit), so repeated keys are cheap."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_lookups(info_payloads: DataFrame) -> DataFrame:
    """The latest lookup per exact (artist, title): greatest fetched_at, then greatest body."""
    return latest_by_key(
        info_payloads,
        ["artist", "title"],
        [F.col("fetched_at").desc_nulls_last(), F.col("body").desc_nulls_last(),
         F.col("status").desc_nulls_last()],
    )


def tag_entries(tag_payloads: DataFrame, start_page: int = 1, end_page: int = 2, numbered: bool = False) -> DataFrame:
    """Each tag's top-track entries over a page range.

    Per (tag, page) the latest fetch is used. Pages with a non-200 status or a
    body that is not JSON are skipped. The first 200 page with an empty or
    missing track list ends the tag: it and later pages give no rows. With
    `numbered`, pos counts through all pages of a tag from 1, not within each page from 0.
    """
    pages = latest_by_key(
        tag_payloads.filter(F.col("page").between(start_page, end_page)),
        ["tag", "page"],
        [F.col("fetched_at").desc_nulls_last(), F.col("body").desc_nulls_last()],
    )
    parsed = with_parsed(pages.select("tag", "page", "status", "body"), "body", schemas.TAG_BODY)
    usable = parsed.filter(F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("b").isNotNull())
    # A tag has one row per page here, so its pages are gone through while the lists are still whole.
    lists = usable.select("tag", "page", F.coalesce("b.tracks.track", F.array()).alias("tracks")).withColumn("size", F.size("tracks"))
    so_far = Window.partitionBy("tag").orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    kept = lists.select(
        "tag", "page", "tracks", F.min("size").over(so_far).alias("least"), (F.sum("size").over(so_far) - F.col("size")).alias("before")
    ).filter("least > 0")
    pos = F.col("pos") + F.col("before") + 1 if numbered else F.col("pos")
    return kept.select("tag", "page", "before", F.posexplode("tracks").alias("pos", "e")).select(
        "tag",
        "page",
        pos.cast("int").alias("pos"),
        F.col("e.name").alias("title"),
        artist_name(F.col("e.artist")).alias("artist"),
        F.col("e.url").alias("url"),
    )


def artist_name(artist_text: Column) -> Column:
    """Artist name from a field that is either a plain string or an object with a name."""
    is_object = F.ltrim(artist_text).startswith("{")
    return F.when(is_object, F.get_json_object(artist_text, "$.name")).otherwise(artist_text)


def forecast_item_lists(forecast_payloads: DataFrame) -> DataFrame:
    """Usable forecast responses with their item list.

    A response is usable when status is 200, the body is JSON and its
    response.body.items.item is a list (an empty list counts).
    """
    rows = forecast_payloads.select(
        "nx", "ny", "base_date", "base_time", "fetched_at", "status", "body"
    )
    parsed = with_parsed(rows, "body", schemas.FORECAST_BODY)
    return parsed.filter(
        F.coalesce(F.col("status") == 200, F.lit(False))
        & F.col("b").isNotNull()
        & F.col("b.response.body.items.item").isNotNull()
    ).select(
        "nx", "ny", "base_date", "base_time", "fetched_at",
        F.col("b.response.body.items.item").alias("items"),
    )
