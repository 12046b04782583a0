"""Column expressions for ordering, tag lists, links and display texts.

Everything here is a native Spark expression, so it stays JVM-side and
inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunecast.functions.weather import parse_decimal

from tunecast.functions.vocabulary import TAG_SLOTS

CATALOG_COLUMNS = ("artist", "title", "play_cnt", "listener_cnt", *TAG_SLOTS, "load_time")
STAGING_COLUMNS = ("artist", "title", "play_cnt", "listener_cnt", *TAG_SLOTS)


def asc(*cols: str) -> list[Column]:
    """Ascending, NULLs last, in code-point order for text."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc(*cols: str) -> list[Column]:
    """Descending, NULLs last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def newest_first() -> list[Column]:
    """Catalog order used by recommendations, search and 'recent' lists."""
    return desc("load_time") + asc("artist", "title", "play_cnt", "listener_cnt", *TAG_SLOTS)


def most_played_first() -> list[Column]:
    """Chart order: plays, then listeners, then the remaining columns."""
    return desc("play_cnt", "listener_cnt") + asc("artist", "title", *TAG_SLOTS)


def slots_to_tags(slots: tuple[str, ...] = TAG_SLOTS) -> Column:
    """Tag slots as one ordered list, without NULL or blank (whitespace-only) slots.

    Kept values are unchanged; an all-empty row gives an empty list.
    """
    return F.filter(F.array(*[F.col(s) for s in slots]), lambda t: t.rlike(r"(?U)\S"))


def join_tags(tags: Column, n: int | None, empty: str) -> Column:
    """First n elements of a tag list joined by one space, or `empty` if none."""
    part = tags if n is None else F.slice(tags, 1, n)
    return F.when(F.size(tags) > 0, F.array_join(part, " ")).otherwise(F.lit(empty))


def percent_encode(col: Column) -> Column:
    """Percent-encode UTF-8 bytes, keeping ASCII letters, digits and _ . - ~ /.

    Spark's url_encode is form encoding; the replacements turn it into path
    encoding (space as %20, '*' encoded, '/' and '~' kept).
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def youtube_search_url(artist: Column, title: Column) -> Column:
    """YouTube search link for artist and title (joined by '+')."""
    return F.concat(F.lit("https://www.youtube.com/results?search_query="), artist, F.lit("+"), title)


def spotify_search_url(artist: Column, title: Column) -> Column:
    """Spotify search link for artist and title (joined by '%20')."""
    return F.concat(F.lit("https://open.spotify.com/search/"), artist, F.lit("%20"), title)


def format_pattern(col: Column, pattern: str) -> Column:
    """format_number with a decimal pattern (half-even on the exact binary value)."""
    return F.call_function("format_number", col, F.lit(pattern))


def grouped_count_text(text: Column) -> Column:
    """A count held as text, truncated toward zero and comma-grouped.

    NULL stays NULL; text that is not a finite decimal number gives ''.
    """
    num = parse_decimal(F.trim(text))
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    whole = num - (num % F.lit(1.0))
    whole = F.when(whole == 0, F.lit(0.0)).otherwise(whole)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(finite, F.format_number(whole, 0))
        .otherwise(F.lit(""))
    )


def percent_text(fraction: Column, places: int = 3) -> Column:
    """Fraction as a percentage with fixed decimals, e.g. 0.87654321 -> '87.654%'."""
    return F.concat(format_pattern(fraction * 100, "0." + "0" * places), F.lit("%"))


def decimal_text(col: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit, never with an exponent."""
    text = col.cast("string")
    mantissa, power = F.regexp_extract(text, r"^-?([0-9.]+)E", 1), F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.replace(mantissa, F.lit("."), F.lit("")), "0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(F.rpad(digits, power + 1, "0"), F.lit(".0"))
    # The digits of a large number may go on behind the point.
    large = F.when(F.length(digits) > power + 1, F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))).otherwise(large)
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def like_contains(col: Column, needle: Column) -> Column:
    """`col LIKE '%' || needle || '%'` with '%'/'_' as wildcards and '\\' literal."""
    pattern = F.concat(F.lit("%"), F.replace(needle, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.like(col, pattern)
