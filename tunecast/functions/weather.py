"""Weather rules as column expressions: condition, forecast slot, precipitation text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNOW_CODES = (3, 7)
RAIN_CODES = (1, 2, 4, 5)

# Measures of a forecast response, in the order the weather table stores them.
MEASURES = ("pty", "reh", "rn1", "t1h", "wsd", "sky")
INT_MEASURES = ("pty", "reh", "sky")
# Times of the forecast slots of a day.
SLOT_TIMES = tuple(f"{hour:02d}30" for hour in range(24))

# Precipitation texts that mean "no rain" and "under 1 mm"; both read as 0.
DRY_PRECIPITATION_TEXTS = ("강수없음", "1mm 미만")


def condition(pty: Column | None = None, t1h: Column | None = None,
              wsd: Column | None = None, sky: Column | None = None) -> Column:
    """One of eight conditions; the first rule that holds wins.

    -1 (absent) compares as the number -1; a NULL measure makes its tests false.
    """
    pty = F.col("pty") if pty is None else pty
    t1h = F.col("t1h") if t1h is None else t1h
    wsd = F.col("wsd") if wsd is None else wsd
    sky = F.col("sky") if sky is None else sky
    wet = pty.isin(*RAIN_CODES)
    return (
        F.when(pty.isin(*SNOW_CODES), "Snowy")
        .when(wet & (wsd > 7), "Stormy")
        .when(wet, "Rainy")
        .when(t1h <= 5, "Cold")
        .when(t1h >= 28, "Hot")
        .when(wsd > 6, "Windy")
        .when(sky.isin(3, 4), "Cloudy")
        .otherwise("Clear")
    )


def slot_start(fetched_at: Column) -> Column:
    """The moment whose hour names the forecast slot: fetch time minus 45 minutes."""
    return fetched_at - F.expr("INTERVAL 45 MINUTES")


def slot_date_text(fetched_at: Column) -> Column:
    """The requested slot's date as 'yyyyMMdd'."""
    return F.date_format(slot_start(fetched_at), "yyyyMMdd")


def slot_time_text(fetched_at: Column) -> Column:
    """The requested slot's time as 'HH30'."""
    return F.concat(F.date_format(slot_start(fetched_at), "HH"), F.lit("30"))


def clean_precipitation(raw: Column) -> Column:
    """'0' for the dry texts, else the text with all but ASCII digits and '.' removed."""
    return F.when(raw.isin(*DRY_PRECIPITATION_TEXTS), F.lit("0")).otherwise(
        F.regexp_replace(raw, r"[^0-9.]", "")
    )


def parse_int_literal(text: Column) -> Column:
    """Integer value of an optionally signed run of digits; NULL when not such a literal."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Double value of a decimal number text; NULL when it does not parse."""
    return F.when(
        text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
        text.try_cast("double"),
    )
