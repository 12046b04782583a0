"""Weather operators: forecast items, pivot, typing, classification, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.functions import schemas
from tunecast.functions import weather as wx
from tunecast.plans.joins import hashed
from tunecast.sources import payloads
from tunecast.sources.tables import stored

SLOT_COLUMNS = ("nx", "ny", "base_date", "base_time", "fetched_at")
WEATHER_COLUMNS = ("level1", "level2", "date", "time", *wx.MEASURES)
CURRENT_COLUMNS = (
    "level1", "level2", "date", "time", "description", "temperature", "humidity",
    "precipitation", "pty", "wsd", "sky",
)


def districts_from_grid(grid: DataFrame) -> DataFrame:
    """Grid lines with a missing district name turned into ''; repeated lines kept."""
    return grid.select(
        "level1", F.coalesce(F.col("level2"), F.lit("")).alias("level2"), "nx", "ny"
    )


def forecast_items(grid: DataFrame, forecast_payloads: DataFrame) -> DataFrame:
    """Each grid district paired with the items of its cell's usable responses.

    One row per pair and item (pos 0-based); an empty item list gives one row
    with NULL pos, category and value. The grid is small next to the payloads
    and is joined on the cell; Spark broadcasts it when its size allows.
    """
    lists = payloads.forecast_item_lists(forecast_payloads)
    pairs = districts_from_grid(grid).join(lists, ["nx", "ny"])
    return pairs.select(
        "level1", "level2", "base_date", "base_time", "fetched_at",
        F.posexplode_outer("items").alias("pos", "item"),
    ).select(
        "level1", "level2", "base_date", "base_time", "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.category").alias("category"),
        F.col("item.fcstValue").alias("value"),
    )


def rn1_items(forecast_payloads: DataFrame) -> DataFrame:
    """Every RN1 item of every usable response, with its cleaned text and number."""
    lists = payloads.forecast_item_lists(forecast_payloads)
    items = lists.select(*SLOT_COLUMNS, F.posexplode("items").alias("pos", "item"))
    rn1 = items.filter(F.col("item.category") == "RN1").select(
        *SLOT_COLUMNS,
        F.col("pos").cast("int").alias("pos"),
        F.col("item.fcstValue").alias("raw"),
    )
    cleaned = wx.clean_precipitation(F.col("raw"))
    return rn1.withColumn("cleaned", cleaned).withColumn("rn1", wx.parse_decimal(F.col("cleaned")))


def last_value_of(items: str, category: str):
    """The value of the last item of a category in list order, NULL if absent."""
    matching = F.filter(F.col(items), lambda it: it["category"] == category)
    return F.try_element_at(matching, F.lit(-1))["fcstValue"]


def pivot_items(lists: DataFrame, keys: list[str]) -> DataFrame:
    """Item lists -> one wide row of six measure texts; the last item per category wins.

    Works on the list inside each row (no shuffle); RN1 is cleaned.
    """
    raw = lists.select(*keys, *[last_value_of("items", m.upper()).alias(m) for m in wx.MEASURES])
    return raw.withColumn("rn1", wx.clean_precipitation(F.col("rn1")))


def pivot_forecast(forecast_payloads: DataFrame) -> DataFrame:
    """One row of six measure texts per usable forecast response."""
    return pivot_items(payloads.forecast_item_lists(forecast_payloads), list(SLOT_COLUMNS))


def type_measures(wide: DataFrame) -> DataFrame:
    """Type the six measure texts: absent -> -1; a present unparsable text drops the row."""
    typed = wide.select(
        *[c for c in wide.columns if c not in wx.MEASURES],
        *[F.col(m).alias(f"_raw_{m}") for m in wx.MEASURES],
        *[(wx.parse_int_literal(F.col(m)) if m in wx.INT_MEASURES else wx.parse_decimal(F.col(m)))
          .alias(m) for m in wx.MEASURES],
    )
    ok = F.lit(True)
    for m in wx.MEASURES:
        ok = ok & (F.col(f"_raw_{m}").isNull() | F.col(m).isNotNull())
    kept = typed.filter(ok)
    cols = [c for c in wide.columns if c not in wx.MEASURES]
    for m in wx.MEASURES:
        default = F.lit(-1) if m in wx.INT_MEASURES else F.lit(-1.0)
        cols.append(F.coalesce(F.col(m), default).alias(m))
    return kept.select(*cols)


def type_forecast(forecast_payloads: DataFrame) -> DataFrame:
    """Typed measures of every usable forecast response."""
    typed = type_measures(pivot_forecast(forecast_payloads))
    return typed.select(*SLOT_COLUMNS, *wx.MEASURES)


def forecast_slot(df: DataFrame, ts_col: str = "fetched_at") -> DataFrame:
    """Add the forecast slot a fetch at `ts_col` (Seoul wall clock) requests.

    slot_date 'yyyyMMdd' and slot_time 'HH30' come from the time 45 minutes
    earlier (before minute 45 the previous hour's slot is requested); slot_day
    is that moment's date.
    """
    ts = F.col(ts_col)
    return df.select(
        "*",
        wx.slot_date_text(ts).alias("slot_date"),
        wx.slot_time_text(ts).alias("slot_time"),
        F.to_date(wx.slot_start(ts)).alias("slot_day"),
    )


def classify_weather(weather: DataFrame) -> DataFrame:
    """Add weather_condition to each row by the ordered rules."""
    return weather.withColumn("weather_condition", wx.condition())


def forecast_weather(grid: DataFrame, forecast_payloads: DataFrame) -> DataFrame:
    """Typed, classified weather rows: one per grid district and usable response.

    Responses are pivoted and typed once per payload row, before the join with
    the grid, so a cell shared by many districts is parsed only once.
    """
    lists = payloads.forecast_item_lists(forecast_payloads)
    wide = pivot_items(lists, ["nx", "ny", "base_date", "base_time"])
    typed = type_measures(wide)
    rows = districts_from_grid(grid).join(typed, ["nx", "ny"])
    out = rows.select(
        "level1", "level2",
        F.to_date("base_date", "yyyyMMdd").alias("date"),
        F.col("base_time").alias("time"),
        *wx.MEASURES,
    )
    return classify_weather(out)


def forecast_hours(grid: DataFrame, forecast_payloads: DataFrame) -> DataFrame:
    """The forecast of every grid line for every hour, from the newest response that covers it.

    A response covers an hour if it has an item of the six measures for it and
    none of them is unparsable; the last item of a measure counts. Of responses
    issued at the same time, the one fetched last wins, then the greatest body.
    Hours and issue times that do not exist are ignored.
    """
    rows = forecast_payloads.where("status = 200")
    parsed = payloads.with_parsed(rows, "body", schemas.FORECAST_HOURS_BODY)
    issued = payloads.moment_of("base_date", "base_time")
    lists = parsed.select("nx", "ny", issued.alias("issued_at"), "fetched_at", "body", F.col("b.response.body.items.item").alias("all_items"))
    # Items of an hour come together inside the response's row; six hours or so, whatever the table's size.
    hours = F.array_distinct(F.transform("all_items", lambda i: F.struct(i.fcstDate.alias("date"), i.fcstTime.alias("time"))))
    split = lists.where("issued_at is not null").select("*", F.explode(hours).alias("hour"))
    own = F.filter("all_items", lambda i: i.fcstDate.eqNullSafe(F.col("hour.date")) & i.fcstTime.eqNullSafe(F.col("hour.time")) & i.category.isin(*[m.upper() for m in wx.MEASURES]))
    keys = ["nx", "ny", "issued_at", "fetched_at", "body", "forecast_time"]
    split = split.withColumn("items", own).withColumn("forecast_time", payloads.moment_of("hour.date", "hour.time"))
    typed = type_measures(pivot_items(split.where("forecast_time is not null and size(items) > 0"), keys))
    # One struct per hour carries the measures, so that tasks combine responses before the shuffle.
    best = F.max(F.struct("issued_at", "fetched_at", "body", F.struct(*wx.MEASURES).alias("measures"))).alias("best")
    newest = typed.groupBy("nx", "ny", "forecast_time").agg(best)
    found = newest.select("nx", "ny", "forecast_time", "best.issued_at", "best.measures.*")
    places = districts_from_grid(grid).distinct()
    return classify_weather(places.join(found, ["nx", "ny"]).select("level1", "level2", "nx", "ny", "forecast_time", "issued_at", *wx.MEASURES))


def last_slot_rows(weather: DataFrame) -> DataFrame:
    """The rows of every district's last slot, and those of its last day whose time is not a slot's.

    A slot is numbered by its day and time, so that its maximum is kept in a
    hash table. The join that picks the rows sorts nothing either, however many
    districts there are.
    """
    slot = F.when(F.col("time").isin(*wx.SLOT_TIMES), F.unix_date("date").cast("bigint") * 10_000 + F.col("time").cast("int"))
    last = weather.groupBy("level1", "level2").agg(F.max("date").alias("last_day"), F.max(slot).alias("last_slot"))
    last = stored(last.select(F.col("level1").alias("l1"), F.col("level2").alias("l2"), "last_day", "last_slot"), "last-slots")
    same = F.col("level1").eqNullSafe(F.col("l1")) & F.col("level2").eqNullSafe(F.col("l2")) & F.col("date").eqNullSafe(F.col("last_day"))
    return weather.join(hashed(last), same & F.coalesce(slot == F.col("last_slot"), F.lit(True)), "left_semi")


def latest_slot_rows(weather: DataFrame) -> DataFrame:
    """The latest row of every district (level1, level2; NULL level2 is its own).

    Latest is the greatest (date, time); rows of the same slot tie and the
    smallest by the six measures wins. A maximum of structs sorts its input,
    which is only the rows of each district's last slot.
    """
    key = F.struct(
        F.col("date"), F.col("time"),
        *[(-F.col(m)).alias(m) for m in wx.MEASURES],
    )
    best = last_slot_rows(weather).groupBy("level1", "level2").agg(F.max(key).alias("k"))
    return best.select(
        "level1", "level2", F.col("k.date").alias("date"), F.col("k.time").alias("time"),
        *[(-F.col(f"k.{m}")).alias(m) for m in wx.MEASURES],
    )


def current_weather(weather: DataFrame) -> DataFrame:
    """Latest weather per district with its condition as `description`."""
    latest = latest_slot_rows(weather)
    return latest.select(
        "level1", "level2", "date", "time",
        wx.condition().alias("description"),
        F.col("t1h").alias("temperature"),
        F.col("reh").alias("humidity"),
        F.col("rn1").alias("precipitation"),
        "pty", "wsd", "sky",
    )


def rows_of_district(weather: DataFrame, level1: str | None, level2: str | None) -> DataFrame:
    """The history of one district; None asks for the district whose name is NULL. The filter reaches the Parquet scan."""
    for name, value in (("level1", level1), ("level2", level2)):
        weather = weather.filter(F.col(name).isNull() if value is None else F.col(name) == value)
    return weather


def district_weather(weather: DataFrame, level1: str | None, level2: str | None) -> DataFrame:
    """Current weather of one district."""
    return current_weather(rows_of_district(weather, level1, level2))


def list_districts(weather: DataFrame, level1: str) -> DataFrame:
    """Sorted distinct level2 of one province, with its 1-based position."""
    if level1 is None or level1 == "":
        raise ValueError("level1 must be a non-empty province name")
    names = weather.filter(F.col("level1") == level1).select("level2").distinct()
    return positions(names, "level2")


def positions(df: DataFrame, col: str) -> DataFrame:
    """Number the rows of a distinct list 1, 2, ... in code-point order, NULL last."""
    from tunecast.operators.ranking import global_positions

    return global_positions(df, [F.col(col).asc_nulls_last()]).select("pos", col)


def condition_hours(weather: DataFrame) -> DataFrame:
    """Per province, day and condition: distinct district slots and districts.

    A slot (level1, level2, date, time) counts once, classified from its
    smallest row by the six measures. Districts are counted with a second
    grouping level instead of a distinct aggregate, so both steps combine
    partial results on the map side.
    """
    key = F.struct(*[F.col(m) for m in wx.MEASURES])
    slots = weather.groupBy("level1", "level2", "date", "time").agg(F.min(key).alias("k"))
    classified = slots.select(
        "level1", "level2", "date",
        wx.condition(F.col("k.pty"), F.col("k.t1h"), F.col("k.wsd"), F.col("k.sky")).alias("condition"),
    )
    per_district = classified.groupBy("level1", "date", "condition", "level2").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_district.groupBy("level1", "date", "condition").agg(
        F.sum("n").alias("slots"), F.count(F.lit(1)).alias("districts")
    )


def slot_rows(rows: DataFrame) -> DataFrame:
    """Rows whose time is a forecast slot, with their hour counted from 1970; a NULL level2 reads as ''."""
    hour = F.datediff("date", F.lit("1970-01-01").cast("date")) * 24 + F.substring("time", 1, 2).cast("int")
    slots = rows.where(F.col("time").rlike(r"^([01][0-9]|2[0-3])30\z"))
    return slots.select("*", hour.alias("hour")).withColumn("level2", F.coalesce("level2", F.lit("")))


def day_hours(rows: DataFrame, name: str) -> DataFrame:
    """District, day counted from 1970 and, as bit `name`, the hour of the day of each slot of a table."""
    hour = F.col("hour")
    return slot_rows(rows).select("level1", "level2", F.floor(hour / 24).cast("int").alias("day"), F.expr("shiftleft(1, pmod(hour, 24))").alias(name))


def hours_of(bits: Column) -> Column:
    """The hours of the day whose bits are set, in order."""
    return F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit(bits, h) == 1)


def stretches_of(days: DataFrame) -> DataFrame:
    """Each day's stretches of loaded hours (hour, until), with the number of fillable hours up to the next one.

    Fillable hours before a day's first stretch come as a row of their own, which is not loaded.
    """
    loaded = F.col("loaded")
    lists = days.select(
        "level1", "level2", F.col("day") * 24, hours_of(F.col("fillable").bitwiseAND(F.bitwise_not(loaded))).alias("free"),
        hours_of(loaded.bitwiseAND(F.bitwise_not(F.shiftleft(loaded, 1)))).alias("starts"),
        hours_of(loaded.bitwiseAND(F.bitwise_not(F.shiftright(loaded, 1)))).alias("ends")).toDF("level1", "level2", "midnight", "free", "starts", "ends")

    def row(start, end, is_loaded, following):
        free = F.size(F.filter("free", lambda h: (h >= start) & (h < F.coalesce(following, F.lit(24)))))
        return F.struct((F.col("midnight") + start).alias("hour"), (F.col("midnight") + end).alias("until"), F.lit(is_loaded).alias("loaded"), free.alias("fillable"))

    zero = F.lit(0)
    rows = F.concat(F.array(row(zero, zero, 0, F.get("starts", zero))), F.transform("starts", lambda h, i: row(h, F.get("ends", i), 1, F.get("starts", i + 1))))
    return lists.select("level1", "level2", F.inline(rows)).where("loaded = 1 or fillable > 0")


def weather_gaps(grid: DataFrame, weather: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stretches of slots that a grid district lacks in the weather history, and how many `forecasts` can fill.

    The period runs from the first to the last slot of either table, for all
    districts. Each district gets a loaded slot just before and just after the
    period, so what lies between neighbouring loaded stretches is a gap. The
    hours of a district's day are bits of one number, so tasks hold a row per
    day, and a district has few more rows than that when they are put in order.
    """
    slots = day_hours(weather, "loaded").withColumn("fillable", F.lit(0)).unionByName(day_hours(forecasts, "fillable").withColumn("loaded", F.lit(0)))
    days = slots.groupBy("level1", "level2", "day").agg(F.bit_or("loaded").alias("loaded"), F.bit_or("fillable").alias("fillable"))
    known = hours_of(F.col("loaded").bitwiseOR(F.col("fillable")))
    ends = days.select((F.col("day") * 24 + F.array_min(known)).alias("first"), (F.col("day") * 24 + F.array_max(known)).alias("last"))
    period = ends.agg((F.min("first") - 1).alias("before"), (F.max("last") + 1).alias("after")).where("before is not null")
    districts = districts_from_grid(grid).select("level1", "level2").distinct()
    edges = districts.join(F.broadcast(period)).select("level1", "level2", F.explode(F.array("before", "after")).alias("hour"))
    edges = edges.select("*", F.col("hour").alias("until"), F.lit(1).alias("loaded"), F.lit(0).alias("fillable"))
    stretches = stretches_of(days.join(districts, ["level1", "level2"], "left_semi")).unionByName(edges)
    district = Window.partitionBy("level1", "level2")
    parts = stretches.withColumn("part", F.sum("loaded").over(district.orderBy("hour"))).groupBy("level1", "level2", "part").agg(
        F.min("hour").alias("first"), F.max(F.when(F.col("loaded") == 1, F.col("until"))).alias("last"), F.sum("fillable").alias("fillable_hours"))
    gaps = parts.withColumn("next", F.lead("first").over(district.orderBy("part"))).where("next > last + 1")

    def moment(hour):
        return F.lit("1970-01-01 00:30:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)

    return gaps.select(
        "level1", "level2", moment(F.col("last") + 1).alias("gap_start"), moment(F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("last") - 1).cast("bigint").alias("hours"), "fillable_hours")
