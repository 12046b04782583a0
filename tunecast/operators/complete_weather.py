"""A weather history without gaps: what a district lacks comes from the nearest district that has it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions import weather as wx
from tunecast.operators.weather import districts_from_grid, hours_of, slot_rows
from tunecast.plans.joins import hashed
from tunecast.sources.tables import stored

DISTRICT = ["level1", "level2"]
CELL_HOUR = ["nx", "ny", "hour"]


def hours_within(asked: DataFrame, given: DataFrame, within: int) -> DataFrame:
    """(nx, ny, hour, distance, source): for each asked cell and hour, the nearest source up to `within` away.

    Cells fall into squares of that width, so all of them lie in a cell's own square and the eight around it.
    """
    steps = F.explode(F.expr("flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(i, j))))"))
    sx, sy = (F.floor(F.col(c) / within) for c in ("nx", "ny"))
    here = asked.select(*CELL_HOUR, steps.alias("step")).select(*CELL_HOUR, (sx + F.col("step.i")).alias("sx"), (sy + F.col("step.j")).alias("sy"))
    there = given.select(F.col("nx").alias("x"), F.col("ny").alias("y"), "hour", "source", sx.alias("sx"), sy.alias("sy"))
    distance = F.sqrt(F.pow(F.col("x") - F.col("nx"), 2) + F.pow(F.col("y") - F.col("ny"), 2))
    near = there.join(hashed(here), ["sx", "sy", "hour"]).withColumn("distance", distance).where(F.col("distance") <= within)
    return near.groupBy(*CELL_HOUR).agg(F.min(F.struct("distance", "source")).alias("best")).select(*CELL_HOUR, "best.*")


def nearest_sources(asked: DataFrame, given: DataFrame, cells: DataFrame) -> DataFrame:
    """The nearest source of every asked cell and hour: from the cell itself, else from circles that double in width."""
    size = cells.select("nx", "ny").distinct().agg(
        F.count("*").alias("n"), (F.max("nx") - F.min("nx")).alias("x"), (F.max("ny") - F.min("ny")).alias("y")).first()
    x, y = size.x or 0, size.y or 0
    found = stored(asked.join(given, CELL_HOUR).select(*CELL_HOUR, F.lit(0.0).alias("distance"), "source"), "nearest-hours")
    out, searched, within = found, 0, max(1, int((x * y / max(size.n, 1)) ** 0.5))
    while searched < x + y:
        asked = stored(asked.join(found, CELL_HOUR, "left_anti"), "open-hours")
        if asked.isEmpty():
            break
        found = stored(hours_within(asked, given, within), "nearest-hours")
        out, searched, within = out.unionByName(found), within, within * 2
    return out


def complete_weather(grid: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per grid district and hour from the first to the last of the history, with its condition and source.

    A missing hour comes from the nearest district that has it; districts at equal distance go by name.
    Hours that no grid district has are left out. Repeated rows of an hour count as the smallest by the
    six measures. Districts are numbered by name, and the hours of a district's day are bits of one number
    until the missing ones are known. Sources are looked for once per cell, however many districts share it.
    """
    lines = districts_from_grid(grid).distinct()
    names = lines.select(*DISTRICT).distinct().orderBy(*DISTRICT)
    places = stored(names.select("*", F.monotonically_increasing_id().alias("place")), "districts")
    numbered = hashed(places)
    cells = stored(lines.join(numbered, DISTRICT).select("place", "nx", "ny"), "district-cells")

    rows = slot_rows(weather).join(numbered, DISTRICT).select("place", F.floor(F.col("hour") / 24).cast("int").alias("day"), "hour", *wx.MEASURES)
    # Dealt out by day, so that the bits of a day are put together where its rows are.
    slots = rows.repartition("place", "day").groupBy("place", "day", "hour")
    have = stored(slots.agg(F.min(F.struct(*wx.MEASURES)).alias("measures")), "district-hours")
    loaded = stored(have.groupBy("place", "day").agg(F.bit_or(F.expr("shiftleft(1, pmod(hour, 24))")).alias("loaded")), "loaded-days")

    def hours(bits: Column) -> Column:
        return F.explode(F.transform(hours_of(bits), lambda h: F.col("day") * 24 + h)).alias("hour")

    period = loaded.groupBy("day").agg(F.bit_or("loaded").alias("known"))  # a row per day
    days = places.select("place").join(F.broadcast(period)).join(loaded, ["place", "day"], "left")
    lacking = days.select("place", "day", F.col("known").bitwiseAND(F.bitwise_not(F.coalesce("loaded", F.lit(0)))).alias("lacking"))
    missing = stored(lacking.where("lacking != 0").select("place", hours(F.col("lacking"))).join(hashed(cells), "place"), "missing-hours")

    of_cells = loaded.join(hashed(cells), "place").repartition("nx", "ny", "day").select("nx", "ny", "day", "place", hours(F.col("loaded")))
    given = stored(of_cells.groupBy("nx", "ny", "day", "hour").agg(F.min("place").alias("source")).drop("day"), "cell-hours")
    sources = nearest_sources(missing.select(*CELL_HOUR).distinct(), given, cells)
    best = missing.join(sources, CELL_HOUR).groupBy("place", "hour").agg(F.min(F.struct("distance", "source")).alias("best"))
    filled = stored(best.select("place", "hour", "best.*"), "filled-hours")
    filled = have.select(F.col("place").alias("source"), "hour", "measures").join(hashed(filled), ["source", "hour"])

    named = numbered.select("place", *DISTRICT)
    source_names = numbered.select(F.col("place").alias("source"), F.col("level1").alias("source_level1"), F.col("level2").alias("source_level2"))
    own = have.join(named, "place").withColumns({"source_level1": F.col("level1"), "source_level2": F.col("level2"), "distance": F.lit(0.0)})
    columns = [*DISTRICT, "hour", "measures", "source_level1", "source_level2", "distance"]
    out = own.select(*columns).unionByName(filled.join(named, "place").join(source_names, "source").select(*columns))
    return out.select(
        *DISTRICT, F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int")).alias("date"), _slot_time(F.col("hour")).alias("time"),
        *[F.col(f"measures.{m}").alias(m) for m in wx.MEASURES],
        wx.condition(*[F.col(f"measures.{m}") for m in ("pty", "t1h", "wsd", "sky")]).alias("weather_condition"),
        "source_level1", "source_level2", "distance")


def _slot_time(hour: Column) -> Column:
    """An hour counted from 1970 as the text of its forecast slot, HH30."""
    return F.concat(F.lpad(F.pmod(hour, F.lit(24)).cast("string"), 2, "0"), F.lit("30"))
