"""The catalog's history: every state of every row, with the batches that began and ended it.

What a batch does to a track depends on that track alone. So any number of
batches is applied with one shuffle by (artist, title) and a fold over each
track's own updates, instead of one rewritten catalog per batch. The catalog
after any batch can be read back from the same table.

Batches are ordered by `place`, a value of any sortable type. A state has
`began` (NULL for rows of the first catalog) and `ended` (NULL while it lasts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tunecast.functions.text import CATALOG_COLUMNS, STAGING_COLUMNS
from tunecast.operators.catalog import KEY, counts_differ, reduce_batch, valid_tracks

_VALUES = [c for c in CATALOG_COLUMNS if c not in KEY]


def start_history(catalog: DataFrame, place_type: DataType) -> DataFrame:
    """The history of a catalog to which no batch was applied yet."""
    never = F.lit(None).cast(place_type)
    return catalog.select(*CATALOG_COLUMNS, never.alias("began"), never.alias("ended"))


def catalog_after(history: DataFrame, place: Column | None = None) -> DataFrame:
    """The catalog right after the batch at `place`; without one, the newest catalog."""
    lasts = F.col("ended").isNull()
    if place is not None:
        lasts = (F.col("began").isNull() | (F.col("began") <= place)) & (lasts | (F.col("ended") > place))
    return history.where(lasts).select(*CATALOG_COLUMNS)


def history_before(history: DataFrame, place: Column) -> DataFrame:
    """The history as it was before the batch at `place`."""
    kept = history.where(F.col("began").isNull() | (F.col("began") < place))
    return kept.withColumn("ended", F.when(F.col("ended") < place, F.col("ended")))


def _inserted(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid rows of the first batch that has any for a track which the catalog lacks, repeats included."""
    valid = valid_tracks(batches)
    first = valid.groupBy(*KEY).agg(F.min("place").alias("place"))
    first = first.join(current.select(*KEY).distinct(), KEY, "left_anti")
    return valid.join(first, [*KEY, "place"]).select(*STAGING_COLUMNS, "load_time", F.col("place").alias("began"))


def apply_batches(history: DataFrame, batches: DataFrame) -> DataFrame:
    """The history after more batches (place, load_time and the staging columns), all later than it.

    Each batch acts as `upsert_catalog` does. A track's updates are reduced to
    one per batch before they are gathered, so its list is no longer than the
    number of batches.
    """
    current = history.where("ended is null")
    updates = reduce_batch(batches, ["place", "load_time"])
    updates = updates.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("place", *_VALUES))).alias("updates"))
    rows = current.drop("ended").unionByName(_inserted(current, batches)).join(updates, KEY, "left")

    def follow(states: Column, update: Column) -> Column:
        last = F.element_at(states, -1)
        later = F.coalesce(update.place > last.place, F.lit(True))
        return F.when(later & counts_differ(last, update), F.concat(states, F.array(update))).otherwise(states)

    first = F.array(F.struct(F.col("began").alias("place"), *_VALUES))
    states = F.when(F.col("updates").isNull(), first).otherwise(F.aggregate("updates", first, follow))
    ends = F.transform("states", lambda s, i: F.struct(s.alias("state"), F.get("states", i + 1).place.alias("ended")))
    found = rows.select(*KEY, states.alias("states")).select(*KEY, F.explode(ends).alias("s"))
    found = found.select(*KEY, *[F.col(f"s.state.{c}") for c in _VALUES], F.col("s.state.place").alias("began"), "s.ended")
    return history.where("ended is not null").unionByName(found)
