"""Catalog maintenance: validation, quarantine, update of changed counts, inserts, upsert.

The catalog is keyed by the exact (artist, title) text, has no history and
is never deleted from. A staging batch updates the rows whose counts
changed and inserts valid rows with new keys; invalid rows are quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.functions.text import CATALOG_COLUMNS, STAGING_COLUMNS
from tunecast.functions.vocabulary import TAG_SLOTS
from tunecast.plans.joins import fits_broadcast

KEY = ["artist", "title"]


def as_column(value) -> Column:
    """A timestamp parameter as a column: Python datetimes become timestamp_ntz literals."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def stamp_load_time(staging: DataFrame, as_of_utc, suffix: str) -> DataFrame:
    """Add the Seoul wall-clock load_time of a UTC instant (UTC+9, no daylight saving)
    and the batch file name track_data_<yyyyMMdd_HHmmss>_<suffix>."""
    load_time = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Seoul"), as_column(as_of_utc))
    return staging.withColumn("load_time", load_time).withColumn(
        "file_name",
        F.concat(F.lit("track_data_"), F.date_format("load_time", "yyyyMMdd_HHmmss"), F.lit("_" + suffix)),
    )


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _any_tag() -> Column:
    return F.coalesce(*[F.col(t) for t in TAG_SLOTS]).isNotNull()


def is_valid() -> Column:
    """A row that may enter the catalog: artist and title present, counts >= 0, some tag."""
    return (
        _present("artist") & _present("title")
        & F.col("play_cnt").isNotNull() & (F.col("play_cnt") >= 0)
        & F.col("listener_cnt").isNotNull() & (F.col("listener_cnt") >= 0)
        & _any_tag()
    )


def failed_rule() -> Column:
    """The first validation rule a row fails, or NULL (a NULL count fails none)."""
    return (
        F.when(~_present("artist"), "invalid artist")
        .when(~_present("title"), "invalid title")
        .when(F.col("play_cnt") < 0, "negative play_cnt")
        .when(F.col("listener_cnt") < 0, "negative listener_cnt")
        .when(~_any_tag(), "no tags")
    )


def valid_tracks(staging: DataFrame) -> DataFrame:
    """Staging rows that pass every validation rule."""
    return staging.filter(is_valid())


def quarantine_tracks(staging: DataFrame, as_of) -> DataFrame:
    """Invalid rows with their first failed rule and the quarantine time."""
    labelled = staging.withColumn("error_reason", failed_rule())
    return labelled.filter(F.col("error_reason").isNotNull()).withColumn(
        "load_time", as_column(as_of)
    )


def quarantine_summary(staging: DataFrame) -> DataFrame:
    """Per batch and outcome: rows lost to each rule, kept as valid, or in neither."""
    outcome = F.coalesce(
        failed_rule(), F.when(is_valid(), F.lit("valid")), F.lit("unclassified")
    )
    return staging.groupBy("batch_name", outcome.alias("error_reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def reduce_batch(staging: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One source row per exact key: the greatest by (play_cnt, listener_cnt, tags), NULLs lowest.

    A grouped max over a struct, so repeated keys are combined map-side. `by`
    names columns that tell several batches apart.
    """
    best = F.max(F.struct(*[F.col(c) for c in ("play_cnt", "listener_cnt", *TAG_SLOTS)]))
    return staging.groupBy(*KEY, *(by or [])).agg(best.alias("s")).select(
        *KEY, *(by or []), *[F.col(f"s.{c}").alias(c) for c in ("play_cnt", "listener_cnt", *TAG_SLOTS)]
    )


def counts_differ(row: Column, source: Column) -> Column:
    """Whether a source row changes a catalog row (both structs): a count differs; a NULL is no difference."""
    return F.coalesce((row.play_cnt != source.play_cnt) | (row.listener_cnt != source.listener_cnt), F.lit(False))


def batch_is_small(staging: DataFrame) -> bool:
    """Whether a staging batch has few enough rows to broadcast."""
    return fits_broadcast(staging)


def update_changed(catalog: DataFrame, staging: DataFrame, as_of,
                   small_batch: bool | None = None) -> DataFrame:
    """The catalog with rows whose counts differ from the batch's source row overwritten.

    No validation: a failed lookup (0, 0, no tags) overwrites too. A NULL on
    either side is not a difference. Every catalog row is output once.
    `small_batch` is the result of `batch_is_small` when the caller knows it.
    """
    src = reduce_batch(staging).select(
        *KEY, *[F.col(c).alias(f"_s_{c}") for c in ("play_cnt", "listener_cnt", *TAG_SLOTS)]
    )
    # A batch is small next to the catalog: broadcast it (after a row-count
    # check) so the catalog is updated in place without being shuffled.
    small = batch_is_small(staging) if small_batch is None else small_batch
    joined = catalog.join(F.broadcast(src) if small else src, KEY, "left")
    changed = F.coalesce(
        (F.col("play_cnt") != F.col("_s_play_cnt")) | (F.col("listener_cnt") != F.col("_s_listener_cnt")),
        F.lit(False),
    )
    stamp = as_column(as_of)
    cols = []
    for c in CATALOG_COLUMNS:
        if c in KEY:
            cols.append(F.col(c))
        elif c == "load_time":
            cols.append(F.when(changed, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(changed, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*cols)


def insert_new(catalog: DataFrame, staging: DataFrame, as_of,
               small_batch: bool | None = None) -> DataFrame:
    """Valid batch rows whose exact key is in no catalog row, stamped with as_of.

    The catalog side is first reduced to the keys the batch mentions (a semi
    join against the batch's broadcast keys), so the anti join never shuffles
    the whole catalog against a small batch.
    """
    valid = valid_tracks(staging)
    batch_keys = valid.select(*KEY).distinct()
    small = batch_is_small(staging) if small_batch is None else small_batch
    # Distinct keys of the catalog that the batch mentions: at most the batch's
    # own keys (a key repeated in the catalog collapses map-side).
    known = catalog.select(*KEY).join(
        F.broadcast(batch_keys) if small else batch_keys, KEY, "left_semi"
    ).distinct()
    fresh = valid.join(F.broadcast(known) if small else known, KEY, "left_anti")
    return fresh.select(*STAGING_COLUMNS, as_column(as_of).alias("load_time"))


def upsert_catalog(catalog: DataFrame, staging: DataFrame, as_of,
                   small_batch: bool | None = None) -> DataFrame:
    """The next catalog: updated-or-untouched rows plus new valid rows. Never deletes.

    `small_batch` is the result of `batch_is_small` when the caller knows the
    batch size already (it is checked here otherwise).
    """
    small = batch_is_small(staging) if small_batch is None else small_batch
    return update_changed(catalog, staging, as_of, small).unionByName(
        insert_new(catalog, staging, as_of, small)
    )


def repair_catalog(catalog: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per catalog track: its newest good row, else the newest good staged row, else its newest row.

    `staging` has each row's batch order in `place` and its time in `load_time`.
    `state` says which it was: kept, restored or spoiled. All candidates meet in
    one grouped max, so a track with very many rows is reduced before the shuffle.
    """
    values = ["load_time", "play_cnt", "listener_cnt", *TAG_SLOTS]
    own = catalog.select(*KEY, F.when(is_valid(), 2).otherwise(0).alias("standing"), F.lit(None).cast("string").alias("place"), *values)
    staged = valid_tracks(staging).select(*KEY, F.lit(1).alias("standing"), "place", *values)
    found = own.unionByName(staged).groupBy(*KEY).agg(
        F.max(F.struct("standing", "place", *values)).alias("best"), F.bool_or(F.col("standing") != 1).alias("listed"))
    state = F.element_at(F.array(*map(F.lit, ("spoiled", "restored", "kept"))), F.col("best.standing") + 1)
    return found.where("listed").select(*[F.col(c) if c in KEY else F.col(f"best.{c}") for c in CATALOG_COLUMNS], state.alias("state"))


def batch_rows(staging_batches: DataFrame, batch_name) -> DataFrame:
    """The staging rows of one batch (a name or a column expression)."""
    name = batch_name if isinstance(batch_name, Column) else F.lit(batch_name)
    return staging_batches.filter(F.col("batch_name") == name)

