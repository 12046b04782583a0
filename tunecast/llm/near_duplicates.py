"""Group documents that share most of their word shingles.

One-permutation hashing sketches each set of shingles in a single pass: the hash range is cut into
bins, each bin keeps its smallest hash, and an empty bin borrows from the first full one in a fixed
random order of the others (optimal densification). Runs of bins form bands; documents that agree in a band are
candidates. In each bucket the candidates are first compared with central documents only, which
joins large groups of copies with few pairs. Documents of a bucket that are still in different
groups are then compared if they share one of their rarest shingles, as all similar sets do
(prefix filter). Every link is confirmed on the full sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.operators.components import components
from tunecast.llm.shingles import mix, shingle_set
from tunecast.llm.tables import saved
from tunecast.llm.texts import with_text_results

# 64 bands of 8 bins: two sets with a similarity of 0.85 miss each other in all bands once in 10^9 cases,
# and sets with 0.3 meet in one of 250 cases.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
_TRIES = 96
# Shingles are ordered by how many documents have one of the same cell.
_CELLS = 1 << 20


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower edges of the bins, the bins that each empty bin tries in turn, and odd multipliers for bands."""
    rng = np.random.default_rng(20)
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    return edges, rng.integers(0, BINS, (_TRIES, BINS)), rng.integers(1, 2**62, BINS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The hash of each band of a sorted, non-empty set of shingles."""
    edges, tries, factors = _tables()
    at = np.searchsorted(shingles, edges)
    full = np.append(at[1:], len(shingles)) > at
    source = np.arange(BINS)
    for first, last in ((0, 12), (12, _TRIES)):
        empty = np.flatnonzero(~full[source])
        if len(empty):
            some = tries[first:last, empty]
            source[empty] = some[full[some].argmax(0), np.arange(len(empty))]
    empty = np.flatnonzero(~full[source])
    if len(empty):  # few shingles: the order goes on by rank, so that no shingle stands for more bins than the others
        some = np.flatnonzero(full)
        ranks = mix((empty[:, None] * BINS + some + 1).astype(np.uint64) * factors[0])
        source[empty] = some[ranks.argmin(1)]
    sketch = mix(shingles[at[source]]) * factors
    return mix(sketch.reshape(BANDS, ROWS).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketch(df: DataFrame, size: int) -> DataFrame:
    """id, n_shingles, class (a fingerprint of the whole set) and bands of each text."""

    def make():
        def sketch(texts: list) -> dict:
            sets = [shingle_set(t, size) for t in texts]
            return {
                "n_shingles": [len(s) for s in sets],
                "class": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [bands(s).view(np.int64) if len(s) else None for s in sets],
            }

        return sketch

    return with_text_results(df, "text", make, "n_shingles long, class binary, bands array<long>").drop("text")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have the similarity asked for."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    smaller, larger = F.least(F.size("sa"), F.size("sb")), F.greatest(F.size("sa"), F.size("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    joined = pairs.join(left, "a").join(right, "b").where(100 * smaller >= percent * larger)
    return joined.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _size_class(n: np.ndarray) -> np.ndarray:
    """Classes of set sizes: single sizes up to 50, then steps of two per cent."""
    return np.where(n <= 50, n, 50 + np.floor(np.log(np.maximum(n, 50) / 50) / np.log(1.02))).astype(np.int64)


def prefix_keys(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which a set meets every similar one: (key, whether as the smaller set, largest size of a partner).

    All sets are ordered alike, rare shingles first. If the first shingle that two sets share has
    place i in one of n shingles, they share at most n - i, which bounds the size of the other set.
    A key is a shingle and the size class of the smaller set. Shingles of one document have no key.
    """
    n = len(shingles)
    cells = counts[shingles & np.uint64(_CELLS - 1)]
    order = np.lexsort((shingles, cells))
    reach = (n - np.arange(n)) * (100 + percent) // percent - n
    order, reach = order[reach * 100 >= percent * n], reach[reach * 100 >= percent * n]
    reach, order = reach[cells[order] > 1], order[cells[order] > 1]
    least = -(-percent * n // 100)
    first, last = _size_class(np.array([least])), _size_class(np.minimum(reach, n))
    many = np.maximum(last - first + 1, 0)
    classes = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first
    small = reach >= n
    key = np.concatenate((shingles[order[small]], np.repeat(shingles[order], many)))
    of = np.concatenate((np.full(small.sum(), _size_class(np.array([n]))[0]), classes)).astype(np.uint64)
    role = np.arange(len(key)) < small.sum()
    return mix(key + mix(of + np.uint64(1))), role, np.concatenate((reach[small], np.repeat(reach, many)))


def _remaining(now: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different components that may be similar, among documents of buckets with several components."""
    mixed = now.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = mixed.where("n > 2 and least < most").select("bucket")  # two members have been compared
    wanted = saved(now.join(mixed, "bucket", "left_semi").select("id", "component").distinct(), "open")
    sets = saved(sets.join(wanted, "id"), "open-shingles")
    cells = sets.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(F.lit(_CELLS - 1)).alias("cell")).count()
    cells = cells.where("count > 1").toArrow()
    counts = np.ones(_CELLS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    shared = now.sparkSession.sparkContext.broadcast(counts)

    def make():
        def keys(batch: list) -> dict:
            found = [prefix_keys(np.array(s, np.int64).view(np.uint64), shared.value, percent) for s in batch]
            key, smaller, reach = zip(*found, strict=True) if found else ((), (), ())
            return {"size": [len(s) for s in batch], "key": [k.view(np.int64) for k in key], "smaller": smaller, "reach": reach}

        return keys

    keyed = with_text_results(sets, "shingles", make, "size long, key array<long>, smaller array<boolean>, reach array<long>")
    keyed = saved(keyed.select("id", "component", "size", F.explode(F.arrays_zip("key", "smaller", "reach")).alias("k")).select("id", "component", "size", "k.*"), "keys")
    # Members of a key's largest component are not compared with each other, however many they are.
    main = keyed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    main = main.where("components > 1").select("key", F.col("main.component").alias("main"))
    keyed = saved(keyed.join(main, "key").withColumn("main", F.col("main") == F.col("component")), "keys")
    small, large = keyed.where("smaller").alias("x"), keyed.where("not smaller").alias("y")
    fits = F.expr("x.key = y.key and x.component != y.component and x.size <= y.size and x.reach >= y.size and y.reach >= x.size")
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    pairs = small.where("not main").join(large, fits).select(*pair)
    return pairs.unionByName(small.where("main").join(large.where("not main"), fits).select(*pair)).distinct()


def _links(df: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame | None:
    """(id, component) of the classes that have links, the id being the class's smallest document."""
    spread = classes.select("id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(spread.join(shared, "bucket"), "buckets")
    central = members.groupBy("id").agg(F.sum("members").alias("weight"))
    members = saved(members.join(central, "id").select("bucket", "id", "weight"), "buckets")

    def make():
        return lambda texts: {"shingles": [shingle_set(t, size).view(np.int64) for t in texts]}

    wanted = df.join(central.select("id"), "id", "left_semi").dropDuplicates(["id"])
    sets = saved(with_text_results(wanted, "text", make, "shingles array<long>").drop("text"), "shingles")

    tried = links = groups = None
    now = members.withColumn("component", F.col("id")).withColumn("open", F.lit(True))
    while True:
        # The hub of a bucket is its member with the most and largest buckets among those not yet grouped with a hub.
        hubs = now.groupBy("bucket").agg(
            F.max(F.when(F.col("open"), F.struct("weight", (-F.col("id")).alias("other"), "component"))).alias("hub"),
            F.min("component").alias("least"), F.max("component").alias("most"))
        hubs = hubs.where("hub is not null and least < most").select(
            "bucket", (-F.col("hub.other")).alias("hub"), F.col("hub.component").alias("hub_component"))
        pairs = now.join(hubs, "bucket").where("component != hub_component")
        pairs = pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(pairs, "pairs")
        new = saved(_confirmed(pairs, sets, percent), "links")
        if new.isEmpty():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = new if links is None else links.unionByName(new)
        groups = saved(components(links), "components")
        place = F.coalesce("component", "id")
        now = now.drop("component").join(groups, "id", "left").withColumn("component", place)
        done = hubs.select("bucket", "hub").join(groups.withColumnRenamed("id", "hub"), "hub", "left")
        done = done.select("bucket", F.coalesce("component", "hub").alias("done"))
        now = now.join(done, "bucket").withColumn("open", F.col("open") & (F.col("component") != F.col("done"))).drop("done")
        now = saved(now, "buckets")
    tried = pairs if tried is None else tried.unionByName(pairs)
    rest = saved(_remaining(now, sets, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
    new = saved(_confirmed(rest, sets, percent), "links")
    if new.isEmpty():
        return groups
    return saved(components(new if links is None else links.unionByName(new)), "components")


def group_near_duplicates(df: DataFrame, id_col: str, text_col: str, size: int = 3, percent: int = 85) -> DataFrame:
    """Components of documents linked by at least `percent` per cent similarity of their `size`-word shingles.

    A text with fewer words is one shingle; null texts and texts without words have none and stay
    alone. Documents with equal sets are one class, which is compared once. Ids must be integers;
    rows with a null id are left out, and rows with equal ids are one document if their texts are
    equal. Returns id_col, n_shingles, component_id (the smallest id of the group) and kept (whether
    the document is that one). An empty table gives an empty result.
    """
    source = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
    sketches = saved(_sketch(source, size), "sketches")
    classes = saved(sketches.where("n_shingles > 0").groupBy("class").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands")), "classes")
    groups = _links(source, classes, size, percent)
    leaders = classes.select("class", "id")
    if groups is not None:
        leaders = leaders.join(groups, "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    else:
        leaders = leaders.withColumnRenamed("id", "component")
    found = sketches.select("id", "n_shingles", "class").join(leaders, "class", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
