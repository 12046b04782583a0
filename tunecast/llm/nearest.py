"""The nearest vectors of given query vectors, by inner product, from a join of blocks.

Queries and candidates are dealt into groups, and each pair of groups is a tile for one task. A tile
keeps its queries in memory and lets its candidates pass in slices. Products of 8-bit codes give all
inner products of a slice with a bound on their error; only pairs that may still be among the
nearest are computed in double precision, and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunecast.llm.shipping import ship_package
from tunecast.llm.tables import saved
from tunecast.llm.vectors import common_length, is_finite, matrix

# Bytes of the query vectors that a tile holds, candidates of a tile at least and at most, and rows of a product.
QUERY_BYTES = 1 << 25
FEWEST, MOST = 4096, 1 << 20
SLICE = 1024
# Dimensions whose products of 8-bit codes add up to less than 2^24, so that single precision holds them exactly.
_EXACT = 1024
_ROUNDING = 1e-12


class _Codes:
    """Vectors as 8-bit whole numbers times a scale, with the sizes that bound the error of a product."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.scale = np.maximum(np.abs(self.vectors).max(axis=1, initial=0.0) / 127, np.finfo(float).tiny)
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        coded = self.codes * self.scale[:, None]
        self.size = np.linalg.norm(self.vectors, axis=1)
        self.coded_size = np.linalg.norm(coded, axis=1)
        self.error = np.linalg.norm(self.vectors - coded, axis=1) + _ROUNDING * self.size


def _products(a: _Codes, rows: slice, b: _Codes) -> tuple[np.ndarray, np.ndarray]:
    """Inner products from the codes, and how far the true ones can be from them."""
    total = np.zeros((len(a.codes[rows]), len(b.codes)))
    for at in range(0, a.codes.shape[1], _EXACT):
        part = slice(at, at + _EXACT)
        total += a.codes[rows, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    total *= a.scale[rows, None] * b.scale
    # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|
    return total, np.outer(a.error[rows], b.size) + np.outer(a.coded_size[rows], b.error)


class _Tile:
    """The queries of a tile and their nearest candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.count = ids, count
        self.queries = _Codes(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)  # what a candidate must reach

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some candidates with all queries."""
        # Of equal neighbours only the first, which have the smallest ids, can be among the nearest; one may be the query.
        same = np.concatenate(([False], (vectors[1:] == vectors[:-1]).all(axis=1)))
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
        wanted = np.arange(len(ids)) - first <= self.count
        ids, candidates = ids[wanted], _Codes(vectors[wanted])
        for at in range(0, len(self.ids), SLICE):
            rows = slice(at, at + SLICE)
            found, error = _products(self.queries, rows, candidates)
            least = self.least[rows]
            if len(ids) > self.count and np.isinf(least).any():
                # One more than wanted, as the query itself may be among them.
                sure = np.partition(found - error, -self.count - 1, axis=1)[:, -self.count - 1]
                least = np.maximum(least, sure)
            query, candidate = np.nonzero(found + error >= least[:, None])
            step = max(1, (SLICE * SLICE) // vectors.shape[1])
            for part in range(0, len(query), step):
                self._keep(query[part : part + step] + at, candidate[part : part + step], ids, candidates.vectors)

    def _keep(self, query: np.ndarray, candidate: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compute pairs in double precision and put them on the heaps."""
        exact = (self.queries.vectors[query] * vectors[candidate]).sum(axis=1)
        good = (exact >= self.least[query]) & (self.ids[query] != ids[candidate])
        for q, score, key in zip(query[good].tolist(), exact[good].tolist(), ids[candidate[good]].tolist(), strict=True):
            heap = self.heaps[q]
            if len(heap) < self.count:
                heapq.heappush(heap, (score, -key))
            elif (score, -key) > heap[0]:
                heapq.heapreplace(heap, (score, -key))
        for q in np.unique(query[good]).tolist():
            if len(self.heaps[q]) == self.count:
                self.least[q] = self.heaps[q][0][0]

    def result(self) -> pa.RecordBatch:
        rows = [(q, -key, score) for q, heap in zip(self.ids.tolist(), self.heaps, strict=True) for score, key in heap]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])


def _solve(length: int, count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rows ordered by tile, the queries of each tile before its candidates."""
    now, waiting, tile = None, [], None
    for batch in batches:
        number, side = batch.column("tile").to_numpy(), batch.column("side").to_numpy()
        ids, vectors = batch.column("id").to_numpy(), matrix(batch.column("vector"), length)
        cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(side) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True):
            if a == b:
                continue
            if number[a] != now:
                if tile:
                    yield tile.result()
                now, waiting, tile = number[a], [], None
            if side[a] == 0:
                waiting.append((ids[a:b], vectors[a:b]))
                continue
            if waiting:
                tile, waiting = _Tile(*map(np.concatenate, zip(*waiting, strict=True)), count), []
            for at in range(a, b, SLICE) if tile else ():
                tile.meet(ids[at : min(b, at + SLICE)], vectors[at : min(b, at + SLICE)])
    if tile:
        yield tile.result()


def nearest(df: DataFrame, id_col: str, vector_col: str, is_query: Column, count: int) -> DataFrame:
    """For each row that `is_query` names, the `count` rows with the largest inner product, exactly.

    Returns query_id, rank (from 1), id and score; equal scores go to the smaller id. A row is never
    compared with rows of its own id. Ids are whole numbers. Vectors take no part that are null,
    empty or zero, have a null, NaN or infinite entry, or have another length than most. A query with
    fewer candidates gets all of them, and one without any has no rows. Rows with equal ids are
    candidates each, but ask once, with the smallest of their vectors.
    """
    ship_package(df.sparkSession)
    vector = F.col(f"`{vector_col}`").cast("array<double>") if "float" not in df.schema[vector_col].dataType.simpleString() else F.col(f"`{vector_col}`")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = saved(rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda c: c != 0)), "vectors")
    length, size = common_length(rows, "vector")
    rows = rows.where(F.size("vector") == length)
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    # Groups have a bounded size; where few would do, there are enough for all tasks to share the work.
    across = max(1, math.ceil(queries.count() * length * 8 / QUERY_BYTES))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(size / MOST), min(math.ceil(tasks / across), math.ceil(size / FEWEST)))

    def dealt(side: DataFrame, number: int, own: int, others: int) -> DataFrame:
        group = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(own))
        return side.select("id", "vector", F.lit(number).alias("side"), group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))

    tiles = dealt(queries, 0, across, down).withColumn("tile", F.col("group") * down + F.col("other")).unionByName(
        dealt(rows, 1, down, across).withColumn("tile", F.col("other") * down + F.col("group")))
    # Equal vectors come one after the other, so that a very common one costs no more than a few.
    ordered = tiles.withColumn("alike", F.xxhash64("vector")).repartition(across * down, "tile").sortWithinPartitions("tile", "side", "alike", "id")
    found = ordered.select("tile", "side", "id", "vector").mapInArrow(lambda batches: _solve(length, count, batches), "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
