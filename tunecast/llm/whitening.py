"""Whitening of embeddings: project them on the leading components of their covariance, each with unit variance.

Vectors hold whole numbers (see `on_grid`), so that sums and deviations are exact. Each different
vector counts once, however often it occurs. Tasks sum up what the covariance needs; only sums of
the size of the covariance reach the Spark driver, which finds the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.shipping import ship_package
from tunecast.llm.spectrum import leading_eigenpairs
from tunecast.llm.tables import saved
from tunecast.llm.vectors import common_length, is_finite, matrix

_HALF = 32
_LONGEST = 2.0**63


@dataclass(frozen=True)
class Whitening:
    """Components of a set of different vectors: unit axes (rows) with falling variances."""

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry by which the covariance of the whitened vectors differs from the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean, without the rounding of a large mean."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        return (vectors - whole) - np.array([s % self.rows for s in self.sums]) / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (rows * x - sum)^2, exactly; None where that exceeds 64 bits."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        # Products may wrap around on the way: what counts is that the sum itself fits.
        parts = (vectors - whole) * np.int64(self.rows) - np.array([s % self.rows for s in self.sums], np.int64)
        size = (self.centred(vectors) ** 2).sum(axis=1) * float(self.rows) ** 2
        return [int(d) if s < _LONGEST * 0.999 else None for d, s in zip((parts * parts).sum(axis=1), size, strict=True)]


def on_grid(df: DataFrame, vector_col: str, scale: int, offset: int) -> DataFrame:
    """Replace each entry c of a vector by the whole number floor(scale * c) + offset.

    Rows go whose vector is null, empty, or has a null, NaN or infinite entry (or one beyond 2^52 steps of the grid).
    """
    vector = F.col(f"`{vector_col}`")
    steps = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = is_finite(vector) & (F.size(vector) > 0)
    usable = usable & F.coalesce(F.forall(steps, lambda c: F.abs(c) < 2.0**52), F.lit(False))
    moved = F.transform(F.when(usable, steps), lambda c: F.floor(c) + F.lit(offset).cast("long"))
    return df.withColumn(vector_col, moved).where(F.col(f"`{vector_col}`").isNotNull())


def _sums(vectors: DataFrame, length: int) -> tuple[int, ...]:
    """The exact sum of each dimension, from sums of the upper and lower halves of the numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(length, np.int64), np.zeros(length, np.int64)
        for batch in batches:
            values = matrix(batch.column(0), length)
            high += (values >> _HALF).sum(axis=0)
            low += (values & ((1 << _HALF) - 1)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(high), pa.array(low)], names=["at", "high", "low"])

    parts = vectors.mapInArrow(run, "at int, high long, low long").groupBy("at").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return tuple((r.high << _HALF) + r.low for r in sorted(parts.collect()))


def _second_moments(vectors: DataFrame, length: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the outer product of a changed vector with itself."""
    kind = "at int, line array<double>"

    def lines(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["at", "line"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            changed = change(matrix(batch.column(0), length))
            total += changed.T @ changed
        yield lines(dict(enumerate(total)))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, line in zip(batch.column(0).to_pylist(), matrix(batch.column(1), size), strict=True):
                total[at] = total[at] + line if at in total else line
        yield lines(total)

    found = vectors.mapInArrow(within, kind).repartition("at").mapInArrow(across, kind)
    return np.array([r.line for r in sorted(found.collect())]).reshape(size, size)


def fit(df: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Find up to `components` leading components of the different vectors of a column of array<long>.

    Vectors of another length than most are left out. None if there is no vector; a set without any
    variance has no components, and components without variance are left out.
    """
    ship_package(df.sparkSession)
    vectors = saved(df.select(F.col(f"`{vector_col}`").alias("vector")).dropna().distinct(), "different-vectors")
    length, rows = common_length(vectors, "vector")
    if not length:
        return None
    vectors = vectors.where(F.size("vector") == length)
    start = Whitening(rows, _sums(vectors, length), np.zeros((0, length)), np.zeros(0), 0.0, 0.0)
    covariance = _second_moments(vectors, length, start.centred, length) / rows
    variances, axes = leading_eigenpairs(covariance, components)
    found = Whitening(rows, start.sums, axes, variances, float(np.trace(covariance)), 0.0)
    if not len(axes):
        return found
    error = _second_moments(vectors, length, found.whitened, len(axes)) / rows - np.eye(len(axes))
    return Whitening(rows, start.sums, axes, variances, found.total_variance, float(np.abs(error).max()))


def whiten(df: DataFrame, vector_col: str, model: Whitening | None) -> DataFrame:
    """Add `whitened`, the vector's coordinates along the components, and `deviation`, its exact squared distance from
    the mean times the squared number of fitted vectors.

    Rows without a vector of the fitted length are left out, equal vectors get equal results, and
    without a model no row is left. Columns of `df` with the names of the results are replaced.
    """
    ship_package(df.sparkSession)
    length = len(model.sums) if model else -1
    names = [c for c in df.columns if c.lower() not in ("whitened", "deviation") or c == vector_col]
    base = df.select(F.col(f"`{vector_col}`").alias("_vector"), *[f"`{c}`" for c in names if c != vector_col]).where(F.size("_vector") == length)
    passed = base.schema.fields[1:]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in passed], "whitened array<double>, deviation long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(0), length)
            results = [pa.array(list(model.whitened(vectors)), pa.list_(pa.float64())), pa.array(model.deviations(vectors), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *results], names=[*[f.name for f in passed], "whitened", "deviation"])

    return base.mapInArrow(run, schema)
