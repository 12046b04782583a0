"""Running a function over a text column in Arrow batches, and the small text helpers that operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunecast.llm.shipping import ship_package

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

# Lower-case A-Z and keep everything else; `bytes.split()` then cuts at space and \x09-\x0D.
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)

# Lower-case A-Z, keep a-z, digits and all bytes of other scripts, and let everything else separate words.
LETTERS_AND_DIGITS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Characters of text handled at a time by array code, so that memory does not follow the batch size.
SLICE_CHARS = 1_000_000


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs [from, to) of about `limit` characters; every run has a text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_text_results(df: DataFrame, text_col: str, make: Callable[[], Callable[[list], dict]], results: str) -> DataFrame:
    """Add the columns that a function computes from each text.

    `make` runs once per task and returns the function, which takes a list of texts (None for
    null) and returns one list or array per result column. `results` declares those columns as
    "name type, ...". A column of `df` that has the name of a result is replaced by it.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(results)
    taken = {name.lower() for name in added.names}
    if text_col.lower() in taken:
        kept = df.columns
    else:
        kept = [c for c in df.columns if c.lower() not in taken]
    base = df.select(*[f"`{c}`" for c in kept])
    passed = [f for f in base.schema.fields if f.name.lower() not in taken]
    schema = StructType([*passed, *added.fields])
    kinds = [to_arrow_type(f.dataType) for f in added.fields]
    names, new_names = [f.name for f in passed], added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            found = compute(batch.column(text_col).to_pylist())
            arrays = [batch.column(n) for n in names]
            arrays += [pa.array(found[n], type=k) for n, k in zip(new_names, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *new_names])

    return base.mapInArrow(run, schema)


def labelled_sample(df: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """(id, label as text) of at most `limit` rows of each label, the first by a hash of the id."""
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label")).dropna()
    # First the best of each of 64 parts of a label, then the best of those: no task sees a whole label.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64)))
    for keys in (["label", "part"], ["label"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= limit).drop("place")
    return rows.drop("part")


def labelled_texts(df: DataFrame, sample: DataFrame, id_col: str, text_col: str, chars: int, parts: bool = False) -> list[tuple[str, str]]:
    """The texts of a bounded sample, with their labels, in a fixed order; empty texts are left out.

    Texts of more than `chars` characters are left out too, or with `parts` give so many from their middle.
    """
    texts = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    if parts:
        middle = F.greatest((F.length("text") - chars) / 2, F.lit(0)).cast("int") + 1
        texts = texts.withColumn("text", F.substring("text", middle, F.lit(chars)))
    texts = texts.where(F.length("text").between(1, chars))
    found = texts.join(F.broadcast(sample), "id").select("id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(found, key=lambda r: (str(r.id), r.text, r.label))]
