"""Remove passages that occur more than once in a collection of documents.

Every 200-byte window belongs to the block around its anchor, the 80-byte string with the smallest
hash in it, so equal windows lie in blocks with equal anchors. Blocks whose anchor occurs once are
done. The distinct ones among the others are gathered by anchor, and an enhanced suffix array of each
group gives its maximal repeats with all their occurrences. A block found in several places is held
once, with its number of places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.shingles import mix
from tunecast.llm.shipping import ship_package
from tunecast.llm.suffixes import SuffixArray
from tunecast.llm.tables import saved
from tunecast.llm.texts import slices

LENGTH = 200
ANCHOR = 80
# Bytes of blocks that one suffix array takes, and distinct blocks of an anchor up to which it is used: the windows of
# anchors with more surroundings are counted by their digests, which spreads them over all tasks.
ARRAY_BYTES = 1_000_000
GROUP_BLOCKS = 3000

_LEVELS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB)]
_PLACE_BITS = 24


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 80 bytes from each place on: lengths 1, 2, 4, ... 64 by doubling, then 64 and 16 joined."""
    now, size, sixteen = mix(data.astype(np.uint64) + np.uint64(1)), 1, None
    for factor in _LEVELS[:6]:
        now = now[: len(now) - size] * factor + now[size:]
        size *= 2
        if size == 16:
            sixteen = now
    return mix(now[: len(data) - ANCHOR + 1] * _LEVELS[6] + sixteen[64:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of `width`, from running minima within strips of that width."""
    n = len(values) - width + 1
    strips = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    strips[: len(values)] = values
    strips = strips.reshape(-1, width)
    ahead = np.minimum.accumulate(strips, axis=1).ravel()
    behind = np.minimum.accumulate(strips[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def blocks_of(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The blocks of some texts: number of the text, first byte, number of windows, anchor hash, hash of the block."""
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _anchor_hashes(data)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    places = np.arange(len(hashes), dtype=np.uint64)
    anchor = (_smallest((hashes & ~low) | (places & low), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= ends[owner]
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])))
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(anchor)))
    start, count = start[whole[start]], count[whole[start]]
    text = owner[start]
    whole_hash = xxhash.xxh3_64_intdigest
    blocks = [whole_hash(joined[a:b]) for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), strict=True)]
    return text, start - (ends - sizes)[text], count, hashes[anchor[start]].view(np.int64), np.array(blocks, np.uint64).view(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in portions that blocks_of can take; a very long text comes in parts that overlap by all but one byte of a window."""
    most = 1 << (_PLACE_BITS - 2)
    parts = [(i, at, t[at : at + most]) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - LENGTH + 1), most - LENGTH + 1)]
    for a, b in slices([p for *_, p in parts], most // 2):
        numbers, offsets, portion = zip(*parts[a:b], strict=True)
        yield list(numbers), list(offsets), list(portion)


def _blocks(source: DataFrame) -> DataFrame:
    """One row per block: where it is (key, version, place), how many windows it has, and its hashes."""
    key = source.schema["key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, offsets, portion in _pieces(batch.column("data").to_pylist()):
                text, start, count, anchor, block = blocks_of(portion)
                rows = pa.array(np.array(numbers)[text] if len(text) else text)
                place = start + np.array(offsets)[text] if len(text) else start
                columns = [batch.column("key").take(rows), batch.column("version").take(rows), *map(pa.array, (place, count, anchor, block))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "version", "place", "windows", "anchor", "block"])

    kind = key.dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, version long, place long, windows long, anchor long, block long")


def _strings(source: DataFrame, distinct: DataFrame) -> DataFrame:
    """The bytes of one place of each distinct block."""
    wanted = distinct.groupBy("at.key", "at.version").agg(F.collect_list(F.struct("anchor", "block", "places", "windows", "at.place")).alias("blocks"))
    found = source.join(wanted, source.key.eqNullSafe(wanted.key) & (source.version == wanted.version)).select("data", F.explode("blocks").alias("b"))
    text = F.substring("data", (F.col("b.place") + 1).cast("int"), (F.col("b.windows") + LENGTH - 1).cast("int"))
    # Rows with equal ids and texts would bring the same block more than once.
    return found.select("b.anchor", "b.block", "b.places", "b.windows", text.alias("string"))


def covered(strings: list[bytes], places: list[int]) -> list[list[dict]]:
    """Per string, the parts [start, end) in repeats of 200 bytes or more; a string with several places is one itself."""
    array = SuffixArray(strings, LENGTH)
    longest = np.zeros(len(array.text), np.int64)  # of the repeats that begin at each byte
    longest[array.first[np.array(places) > 1]] = np.array([len(s) for s in strings])[np.array(places) > 1]
    for length, first, last in array.maximal_repeats(LENGTH):
        at = array.order[first:last]
        longest[at] = np.maximum(longest[at], length)
    out: list[list[dict]] = [[] for _ in strings]
    for at in np.flatnonzero(longest).tolist():
        number = int(array.string[at])
        start = at - int(array.first[number])
        end, spans = start + int(longest[at]), out[number]
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return out


def _by_suffix_array(strings: DataFrame) -> DataFrame:
    """(anchor, block, spans) from suffix arrays over whole groups of blocks with equal anchors."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        anchor, block, places, string = zip(*rows, strict=True)
        spans = pa.array(covered(list(string), list(places)), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(block, pa.int64()), spans], names=["anchor", "block", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "block", "places", "string")], strict=True):
                if size > ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield solve(rows)

    ordered = strings.select("anchor", "block", "places", "string").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor long, block long, spans array<struct<start:long,end:long>>")


def _by_digest(strings: DataFrame) -> DataFrame:
    """(anchor, block, spans) for anchors with very many surroundings, from counts of equal windows."""
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("at")
    windows = strings.select("anchor", "block", "places", "string", at)
    windows = windows.select("anchor", "block", "places", "at", F.md5(F.substring("string", (F.col("at") + 1).cast("int"), F.lit(LENGTH))).alias("digest"))
    often = windows.groupBy("anchor", "digest").agg(F.sum("places").alias("n")).where("n > 1").select("anchor", "digest")
    spans = F.array_sort(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end"))))
    return windows.join(often, ["anchor", "digest"]).groupBy("anchor", "block").agg(spans.alias("spans"))


def _cut(source: DataFrame, spans: DataFrame, id_col: str) -> DataFrame:
    """Each document without its spans."""
    joined = source.join(spans.withColumnRenamed("key", "k").withColumnRenamed("version", "v"), F.col("key").eqNullSafe(F.col("k")) & (F.col("version") == F.col("v")), "left")
    joined = joined.select("key", "data", F.flatten("spans").alias("found"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for data, found in zip(batch.column("data").to_pylist(), batch.column("found").to_pylist(), strict=True):
                spans, left, done = [], [], 0
                for s in sorted(found or [], key=lambda s: s["start"]):
                    if spans and s["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                    else:
                        spans.append(dict(s))
                for s in spans:
                    left.append(data[done : s["start"]])
                    done = s["end"]
                merged.append(spans)
                kept.append(b"".join([*left, data[done:]]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(merged, kind), pa.array(kept, pa.binary())], names=[id_col, "spans", "kept"])

    return joined.mapInArrow(run, f"`{id_col}` {source.schema['key'].dataType.simpleString()}, spans array<struct<start:long,end:long>>, kept binary")


def remove_repeats(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Cut every byte that lies in a 200-byte string which also starts elsewhere, in the same text or another.

    Texts are UTF-8 bytes; a null text is empty, and texts below 200 bytes have no repeats. Repeats
    are judged on the whole input, so all copies are cut, the first too; rows with equal ids and
    texts are copies of each other. Returns id_col, spans (the maximal removed runs of bytes) and
    kept (the remaining bytes).
    """
    ship_package(df.sparkSession)
    data = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    source = df.select(F.col(f"`{id_col}`").alias("key"), data.alias("data")).withColumn("version", F.xxhash64("data"))
    blocks = _blocks(source)
    # Stored first: only then can the join split an anchor that very many blocks share.
    alike = (F.min("block") == F.max("block")).alias("alike")
    shared = saved(blocks.groupBy("anchor").agg(F.count("*").alias("n"), alike).where("n > 1").select("anchor", "alike"), "repeat-anchors")
    members = saved(blocks.join(shared, "anchor"), "repeat-blocks")
    # An anchor with one surrounding is repeated with all of it; only different ones need to be compared.
    distinct = members.where("not alike").groupBy("anchor", "block").agg(F.count("*").alias("places"), F.first("windows").alias("windows"), F.min(F.struct("key", "version", "place")).alias("at"))
    strings = saved(_strings(source, distinct).dropDuplicates(["anchor", "block"]), "repeat-strings")
    crowded = saved(strings.groupBy("anchor").count().where(F.col("count") > GROUP_BLOCKS).select("anchor"), "repeat-crowded")
    found = _by_suffix_array(strings.join(crowded, "anchor", "left_anti"))
    if not crowded.isEmpty():
        found = found.unionByName(_by_digest(strings.join(crowded, "anchor")))
    found = saved(found.where(F.size("spans") > 0), "repeat-spans")
    moved = F.transform("spans", lambda s: F.struct((s.start + F.col("place")).alias("start"), (s.end + F.col("place")).alias("end")))
    whole = F.array(F.struct(F.col("place").alias("start"), (F.col("place") + F.col("windows") + LENGTH - 1).alias("end")))
    parts = members.where("not alike").join(found, ["anchor", "block"]).select("key", "version", moved.alias("spans"))
    parts = parts.unionByName(members.where("alike").select("key", "version", whole.alias("spans")))
    spans = parts.groupBy("key", "version").agg(F.collect_list("spans").alias("spans"))
    return _cut(source, spans, id_col)
