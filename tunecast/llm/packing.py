"""Pack tokenised documents into training sequences under several limits at once.

Each sequence is a bin with three capacities: tokens, segments (pieces of documents) and
loss-bearing tokens. The next piece of a sequence is the one whose sizes have the largest dot
product with what is left of the capacities; when nothing fits whole, a document is cut to fill
the rest exactly. Packing runs inside the tasks that read the documents: nothing is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tunecast.llm.shipping import ship_package

MAX_TOKENS = 2048
# As many pieces as tokens: very short documents fill a sequence too. Callers whose attention masks allow fewer pass their own limit.
MAX_SEGMENTS = 2048
END_ID = 1
# Distinct words whose ids a Python worker remembers (about 200 bytes each) before it starts afresh.
CACHED_WORDS = 700_000

_encoders: dict[int, WordEncoder] = {}


def default_tokenizer() -> str:
    """The lower-case word BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a printable character: itself, or the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


class WordEncoder:
    """Token ids of texts for a BPE tokenizer that never joins across white space.

    Equal words have equal ids, so each distinct word is encoded once and looked up afterwards.
    """

    _parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    _odd_space = regex.compile(r"[\x1c-\x1f]")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(written)], "<u4").tobytes()
            self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if "<|" in word or (word.isascii() and not word.isprintable()):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if word.isascii():
            lower = word.lower()
        else:  # letter by letter: str.lower() looks at a sigma's neighbours, the tokenizer does not
            lower = "".join([c.lower() for c in unicodedata.normalize("NFC", word)])
        return b"".join([self._part(p) for p in self._parts.findall(lower)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if self._odd_space.search(text):  # split() cuts there, the tokenizer does not
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, out = self.words, []
        if len(known) > CACHED_WORDS:
            known.clear()
            self.parts.clear()
        for word in text.split():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word(word)
            out.append(ids)
        return b"".join(out)


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


class SequencePacker:
    """Fills sequences from a pool of (document, ids, loss start) items; the pool outlives a batch."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int):
        self.limits = (max_tokens, max_segments, max_loss)
        self.documents: list[tuple] = []  # (id, ids as bytes, tokens before the first loss-bearing one)
        self.start = self.size = self.free = np.zeros(0, np.int64)
        self.sequences = 0

    def add(self, documents: list[tuple]) -> None:
        alive = np.flatnonzero(self.size > 0)
        self.documents = [self.documents[i] for i in alive] + documents
        more = np.array([len(ids) // 4 for _, ids, _ in documents], np.int64)
        self.start = np.concatenate((self.start[alive], np.zeros(len(documents), np.int64)))
        self.size = np.concatenate((self.size[alive], more))
        self.free = np.concatenate((self.free[alive], np.minimum(more, np.array([f for *_, f in documents], np.int64))))

    def _cut(self, i: int, tokens: int, loss: int) -> int:
        """The longest prefix of item i within what is left of a sequence."""
        return int(min(self.size[i], tokens, self.free[i] + loss))

    def _one(self, capacity: int) -> Iterator[tuple]:
        limit = (capacity, self.limits[1], self.limits[2])
        tokens, segments, loss = limit
        offset = 0
        while tokens > 0 and segments > 0:
            bearing = self.size - self.free
            fits = (self.size > 0) & (self.size <= tokens) & (bearing <= loss)
            if offset == 0 and self.size.max() >= tokens:
                i = int(self.size.argmax())
            elif fits.any():
                dot = self.size * (tokens / limit[0] ** 2) + bearing * (loss / limit[2] ** 2) + segments / limit[1] ** 2
                i = int(np.where(fits, dot, -1.0).argmax())
            else:
                i = int(np.where(self.free + loss > 0, self.size, 0).argmax())
            n = self._cut(i, tokens, loss)
            if n == 0:
                break
            doc, ids, _ = self.documents[i]
            at = int(self.start[i])
            yield doc, at, n, len(ids) // 4, self.sequences, offset, ids[4 * at : 4 * (at + n)]
            loss -= max(0, n - int(self.free[i]))
            self.start[i] += n
            self.size[i] -= n
            self.free[i] = max(0, self.free[i] - n)
            offset, tokens, segments = offset + n, tokens - n, segments - 1
        self.sequences += 1

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Full sequences; with `last` also the rest, in sequences of falling powers of two, which need no padding."""
        left = int(self.size.sum())
        while left >= self.limits[0] or (last and left > 0):
            for piece in self._one(min(self.limits[0], 1 << (left.bit_length() - 1))):
                left -= piece[2]
                yield piece


def pack(df: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, prompt_col: str | None = None,
         max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss: int | None = None) -> DataFrame:
    """Pieces of documents placed in sequences of at most `max_tokens` tokens.

    A document is its tokens and an end token; a null text counts as empty, so it is one end
    token. Every token lies in exactly one piece. `prompt_col` may name a column with the number
    of leading tokens that bear no loss (null: none). Repeated ids are separate documents, and an
    empty table gives no pieces. Returns the id column, start, length, doc_tokens, sequence_id,
    offset and ids (little-endian unsigned 32-bit).
    """
    ship_package(df.sparkSession)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    columns = [F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("_text")]
    columns.append((F.col(f"`{prompt_col}`") if prompt_col else F.lit(0)).cast("long").alias("_prompt"))
    source = df.select(*columns)
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([source.schema[0], *[StructField(n, LongType()) for n in names]]).add("ids", "binary")
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(definition.value), SequencePacker(*limits)
        base, kind = TaskContext.get().partitionId() << 36, None

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, length, total, sequence, offset, ids = zip(*pieces, strict=True)
            arrays = [pa.array(doc, type=kind), *[pa.array(x, pa.int64()) for x in (start, length, total)]]
            arrays += [pa.array([base + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=[id_col, *names, "ids"])

        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = zip(*[part.column(k).to_pylist() for k in range(3)], strict=True)
                packer.add([(doc, encoder.encode(text or "") + end, max(0, free or 0)) for doc, text, free in rows])
                if pieces := list(packer.pack()):
                    yield batch_of(pieces)
        if pieces := list(packer.pack(last=True)):
            yield batch_of(pieces)

    return source.mapInArrow(run, schema)
