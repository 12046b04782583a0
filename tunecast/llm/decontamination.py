"""Find and remove passages of benchmark items in training texts.

The items' words go into one generalised suffix automaton. A document's words are streamed
through it, which gives at each word the length of the longest match that ends there, in time
that does not depend on the number of items.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.tables import saved
from tunecast.llm.texts import LETTERS_AND_DIGITS, with_text_results

WINDOW = 10
# Bytes of item texts in one automaton, which every worker holds: it takes about 200 times as much memory.
BLOCK_BYTES = 1_500_000
RESULTS = {"n_words": "long", "hit_spans": "array<array<int>>", "hit_items": "array<string>", "clean_text": "string"}
_INPUT, _SOURCE = "_text_and_results", "_source_text"

# The same words as `words_of` finds, as a pattern over the text itself.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS_AND_DIGITS).split()


class ItemAutomaton:
    """Generalised suffix automaton over word sequences, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, list[tuple[int, str]]] = {}
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for name, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                state = 0
                for word in words[i : i + size]:
                    state = self.next[state][word]
                ends.setdefault(state, []).append((size, name))
        # What ends in a state also ends in every state whose strings have it as a suffix.
        self.found: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = ends.get(state, ())
            self.found[state] = self.found[self.link[state]] if not own else tuple({*self.found[self.link[state]], *own})

    def _add(self, length: int, arrows: dict[bytes, int], link: int) -> int:
        self.next.append(arrows)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The part of `target` no longer than a step from `state`, as a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Runs [from, to) of words inside item windows, and the items that have such a window."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        arrows, link, length, found = self.next, self.link, self.length, self.found
        state = size = 0
        for i, word in enumerate(words):
            step = arrows[state].get(word)
            while step is None and state:
                state = link[state]
                size = length[state]
                step = arrows[state].get(word)
            if step is None:
                continue
            state, size = step, size + 1
            if found[state]:
                fit = [(n, name) for n, name in found[state] if n <= size]
                if fit:
                    items.update(name for _, name in fit)
                    start = i + 1 - max(n for n, _ in fit)
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, sorted(items)


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each span."""
    at = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for first, last in spans:
        out.append(text[done : at[first][0]])
        done = at[last - 1][1]
    return "".join([*out, text[done:]])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan_for(df: DataFrame, text_col: str, items: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """Add the passages of some items to the results that the rows have so far, if any."""
    again = "hit_spans" in df.columns
    shared = df.sparkSession.sparkContext.broadcast(items)

    def make():
        automaton = ItemAutomaton(shared.value, window)

        def scan(batch: list) -> dict:
            out: dict = {name: [] for name in RESULTS}
            for row in batch:
                text = row["text"] if again else row
                words = words_of(text)
                spans, hit = automaton.scan(words)
                if again and row["items"]:
                    spans, hit = _merged([*spans, *map(tuple, row["spans"])]), sorted({*hit, *row["items"]})
                for values, value in zip(out.values(), (len(words), [list(s) for s in spans], hit, _without(text, spans) if spans else text), strict=True):
                    values.append(value)
            return out

        return scan

    results = ", ".join(f"{n} {t}" for n, t in RESULTS.items())
    if not again:
        return with_text_results(df, text_col, make, results)
    joined = df.withColumn(_INPUT, F.struct(F.col(f"`{text_col}`").alias("text"), F.col("hit_spans").alias("spans"), F.col("hit_items").alias("items")))
    return with_text_results(joined, _INPUT, make, results).drop(_INPUT)


def decontaminate(df: DataFrame, text_col: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW) -> DataFrame:
    """Report and cut item passages of `window` words or more.

    An item with fewer words counts when it occurs whole; items and texts that are null or have
    no word match nothing, and items with equal ids count as one. Adds to the columns of `df`:
    n_words, hit_spans (array of from/to word numbers), hit_items (sorted item ids as text) and
    clean_text (the text without the hit passages; null stays null).

    Any amount of items is taken: those of more than `BLOCK_BYTES` are dealt into blocks, and the
    texts are gone through once per block, so a worker holds the automaton of one block.
    """
    texts = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text"))
    texts = texts.where("text is not null and item is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    # The text may have the name of a result, which would replace it.
    found = df.withColumn(_SOURCE, F.col(f"`{text_col}`")) if text_col.lower() in RESULTS else df
    source = _SOURCE if text_col.lower() in RESULTS else text_col
    found = found.drop(*[c for c in df.columns if c.lower() in RESULTS])
    for number in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number)
        found = _scan_for(found, source, [(r.item, words_of(r.text)) for r in block.collect()], window)
        if number + 1 < blocks:
            found = saved(found, "decontaminated")
    return found.drop(_SOURCE)
