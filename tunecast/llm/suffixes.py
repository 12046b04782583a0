"""Enhanced suffix array of a set of strings, and the maximal repeats in its interval tree."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffixes of several strings in order, with the length of the prefix that neighbours share.

    Only suffixes of at least `least` bytes are kept. Ranks of prefixes of 8, 16, 32, ... bytes come
    from sorting pairs of ranks of half the length; the same ranks give the shared lengths.
    """

    def __init__(self, strings: list[bytes], least: int):
        sizes = np.array([len(s) for s in strings], np.int64)
        self.text = np.frombuffer(b"".join(strings), np.uint8)
        self.string = np.repeat(np.arange(len(strings), dtype=np.int32), sizes)
        self.first = np.concatenate(([0], np.cumsum(sizes)))[:-1]
        left = (np.repeat(self.first + sizes, sizes) - np.arange(len(self.text))).astype(np.int32)  # bytes to the string's end
        padded = np.concatenate((self.text, np.zeros(8, np.uint8))).astype(np.uint64)
        words = np.zeros(len(self.text), np.uint64)
        for k in range(8):
            words = (words << np.uint64(8)) | np.where(left > k, padded[k : k + len(words)], np.uint64(0))
        # Beyond a string's end everything is zero; the bytes left tell a real zero from the end.
        ranks, size = [self._dense(words, np.minimum(left, 8))], 8
        longest = int(sizes.max(initial=0))
        while size < longest:
            last = ranks[-1]
            later = np.zeros(len(last), np.int64)
            later[: len(last) - size] = np.where(left[: len(last) - size] > size, last[size:] + 1, 0)
            ranks.append(self._dense((last.astype(np.uint64) << np.uint64(32)) | later.astype(np.uint64)))
            size *= 2
        kept = np.flatnonzero(left >= least)
        self.order = kept[np.argsort(ranks[-1][kept], kind="stable")]
        self.shared = self._shared(ranks, words, left)

    @staticmethod
    def _dense(keys: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
        """The rank of each key among the distinct ones."""
        order = np.argsort(keys) if second is None else np.lexsort((second, keys))
        ordered = keys[order]
        new = ordered[1:] != ordered[:-1]
        if second is not None:
            new |= second[order][1:] != second[order][:-1]
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.concatenate(([0], np.cumsum(new)))[: len(keys)]
        return ranks

    def _shared(self, ranks: list[np.ndarray], words: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each suffix and the one before it in order; 0 for the first."""
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        limit = np.minimum(left[a], left[b])
        length, last = np.zeros(len(a), np.int64), len(self.text) - 1
        for level in range(len(ranks) - 1, -1, -1):
            open_ = length < limit
            x, y = np.minimum(a + length, last), np.minimum(b + length, last)
            length = np.where(open_ & (ranks[level][x] == ranks[level][y]), length + (8 << level), length)
        x, y = np.minimum(a + length, last), np.minimum(b + length, last)
        differ = words[x] ^ words[y]
        same = np.zeros(len(a), np.int64)
        for k in range(1, 8):
            same += differ >> np.uint64(64 - 8 * k) == 0
        return np.concatenate(([0], np.minimum(length + same, limit)))[: len(self.order)]

    def maximal_repeats(self, least: int) -> list[tuple[int, int, int]]:
        """(length, from, to) for each interval of the order whose suffixes share `least` bytes or more and whose
        occurrences can't all be extended to the left: they follow different bytes, or one begins its string."""
        n = len(self.order)
        at_start = self.order == self.first[self.string[self.order]] if n else np.zeros(0, bool)
        before = np.where(at_start, -1, self.text[np.maximum(self.order - 1, 0)].astype(np.int64)) if n else at_start
        diverse = np.concatenate(([False], (before[1:] != before[:-1]) | (before[1:] < 0)))[:n]
        changes = np.cumsum(diverse)
        alike = np.concatenate((self.shared >= least, [False]))
        edges = np.flatnonzero(alike[1:] != alike[:-1])  # alike[0] is False
        found: list[tuple[int, int, int]] = []
        for first, last in zip(edges[::2], edges[1::2], strict=True):
            if changes[last] == changes[first]:  # one longer repeat to the left holds them all
                continue
            stack = [(0, int(first))]
            for i, shared in enumerate([*self.shared[first + 1 : last + 1].tolist(), 0], int(first) + 1):
                begin = i - 1
                while stack[-1][0] > shared:
                    length, begin = stack.pop()
                    if changes[i - 1] > changes[begin]:
                        found.append((length, begin, i))
                if stack[-1][0] < shared:
                    stack.append((shared, begin))
        return found
