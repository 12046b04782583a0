"""Words of a text and their shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from tunecast.llm.texts import LOWER_ASCII

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None, table: bytes = LOWER_ASCII) -> np.ndarray:
    """Hashes of the words between white space (space and \\x09-\\x0D), after mapping the text's bytes by a table."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(table).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words; a shorter text is one run; no words, none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _STEP + mix(words[k : k + n])
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of `size` words, sorted."""
    found = np.sort(runs_of(word_hashes(text), size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
