"""Find credentials in texts: known forms by pattern, unknown ones by how random a token looks.

A long token is tested against the alphabet of the encoding it seems to use: are its symbols
uniform (chi-squared), do they alternate around the middle of the alphabet as often as chance has
it (runs), and is a symbol independent of the one before (serial correlation)? The three answers
become one chance, the token's randomness. It multiplies how much likelier the token is as random
symbols than as written text (by letters, pairs of letters and changes between kinds of characters).
Written text reaches a product of x with a chance of 1 / x at most, so this is a test against
written text, and the false discoveries of a document are held down on it, with longer tokens
given more weight.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame

from tunecast.llm.texts import with_text_results

ASSIGNED, ACCESS_KEY, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGNED, ACCESS_KEY, HEX, RANDOM)

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

# Alphabets of the encodings that tokens use, smallest first: a token belongs to the first that has all its symbols.
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "upper base36": _DIGITS + _UPPER,
    "lower base36": _DIGITS + _LOWER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "url base64": _UPPER + _LOWER + _DIGITS + "-_",
}
_PLACES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ALPHABETS.items()}
_ANY_SIGN = _DIGITS + _UPPER + _LOWER + "+/-_"

FALSE_DISCOVERIES = 0.001
RANDOM_LEVEL = 0.001  # tokens less random than this (counters, alphabets, repeated patterns) count for nothing

# Written text: how likely each letter is, and each letter after another one (a row per first letter), as
# -2 log2 of the share in base 36; and what follows lower case, upper case, digits and signs.
_LETTERS = "8daa6aba8fd8a88af887adedcf"
_PAIRS = (
    "db89bdbe9gd687dag676bbedcg 7eac5eee87f7dc8cg9ac7fgf7e 7fcd6df79g87cc5df9b6aeffeg 7dc93dfe6ffbec8ega9b8fffdg "
    "9e8899decge6a7cad677edd9cg 7fdc88ee4gg9dc5cf7aa8fffdg aedd4ec97gf9c8adg86b8dfffe 5fee3efe7gfcdc6egacacfgfeg "
    "bc9ba7bfdge8948bga67ebgdfc 9fce2efebgbded6cgcbc7gffeg 9fcb3dce7gf8e9bcfb7cbe8ffg 7eda56fe6gf8ec8dgc899fffaf "
    "5aec3efe9gfcac66gc9bafffeg 7f876b7eagcceb6dgd86acffdg caa8b9decgda95b9g5989cbfff 6fdc5dfd9gf7ec79g6b7adef9g "
    "dfedbefedfgbebcdfabc1ffffg 7ebb4d9e7gdca87dg898bdefag afbd3eda7gdcdc9afc759fefbg 7fcc5df56gfbdc8cg79a8fdfaf "
    "bbbc6bcfagf786c8g577dfgefg 4fee2efe7gfdccbegddceffffg 6edb6df65gfae97ef6acefdffg 8d5d7cfd8gfbddc7gcb4effbdf "
    "cdcc7cee9ggba994gb65debfef afee2dfc6ggbbb9egcccegffde "
)
_NEXT_KIND = np.array([[0.9, 0.03, 0.02, 0.05], [0.4, 0.5, 0.05, 0.05], [0.07, 0.03, 0.8, 0.1], [0.4, 0.15, 0.15, 0.3]])


def _text_model() -> tuple[np.ndarray, np.ndarray]:
    """The natural logarithm of each byte's chance at the start of written text and after each other byte."""
    def chances(row: str) -> np.ndarray:
        found = np.array([2.0 ** (-int(c, 36) / 2) for c in row])
        return found / found.sum()

    kind, alone = np.full(128, 3), np.full(128, 1 / 4)
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    alone[97:123] = alone[65:91] = chances(_LETTERS)
    alone[48:58] = 1 / 10
    after = np.tile(alone, (128, 1))
    for i, row in enumerate(_PAIRS.split()):
        for a in (97, 65):
            for b in (97, 65):
                after[a + i, b : b + 26] = chances(row)
    return np.log(alone / 4), np.log(after * _NEXT_KIND[kind[:, None], kind])


_FIRST, _AFTER = _text_model()


def _beyond(z: float) -> float:
    """Chance that a standard normal value exceeds z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def _places(token: str) -> dict[str, int] | None:
    """The symbols' places in the smallest alphabet that has them all: the encoding the token seems to use."""
    return next((p for p in _PLACES.values() if all(c in p for c in token)), None)


def randomness(token: str) -> float:
    """Chance that random symbols of the token's alphabet are at least as irregular, by all three tests (Fisher's method)."""
    places = _places(token)
    if places is None:
        return 0.0
    n, size = len(token), len(places)
    at = np.array([places[c] for c in token], float)
    counts = np.bincount(at.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    uniform = _beyond((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    high = at >= size / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return 0.0
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _beyond(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    centred = at - at.mean()
    serial = 2 * _beyond(abs(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))) * math.sqrt(n))
    total = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return math.exp(-total) * (1 + total + total**2 / 2)


def _as_text(token: str) -> float:
    """Logarithm of the token's likelihood as written text over that as random symbols of its alphabet."""
    at = np.frombuffer(token.encode(), np.uint8)
    text = _FIRST[at[0]] + _AFTER[at[:-1], at[1:]].sum()
    return float(text) + len(token) * math.log(len(_places(token) or _ANY_SIGN))


def text_chance(token: str) -> float:
    """Bound on the chance that written text looks as random as this token, by the tests and its letters together."""
    like_text = _as_text(token)
    if like_text >= 0:  # the tests can only lower the evidence for random symbols
        return 1.0
    random = randomness(token)
    return 1.0 if random < RANDOM_LEVEL else min(1.0, math.exp(like_text) / random)


def random_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of tokens that look generated, at the document's false discovery rate."""
    found = [m.span() for m in _TOKEN.finditer(text)]
    if not found:
        return []
    mean = sum(b - a for a, b in found) / len(found)
    ranked = sorted((text_chance(text[a:b]) * mean / (b - a), a, b) for a, b in found)
    last = max((i for i, (p, *_) in enumerate(ranked, 1) if p <= FALSE_DISCOVERIES * i / len(found)), default=0)
    return sorted((a, b) for _, a, b in ranked[:last])


def find(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind in KINDS) of every secret, by start and kind; ends are exclusive."""
    if not text:
        return []
    spans = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in _HEX.finditer(text)]
    known = [s[:2] for s in spans]
    spans += [(a, b, 3) for a, b in random_tokens(text) if not any(a < d and c < b for c, d in known)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def redact(text: str | None, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str | None:
    """The text with every stretch covered by spans replaced by the mask."""
    if not spans:
        return text
    out, done, masked = [], 0, -1
    for start, end, _ in sorted(spans):
        if start > masked:
            out += [text[done:start], mask]
        done = masked = max(masked, end)
    return "".join([*out, text[done:]])


def scan_secrets(df: DataFrame, text_col: str) -> DataFrame:
    """Add secrets (array of kind, start and end in code points) and redacted_text to the rows of `df`.

    Null and empty texts have no secrets and stay as they are. Each row is judged by itself, so
    repeated rows have equal results.
    """

    def make():
        def scan(batch: list) -> dict:
            found = [find(text) for text in batch]
            return {
                "secrets": [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in found],
                "redacted_text": [redact(text, spans) for text, spans in zip(batch, found, strict=True)],
            }

        return scan

    return with_text_results(df, text_col, make, "secrets array<struct<kind:string,start:int,end:int>>, redacted_text string")
