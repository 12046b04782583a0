"""Score texts for toxicity with a gapped-subsequence string kernel and a support vector machine.

Two words are alike when they share subsequences of four letters that may skip one letter in
between, so an insult with an inserted or changed letter stays close to the plain one. The machine
sees a word through its kernel values with a set of landmark words (Nystroem approximation). Only
documents carry labels, so training first finds the words with subsequences that toxic documents
use far beyond chance, then fits the machine to tell those from words of clean documents. Because the
kernel is a sum over subsequences, the trained expansion folds into one weight per subsequence, and
whole texts are scored by table look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tunecast.llm.texts import labelled_sample, labelled_texts, slices, with_text_results

# Bounds of the training sample: documents of each label, characters of a document, words of each kind.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARS = 4000
SAMPLE_WORDS = 6000
LANDMARKS = 384
# A subsequence tells toxic texts if its excess there is so many standard deviations and so many times its share elsewhere.
CHANCE_LIMIT = 5.0
LEAST_LIFT = 4.0
THRESHOLD = 0.3

_BITS = 20
_SPACE = 32
# Which letters make a subsequence, and what a skipped letter costs.
_PATTERNS = (((0, 1, 2, 3), 1.0), ((0, 1, 2, 4), 0.5), ((0, 1, 3, 4), 0.5), ((0, 2, 3, 4), 0.5))
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# White space ends a word; other ASCII characters that are no letters are dropped, so "i.d-i" reads "idi".
_TABLE = bytes(b if 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256))
_DROPPED = bytes(b for b in range(33, 128) if not 97 <= b <= 122)


def _letters(text: str | None) -> bytes:
    return b" " + (text or "").lower().encode("utf-8", "surrogatepass").translate(_TABLE, _DROPPED) + b"  "


def _codes(data: np.ndarray):
    """For each pattern: its code at every place and whether it stays within one word and its borders; and word starts."""
    borders = np.flatnonzero(data == _SPACE)
    until = np.repeat(borders[1:], np.diff(borders))  # the next border after each place before the last one
    places = np.arange(len(until), dtype=until.dtype)
    room = until - places
    padded = np.concatenate((data, np.full(8, _SPACE, np.uint8))).astype(np.uint32)
    n = len(until)
    for offsets, weight in _PATTERNS:
        code = np.zeros(n, np.uint32)
        for k, o in enumerate(offsets):
            code += padded[o : o + n] * _MIX[k]
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        yield code >> np.uint32(32 - _BITS), room >= offsets[-1], weight


def word_scores(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the words in a byte text that begins with a space, and the machine's value for each."""
    borders = np.flatnonzero(data == _SPACE)
    starts = borders[:-1]
    if not len(starts):
        return starts, np.zeros(0, np.float32)
    total = norm = None
    for code, inside, weight in _codes(data):
        value = np.where(inside, table[code] * np.float32(weight), np.float32(0))
        count = np.where(inside, np.float32(weight * weight), np.float32(0))
        total = value if total is None else total + value
        norm = count if norm is None else norm + count
    sums, norms = np.add.reduceat(total, starts), np.add.reduceat(norm, starts)
    return starts, sums / np.sqrt(np.maximum(norms, 1e-6))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequence codes of words as (word number, code, normalised weight)."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    starts = np.flatnonzero(data == _SPACE)[:-1]
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(data) - 1)))
    found = [(owner[ok], code[ok], np.full(int(ok.sum()), weight)) for code, ok, weight in _codes(data)]
    rows, cols, values = (np.concatenate(x) for x in zip(*found, strict=True))
    norms = np.bincount(rows, weights=values**2, minlength=len(words))
    return rows, cols.astype(np.int64), values / np.sqrt(norms[rows])


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of words with landmarks."""
    lr, lc, lv = _features(landmarks)
    used, place = np.unique(lc, return_inverse=True)
    marks = np.zeros((len(used), len(landmarks)))
    np.add.at(marks, (place, lr), lv)
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 500):
        r, c, v = _features(words[at : at + 500])
        i = np.minimum(np.searchsorted(used, c), len(used) - 1)
        ok = used[i] == c
        block = np.zeros((min(500, len(words) - at), len(used)))
        np.add.at(block, (r[ok], i[ok]), v[ok])
        out[at : at + 500] = block @ marks
    return out


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the support vectors."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, the machine's offset, and how word values become a document's score."""

    table: np.ndarray
    offset: float
    logistic: np.ndarray

    def evidence(self, texts: list) -> np.ndarray:
        """Per text: the highest word value, the sum of suspicious ones, and the length, as inputs of the score."""
        out = np.zeros((len(texts), 3))
        for a, b in slices([t or "" for t in texts]):
            parts = [_letters(t) for t in texts[a:b]]
            starts, values = word_scores(np.frombuffer(b"".join(parts), np.uint8), self.table)
            values = values + self.offset
            first = np.searchsorted(starts, np.cumsum([0, *map(len, parts[:-1])]))
            top = np.maximum.reduceat(values, first)
            out[a:b, 0] = np.clip(top, -2, 2)
            out[a:b, 1] = np.log1p(np.add.reduceat(np.maximum(values, 0), first))
            out[a:b, 2] = np.log1p(np.diff(np.append(first, len(values)))) / 10
        return out

    def score(self, texts: list) -> np.ndarray:
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.logistic[:-1] + self.logistic[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, w = np.hstack((x, np.ones((len(x), 1)))), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (p - y) + 0.05 * w)
    return w


def _telling(words: list[list[bytes]], toxic: np.ndarray) -> np.ndarray:
    """Subsequences found in far more toxic texts than chance allows, and in few clean ones, as flags by code."""
    seen = np.zeros((2, 1 << _BITS))
    for at in range(0, len(words), 500):
        part = words[at : at + 500]
        if not any(part):
            continue
        rows, cols, _ = _features([w for own in part for w in own])
        owner = np.repeat(np.arange(len(part)), [len(own) for own in part])[rows]
        pairs = np.sort((owner << _BITS) | cols)
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        label = toxic[at + (pairs >> _BITS)]
        for k in (0, 1):
            seen[k] += np.bincount(pairs[label == k] & ((1 << _BITS) - 1), minlength=1 << _BITS)
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()], float)
    share, both = seen / n[:, None], seen.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n).sum())
    return ((share[1] - share[0]) / spread >= CHANCE_LIMIT) & (share[1] >= LEAST_LIFT * share[0])


def fit(texts: list[str], toxic: list[int], seed: int = 0) -> ToxicityModel:
    """Train on texts labelled 0 or 1; if nothing tells the labels apart, every score is the share of toxic texts."""
    y = np.array(toxic, int)
    rate = float(y.mean()) if len(y) else 0.0
    constant = ToxicityModel(np.zeros(1 << _BITS, np.float32), 0.0, np.array([0, 0, 0, np.log((rate + 1e-3) / (1 - rate + 1e-3))]))
    if rate in (0.0, 1.0):
        return constant
    rng = np.random.default_rng(seed)
    words = [sorted(set(_letters(t).split())) for t in texts]
    telling = _telling(words, y)
    found: dict[bytes, list[int]] = {}
    for label, own in zip(toxic, words, strict=True):
        for w in own:
            found.setdefault(w, [0, 0])[label] += 1
    every = sorted(found)
    counts = np.array([found[w] for w in every], float)
    marked = np.zeros(len(every), bool)
    for at in range(0, len(every), 20_000):
        rows, cols, _ = _features(every[at : at + 20_000])
        marked[at + rows[telling[cols]]] = True
    # Suspicious words are those with a telling subsequence that toxic texts use and clean ones hardly do.
    suspect = np.flatnonzero(marked & (counts[:, 1] / y.sum() > LEAST_LIFT * counts[:, 0] / (len(y) - y.sum())))
    clean = np.flatnonzero(counts[:, 0] > 0)
    if not len(suspect) or not len(clean):
        return constant
    near = np.intersect1d(clean, np.flatnonzero(marked))
    others = np.unique(np.concatenate((near[:SAMPLE_WORDS], rng.choice(clean, min(len(clean), SAMPLE_WORDS), replace=False))))
    others = np.setdiff1d(others, suspect)
    suspect = suspect[np.argsort(-counts[suspect, 1], kind="stable")][:SAMPLE_WORDS]
    chosen = [*suspect[: LANDMARKS * 3 // 4], *rng.permutation(others)[: LANDMARKS // 4]]
    landmarks = [every[i] for i in chosen]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    sample = np.concatenate((suspect, others))
    weight = np.concatenate((np.sqrt(counts[suspect, 1]), np.ones(len(others))))
    w = _fit_machine(_kernel([every[i] for i in sample], landmarks) @ root, np.where(np.arange(len(sample)) < len(suspect), 1.0, -1.0), weight)
    rows, cols, vals = _features(landmarks)
    table = np.bincount(cols, weights=vals * (root @ w[:-1])[rows], minlength=1 << _BITS).astype(np.float32)
    model = ToxicityModel(table, float(w[-1]), np.zeros(4))
    return ToxicityModel(table, float(w[-1]), _logistic(model.evidence(texts), y))


def fit_from_tables(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> ToxicityModel:
    """Train on a bounded sample: `SAMPLE_DOCUMENTS` rows of `labels` with 0 and as many with 1, chosen by a hash of
    the id, and of their texts those of at most `SAMPLE_CHARS` characters. Rows without a text or label are passed over."""
    wanted = labelled_sample(labels, id_col, label_col, SAMPLE_DOCUMENTS)
    rows = labelled_texts(documents, wanted, id_col, text_col, SAMPLE_CHARS)
    rows = [(t, int(v)) for t, v in rows if v in ("0", "1")]
    return fit([t for t, _ in rows], [v for _, v in rows])


def score_toxicity(df: DataFrame, text_col: str, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) to every row; null and empty texts get the score of a text without words."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_text_results(df, text_col, lambda: lambda texts: {"toxicity": shared.value.score(texts)}, "toxicity double")
