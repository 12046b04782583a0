"""Identify the language of texts with a string kernel over a blended spectrum of n-grams.

Two texts are alike when the same n-grams of one to four bytes are present in both. A text is
described by its kernel values with a set of landmark texts (Nystroem approximation), and one
ridge regression per language scores it against the rest. Batches of texts are scored with three
matrix products. A long text would hold nearly every n-gram in any language, so it is scored in
pieces that together cover it, and each language gets the mean of its values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.llm.texts import labelled_sample, labelled_texts, slices, with_text_results

# Bounds of the training sample: texts per language, characters of a text; and languages told apart.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 20_000
MAX_LANGUAGES = 200
# Longer texts are scored in pieces of at most so many characters.
PIECE_CHARS = 4000
LANDMARKS = 192
RIDGE = 1e-2
UNKNOWN = "und"

_BITS = 12
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Letters matter, not digits or signs: every other ASCII character becomes a space.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    """Whether any character of the text is a letter."""
    return bool(text) and any(map(str.isalpha, text))


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which of the hashed n-grams occur in it, scaled to length one."""
    parts = [b" " + " ".join(t.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).decode("utf-8", "surrogatepass").split()).encode("utf-8", "surrogatepass") + b"   " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(parts)) << _BITS, [len(p) for p in parts])
    flags = np.zeros(len(parts) << _BITS, np.float32)
    code = np.zeros(len(data), np.uint32)
    for n in range(4):
        code = code[: len(data) - n] + data[n:] * _MIX[n]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        # The texts lie end to end: only n-grams within one of them count.
        within = row[: len(mixed)] == row[n:]
        flags[(row[: len(mixed)] | (mixed >> np.uint32(32 - _BITS)))[within]] = 1
    flags = flags.reshape(len(parts), -1)
    return flags / np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts as presence rows, the map from kernel values to languages, and the languages."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: tuple[str, ...]

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; null texts and texts without a letter are unknown with score 0."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        if not self.languages:
            return names, scores
        pieces, owner = [], []
        for k, i in enumerate(known):
            size, n = len(texts[i]), -(-len(texts[i]) // PIECE_CHARS)
            pieces += [texts[i][size * j // n : size * (j + 1) // n] for j in range(n)]
            owner += [k] * n
        values = np.zeros((len(known), len(self.languages)))
        for a, b in slices(pieces):
            for at in range(a, b, 512):
                end = min(b, at + 512)
                np.add.at(values, owner[at:end], presence(pieces[at:end]) @ self.landmarks.T @ self.weights)
        values /= np.bincount(owner, minlength=len(known))[:, None]
        chance = np.exp(6 * (values - values.max(1, keepdims=True))) if known else values
        for i, own, total in zip(known, values, chance.sum(1), strict=True):
            # The last digits of a matrix product depend on its size, that is, on the other texts.
            names[i], scores[i] = self.languages[own.argmax()], round(1 / total, 6)
        return names, scores


def fit(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Kernel ridge regression, one language against the rest; without texts every prediction is unknown."""
    if not texts:
        return LanguageModel(np.zeros((0, 1 << _BITS), np.float32), np.zeros((0, 0), np.float32), ())
    names = tuple(sorted(set(languages)))
    label = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    share = max(1, LANDMARKS // len(names))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(label == k))[:share] for k in range(len(names))])
    rows = np.concatenate([presence(texts[a:b]) for a, b in slices(texts)])
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    x = rows @ marks.T @ root
    sizes = np.bincount(label, minlength=len(names))
    weight = (len(texts) / len(names) / sizes)[label][:, None]  # languages count alike, however many texts they have
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    w = np.linalg.solve(x.T @ (x * weight) + RIDGE * np.eye(x.shape[1]), x.T @ (target * weight))
    return LanguageModel(marks.astype(np.float32), (root @ w).astype(np.float32), names)


def fit_from_table(documents: DataFrame, id_col: str, text_col: str, lang_col: str) -> LanguageModel:
    """Train on a bounded sample: `SAMPLE_TEXTS` rows of each language, chosen by a hash of the id; a text of more than
    `SAMPLE_CHARS` characters gives a part of that length, and texts without a letter are passed over. Only the `MAX_LANGUAGES` most frequent languages are learned."""
    counts = documents.where(F.col(f"`{lang_col}`").isNotNull()).groupBy(F.col(f"`{lang_col}`").alias("name")).count()
    names = [r.name for r in counts.orderBy(F.desc("count"), "name").limit(MAX_LANGUAGES).collect()]
    share = max(1, min(SAMPLE_TEXTS, 10 * SAMPLE_TEXTS // max(1, len(names))))
    wanted = labelled_sample(documents.where(F.col(f"`{lang_col}`").isin(names)), id_col, lang_col, share)
    rows = [r for r in labelled_texts(documents, wanted, id_col, text_col, SAMPLE_CHARS, parts=True) if has_letter(r[0])]
    return fit([t for t, _ in rows], [v for _, v in rows])


def identify_language(df: DataFrame, text_col: str, model: LanguageModel) -> DataFrame:
    """Add language and language_score (0 to 1) to every row; texts without a letter are `und` with score 0.

    A text's result depends on nothing but the text, so repeated rows get equal ones. An empty table stays empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        def predict(texts: list) -> dict:
            names, scores = shared.value.predict(texts)
            return {"language": names, "language_score": scores}

        return predict

    return with_text_results(df, text_col, make, "language string, language_score double")
