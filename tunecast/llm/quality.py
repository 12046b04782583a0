"""Judge the quality of texts with a cascade of rules, written in Spark's own expressions.

The verdict does not depend on the order of the rules, but the work does: a text that fails a rule
is not looked at by the next. The rules' costs and rejections are measured on a sample, and those
that reject most for their cost go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.tables import saved

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
SAMPLE_ROWS = 2000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words(text: Column) -> Column:
    """The words of a text: everything between white space."""
    return F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")


def word_chars(text: Column) -> Column:
    """Characters of the text outside white space."""
    return F.length(F.translate(text, SPACES, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur more than once, from the windows' hashes in text order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, k: F.get(ranked, k - 1).h.eqNullSafe(x.h) | F.get(ranked, k + 1).h.eqNullSafe(x.h))
        return F.array_sort(F.transform(twice, lambda x: x.i))

    def total(starts: Column) -> Column:
        parts = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(parts, F.lit(0), lambda n, part: n + part)

    return _let(_let(placed, again), total)


def repeated_words(found: Column) -> Column:
    """Words in runs of eight words that the text has twice or more, the first included."""
    last = F.size(found) - WINDOW

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))

    return F.when(last > 0, _let(F.transform(found, lambda w: F.xxhash64(w)), count)).otherwise(0)


# What makes a text unfit, from its text and number of words; each rule can be judged without the others.
RULES: dict[str, Callable[[Column, Column], Column]] = {
    "many symbols": lambda text, n: _count(text, SYMBOLS) > 0.3 * n,
    "odd word length": lambda text, n: ~word_chars(text).between(2 * n, 20 * n),
    "repeated lines": lambda text, n: repeated_lines(text) > 0.3 * F.size(F.split(text, "\n")),
    "shouting": lambda text, n: F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.5 * F.length(text),
    "mostly digits": lambda text, n: _count(text, "0123456789") > 0.3 * F.length(text),
}


def measure(text_col: str, count_col: str, sample: DataFrame) -> list[tuple[str, float, float]]:
    """(rule, seconds, share rejected) of every rule on a stored sample."""
    rows, found = max(1, sample.count()), []
    for name, rule in RULES.items():
        start = time.perf_counter()
        rejected = sample.where(rule(F.col(text_col), F.col(count_col))).count()
        found.append((name, time.perf_counter() - start, rejected / rows))
    return found


def ordered_rules(measured: list[tuple[str, float, float]]) -> list[str]:
    """Rules by rejections per second, best first; ties by name."""
    return [name for name, *_ in sorted(measured, key=lambda m: (-m[2] / max(m[1], 1e-6), m[0]))]


def judge(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Measures and verdict of every text.

    Returns the id column, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (fewer than 20 words, or over 30 % of them in repeated runs) and kept (neither base_failed nor
    rejected by a rule). Null texts count as empty, and so fail. Repeated rows are judged alike.
    """
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).withColumn("n", F.size(words(F.col("text"))))
    order = ordered_rules(measure("text", "n", saved(sample.where("n > 0"), "quality-sample")))
    text, n = F.col("text"), F.col("n_words")
    measures = _let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    found = rows.withColumn("m", measures).select(
        "id", "text", "m.n_words", word_chars(text).cast("long").alias("word_chars"), _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"), "m.n_repeat_words")
    failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    kept = F.when(failed, False)
    for name in order:  # CASE stops at the first rule that rejects
        kept = kept.when(RULES[name](text, n), False)
    return found.withColumn("base_failed", failed).withColumn("kept", kept.otherwise(True)).drop("text").withColumnRenamed("id", id_col)
