"""Prepare a document table for training, stage by stage.

Toxic documents go, near copies are reduced to one document, passages of benchmark items and secrets
are cut out, and what is left is tokenised and packed into sequences. Every stage is written as
Parquet and read again by the next, so a stopped run can go on from the last finished stage.

All stages take documents with null or empty texts, repeated rows, no rows at all, and extra columns
of any name. All but packing return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm import credentials, decontamination, near_duplicates, packing, toxicity
from tunecast.llm.tables import saved
from tunecast.sources.tables import read_table

# A document with a larger share of its words in benchmark passages is dropped, not cut.
MOST_CONTAMINATED = 0.5
_DOCUMENT = "_document"


def _held(docs: DataFrame) -> DataFrame:
    """The text, and all else of each document in one column, which no result of an operator can replace."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias(_DOCUMENT))


def _released(found: DataFrame, docs: DataFrame, text: str | None = None) -> DataFrame:
    """The documents' own columns again, with a new text and its length if `text` names one."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("long")} if text else {"text": F.col("text")}
    return found.select(*[changed.get(c, F.col(_DOCUMENT).getField(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    Documents without text stay. Repeated rows get equal scores, so they stay or go together.
    """
    model = toxicity.fit_from_tables(docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    scored = toxicity.score_toxicity(_held(docs), "text", model)
    return _released(scored.where(~has_words | (F.col("toxicity") < toxicity.THRESHOLD)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with at least 80 % equal five-word shingles.

    Documents without words are like no other and stay. Rows with equal ids stay or go together.
    """
    groups = near_duplicates.group_near_duplicates(docs, "doc_id", "text", size=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; mostly copied documents go.

    Documents without words stay unchanged, a null text stays null, and an empty benchmark changes nothing.
    """
    items = read_table(spark, sf_dir, "benchmark")
    found = decontamination.decontaminate(_held(docs), "text", items, "item_id", "text")
    hit = F.aggregate("hit_spans", F.lit(0), lambda n, s: n + s[1] - s[0])
    return _released(found.where(hit <= MOST_CONTAMINATED * F.col("n_words")), docs, "clean_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mask; a null text stays null."""
    return _released(credentials.scan_secrets(_held(docs), "text"), docs, "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences; a document without text is one end token, a repeated row a document of its own."""
    return packing.pack(docs, "doc_id", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
