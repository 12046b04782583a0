"""The pipeline of document stages, stage by stage, on stored and on awkward documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunecast.llm import credentials, decontamination, near_duplicates
from tunecast.llm.tables import saved

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    """Documents with nulls, repeated rows and columns that have the names of results."""
    rows = spark.read.parquet(str(data_dir / "odd" / "documents.parquet"))
    clashes = ["toxicity", "component_id", "kept", "n_words", "hit_spans", "clean_text", "secrets", "redacted_text"]
    return rows.select("*", *[F.lit("extra").alias(c) for c in clashes])


@pytest.fixture(scope="module")
def stages(spark, data_dir, odd):
    """What each stage leaves of the odd documents."""
    now, out = saved(odd, "test-documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before, now = now, saved(stage(spark, now, str(data_dir / "odd")), "test-stage")
        out[name] = before, now
    return out


def test_stages_keep_the_columns(stages):
    for name, (before, after) in stages.items():
        assert name == "packing" or after.schema == before.schema
        assert name == "packing" or after.where("toxicity != 'extra' or secrets != 'extra' or clean_text != 'extra' or n_words != 'extra'").isEmpty()


def test_toxic_documents_go(stages, spark, data_dir):
    before, after = stages["toxicity"]
    labels = spark.read.parquet(str(data_dir / "odd" / "labels.parquet"))
    labels = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    left = after.join(labels, "doc_id").groupBy("toxic").count().collect()
    had = {r.toxic: r["count"] for r in before.join(labels, "doc_id").groupBy("toxic").count().collect()}
    left = {r.toxic: r["count"] for r in left}
    # There are only about 50 labelled toxic documents to learn from here.
    assert left.get(1, 0) <= 0.3 * had[1] and left[0] >= 0.85 * had[0]
    assert after.where("text is null").count() == before.where("text is null").count()


def test_one_document_of_each_group_stays(stages):
    before, after = stages["near duplicates"]
    groups = near_duplicates.group_near_duplicates(before.select("doc_id", "text"), "doc_id", "text", size=5, percent=80)
    wanted = {r.component_id for r in groups.collect()}
    assert {r.doc_id for r in after.select("doc_id").collect()} == wanted


def test_no_benchmark_passage_is_left(stages, spark, data_dir):
    before, after = stages["benchmark decontamination"]
    items = spark.read.parquet(str(data_dir / "odd" / "benchmark.parquet"))
    hits = [decontamination.decontaminate(df.select("doc_id", "text"), "text", items, "item_id", "text").where("size(hit_items) > 0").count() for df in (before, after)]
    assert hits[0] > 0 and hits[1] == 0
    assert before.count() - after.count() <= hits[0]


def test_secrets_are_masked_and_documents_stay(stages):
    before, after = stages["secrets"]
    assert before.count() == after.count()
    known = [credentials.scan_secrets(df.select("text"), "text").where(F.exists("secrets", lambda s: s.kind != credentials.RANDOM)).count() for df in (before, after)]
    assert known[0] > 0 and known[1] == 0


def test_all_documents_are_packed(stages):
    before, after = stages["packing"]
    assert after.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
    assert after.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_no_documents(spark, data_dir, odd):
    for name, stage in STAGES.items():
        assert stage(spark, odd.limit(0), str(data_dir / "odd")).count() == 0, name
