"""The operators applied to the tables of a folder, one function of (spark, folder) per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunecast.llm import (
    credentials, decontamination, language, licenses, links, near_duplicates, nearest, packing, quality, repeats, toxicity, whitening,
)
from tunecast.sources.tables import read_table


def _held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers of assigned secrets, access keys and hex strings, their digest, and all spans."""
    found = credentials.scan_secrets(_documents(spark, folder).select("doc_id", "text"), "text")
    known = F.filter("secrets", lambda s: s.kind != credentials.RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", count(credentials.ASSIGNED), count(credentials.ACCESS_KEY), count(credentials.HEX),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as predicted by a model trained on three quarters of the documents."""
    documents = _documents(spark, folder)
    model = language.fit_from_table(documents.where(~_held_out()), "doc_id", "text", "lang")
    found = language.identify_language(documents.select("doc_id", "text"), "text", model)
    return found.select("doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity by a model trained on three quarters of the labelled documents."""
    documents = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~_held_out())
    model = toxicity.fit_from_tables(documents, labels, "doc_id", "text", "toxic")
    found = toxicity.score_toxicity(documents.select("doc_id", "text"), "text", model)
    return found.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    pieces = packing.pack(_documents(spark, folder), "doc_id", "text")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which items."""
    items = read_table(spark, folder, "benchmark")
    found = decontamination.decontaminate(_documents(spark, folder).select("doc_id", "text"), "text", items, "item_id", "text")
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of documents with at least 85 % equal three-word shingles that it belongs to."""
    return near_duplicates.group_near_duplicates(_documents(spark, folder), "doc_id", "text", size=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left when every byte of a 200-byte string that occurs twice or more is removed."""
    found = repeats.remove_repeats(_documents(spark, folder), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measures of its text and whether it is fit for training."""
    return quality.judge(_documents(spark, folder), "doc_id", "text")


# Hosts and paths that are wanted or unwanted in the training data.
URL_RULES = [
    links.Rule("allow", "com", "/"),
    links.Rule("block", "example.com", "/en/"),
    links.Rule("allow", "www.example.com", "/en/"),
    links.Rule("block", "net", "/es/"),
    links.Rule("block", "net", "/fr/"),
]


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its url is allowed, by rule or by the links of its host."""
    return links.judge_urls(read_table(spark, folder, "pages"), "page_id", "url", "html", URL_RULES)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licenses that its text names, and where (word numbers)."""
    found = licenses.scan_licenses(_documents(spark, folder).select("doc_id", "text"), "text")
    names = F.array_sort(F.array_distinct(F.col("notices.license")))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"), "notices")


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and leading component: the whitened coordinate, with measures of the fit."""
    vectors = whitening.on_grid(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", 64, 1_000_000)
    model = whitening.fit(vectors, "embedding", 16)
    found = whitening.whiten(vectors, "embedding", model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if model else F.array().cast("array<double>")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)
    return found.withColumnRenamed("id", "vec_id")
