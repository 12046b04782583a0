"""Allow or block web pages by rules for hosts and paths, and by what their host's links say elsewhere.

Trust flows from hosts that the rules mostly allow along links; distrust flows from hosts that they
mostly block against the links, to those who link to them (personalised PageRank on the host graph).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunecast.llm.tables import saved

DAMPING = 0.85
# Trust and distrust have settled when a round adds no more than this share to their sum.
TOLERANCE = 1e-6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_LINKED = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, the weights of a source adding up to 1."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED), 1)).alias("target"))
    links = links.select("source", _lower(F.col("target")).alias("target")).where("source != '' and source != target")
    counts = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) after following the links from seeds (host, trust, distrust)."""
    if links.isEmpty():
        return seeds
    # Distrust runs backwards, shared among those who link to a host.
    into = links.groupBy("target").agg(F.sum("weight").alias("total"))
    back = links.join(into, "target").select("target", "source", (F.col("weight") / F.col("total")).alias("weight"))
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
    flows = saved(flows.unionByName(back.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")), "host-links")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "value"))
    start = saved(start.where("value > 0"), "host-seeds")
    now, total = start, 0.0
    while True:
        moved = now.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("value") * F.col("weight")).alias("value"))
        now = saved(moved.unionByName(start.select("kind", "host", "value")).groupBy("kind", "host").agg(F.sum("value").alias("value")), "host-ranks")
        # Values only grow from round to round, so the change is the difference of the sums.
        before, total = total, now.agg(F.sum("value")).first()[0] or 0.0
        if total - before <= TOLERANCE * total:
            break
    pick = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("value"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return now.groupBy("host").agg(*pick)


def judge_urls(df: DataFrame, id_col: str, url_col: str, html_col: str, rules: list[Rule]) -> DataFrame:
    """The verdict on every url: by the longest rule that fits, else block if its host has more distrust than trust.

    Returns the id column, host, path, rule (null if none fits) and verdict. A null url, or one
    without `://`, has an empty host and path and is allowed. A null html has no links.
    """
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    host, path = F.col("host"), F.col("path")
    best = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        best = F.when(rule.fits(host, path), rule.host + rule.path).otherwise(best)
        verdict = F.when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    parts = [_lower(F.regexp_extract(url, _URL, 1)).alias("host"), F.regexp_extract(url, _URL, 2).alias("path")]
    judged = df.select(F.col(f"`{id_col}`").alias("id"), *parts).select("id", "host", "path", best.alias("rule"), verdict.alias("ruled"))
    votes = [F.avg((F.coalesce("ruled", F.lit("")) == v).cast("double")).alias(v) for v in ("allow", "block")]
    seeds = judged.where("host != ''").groupBy("host").agg(*votes)
    seeds = seeds.select("host", *[(F.col(v) > 0.5).cast("double").alias(k) for v, k in (("allow", "trust"), ("block", "distrust"))])
    ranks = propagate(seeds, saved(_host_links(df.select(parts[0], F.col(f"`{html_col}`").alias("html"))), "host-links"))
    bad = ranks.where("distrust > trust").select("host", F.lit("block").alias("linked"))
    found = judged.join(bad, "host", "left").withColumn("verdict", F.coalesce("ruled", "linked", F.lit("allow")))
    return found.select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
