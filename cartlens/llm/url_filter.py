"""URL filtering: rules for hosts and paths, and link-graph trust where no rule applies.

Trust flows from hosts under an allow rule along their links (personalised PageRank); distrust
flows from hosts under a block rule against the direction of links, to those that link to them.
A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-6


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(verdict, name) of the longest rule that fits a host, or a domain above it, and a path."""
    found = F.lit(None).cast("struct<verdict:string,name:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("name"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(src, dst, weight): links between different hosts; a host's weights add up to 1."""
    targets = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col(host).alias("src"), F.explode(targets).alias("url"))
    found = found.select("src", F.translate(F.regexp_extract("url", "//(.*)", 1), _UPPER, _LOWER).alias("dst"))
    counted = found.filter("src != dst and src != ''").groupBy("src", "dst").agg(F.count("*").alias("n"))
    return counted.join(counted.groupBy("src").agg(F.sum("n").alias("total")), "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank (host, score) from ``seeds`` (host, start) over ``links``.

    Goes on until no score changes by more than a millionth.  All changes of a round together
    are at most 0.85 times those of the round before, so this always ends.
    """
    scores = materialize(seeds.select("host", (F.col("start") * (1 - DAMPING)).alias("score")))
    while True:
        passed = links.join(scores, links.src == scores.host).select(F.col("dst").alias("host"), (F.col("score") * F.col("weight") * DAMPING).alias("score"))
        new = seeds.select("host", (F.col("start") * (1 - DAMPING)).alias("score")).union(passed).groupBy("host").agg(F.sum("score").alias("score"))
        new = materialize(new.join(scores.withColumnRenamed("score", "old"), "host", "left").fillna(0.0, ["old"]))
        scores = new.select("host", "score")
        if new.filter(F.abs(F.col("score") - F.col("old")) > TOLERANCE).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to ``pages`` (url, html).

    The longest rule that fits decides.  Without one, a host is blocked if its distrust is
    greater than its trust, so a host that no seed reaches is allowed, as is a URL without a
    host.  ``rules`` becomes part of every row's expression: some hundreds of them at most.
    Columns of ``pages`` with the names of the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = url_parts(F.col("url"))
    pages = pages.drop(*new).withColumns({"host": host, "path": path}).withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules))
    links = materialize(host_links(pages, "host", "html"))
    back = links.groupBy("dst").agg(F.sum("weight").alias("total"))
    back = materialize(links.join(back, "dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("weight") / F.col("total")).alias("weight")))
    # A host is a seed by the share of its pages under such a rule.
    shares = materialize(pages.groupBy("host").agg(*(F.avg(F.coalesce((F.col("_found.verdict") == v).cast("double"), F.lit(0.0))).alias(v) for v in ("allow", "block"))))
    flows = [propagate(shares.filter(F.col(v) > 0).select("host", F.col(v).alias("start")), over) for v, over in (("allow", links), ("block", back))]
    trust, distrust = (flow.withColumnRenamed("score", name) for flow, name in zip(flows, ("trust", "distrust")))
    hosts = shares.select("host").join(trust, "host", "left").join(distrust, "host", "left").fillna(0.0)
    judged = pages.join(hosts, "host", "left")
    scored = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in (*new, "_found")]
    return judged.select(*(F.col(f"`{c}`") for c in kept), "host", "path", F.col("_found.name").alias("rule"), F.coalesce("_found.verdict", scored).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, rule, verdict, trust, distrust."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url", "html")).drop("url", "html")
