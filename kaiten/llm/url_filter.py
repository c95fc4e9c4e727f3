"""URL filter: rules for hosts and paths, and a link-graph verdict for the hosts without a rule.

Trust spreads from allowed hosts along links, distrust from blocked hosts against
them: who links to a blocked host is suspect. Both are personalised PageRanks,
computed together by joins and sums over the weighted host graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiten.llm.stored import stored

#: (verdict, host and path); a rule covers the host, its subdomains and all longer paths.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DAMPING, ROUNDS = 0.85, 12
#: A host is blocked where its distrust is more than this many times its trust.
BLOCK_ABOVE = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s<>]+)"""


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.translate(F.regexp_extract(text, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(text, _PARTS, 2)


def matching_rule(rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits the columns ``host`` and ``path``, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for kind, name in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = name.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts in the pages' html: ``source``, ``target`` and the number of ``links``."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))))
    return (pages.where("html is not null").select(host_and_path("url")[0].alias("source"), targets.alias("target"))
            .withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def host_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host.

    links: ``source``, ``target``, ``links``; seeds: ``host`` and its weights
    ``allowed`` and ``blocked``. Each kind of seeds has a total weight of 1.
    Returns ``host``, ``trust`` and ``distrust``. Hosts without links pass nothing on.
    """
    both = links.selectExpr("'trust' as kind", "source", "target", "links").union(
        links.selectExpr("'distrust'", "target", "source", "links"))
    out = both.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    edges = stored(both.join(out, ["kind", "source"]).selectExpr("kind", "source as host", "target", "links / all as share"), "edges")
    start = seeds.selectExpr("host", "stack(2, 'trust', allowed, 'distrust', blocked) as (kind, weight)").where("weight > 0")
    total = start.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(start.join(total, "kind").selectExpr("kind", "host", "weight / total as value"), "seeds")
    ranks = start
    for step in range(1, ROUNDS + 1):
        passed = edges.join(ranks, ["kind", "host"]).select("kind", F.col("target").alias("host"), F.expr(f"{DAMPING} * share * value value"))
        ranks = (passed.union(start.selectExpr("kind", "host", f"{1 - DAMPING} * value"))
                 .groupBy("kind", "host").agg(F.sum("value").alias("value")))
        ranks = stored(ranks, "ranks") if step % 4 == 0 else ranks
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """A verdict for every page's url.

    pages: ``page_id``, ``url`` and ``html``; other columns are not read. Returns
    ``page_id``, ``host``, ``path``, the ``rule`` that fits (null if none),
    ``verdict``, ``trust`` and ``distrust``. Without a rule the ranks of the host
    decide; a host that no link or rule reaches is allowed, as is a url without
    a host. Repeated rows get the same verdict, and a null html has no links.
    """
    host, path = host_and_path("url")
    rule, verdict = matching_rule(rules)
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("fixed"))
    seeds = urls.where("host <> '' and fixed is not null").groupBy("host").agg(
        F.count_if(F.col("fixed") == "allow").alias("allowed"), F.count_if(F.col("fixed") == "block").alias("blocked"))
    ranks = stored(host_ranks(host_links(pages), seeds), "host-ranks")
    by_rank = F.when(F.col("distrust") > BLOCK_ABOVE * F.col("trust"), "block").otherwise("allow")
    return urls.join(ranks, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("fixed", by_rank).alias("verdict"),
                                                   F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
