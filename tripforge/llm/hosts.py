"""Allowing or blocking web pages by rules and by the place of their hosts in the link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import LOWER, UPPER, stored

#: A url up to its path: what stands before the first "://", the host, the path.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The address in a link, with or without quotes; addresses without a host stay on their own host.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both are empty for a null url or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.regexp_extract(url, URL, 2)


def longest_rule(host: Column, path: Column, allow: list[str], block: list[str]) -> tuple[Column, Column]:
    """The longest rule that fits, such as ``example.com/en/``, and its verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Of equally long ones a blocking rule wins.
    """
    rules = sorted([(rule, "block") for rule in block] + [(rule, "allow") for rule in allow], key=lambda x: -len(x[0]))
    name = verdict = F.lit(None).cast("string")
    for rule, says in reversed(rules):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def judge_pages(pages: DataFrame, allow: list[str], block: list[str], id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html", threshold: float = 0.5,
                damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Judge pages by rules, and those that no rule fits by trust and distrust of their hosts.

    Trust starts at hosts with pages that a rule allows and follows links;
    distrust starts at hosts with blocked pages and goes against the links, to
    the hosts that link to them (see ``spread``).  Both are counted in pages, so
    that pages without links to a host never change its verdict.  A host is
    blocked if its distrust is above its trust and above ``threshold`` times its
    pages.  Returns the id column, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict``, ``allow`` or ``block``, one row per input row.
    """
    host, path = host_and_path(F.col(url_column))
    found = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
                         F.regexp_extract_all(F.coalesce(F.col(html_column), F.lit("")), F.lit(LINK), F.lit(1)).alias("links"))
    rule, says = longest_rule(F.col("host"), F.col("path"), allow, block)
    judged = stored(found.select("id", "host", "path", rule.alias("rule"), says.alias("says"), "links"), "pages")
    hosts = stored(judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("says") == "allow").alias("allowed"),
        F.count_if(F.col("says") == "block").alias("blocked")), "hosts")
    links = judged.select("host", F.explode("links").alias("link")).select(
        F.col("host").alias("src"), host_and_path(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))[0].alias("dst"))
    edges = stored(links.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("weight")), "edges")
    trust = spread(edges, hosts.select("host", F.col("allowed").cast("double").alias("seed")), damping, tolerance)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = spread(back, hosts.select("host", F.col("blocked").cast("double").alias("seed")), damping, tolerance)
    scores = (hosts.join(trust.withColumnRenamed("score", "trust"), on="host", how="left")
              .join(distrust.withColumnRenamed("score", "distrust"), on="host", how="left").na.fill(0.0))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold * F.col("pages"))
    verdicts = stored(scores.select("host", bad.alias("bad")), "verdicts")
    return judged.join(verdicts, on="host").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("says", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank over ``(src, dst, weight)`` from ``(host, seed)``; returns ``(host, score)``.

    A host passes on ``damping`` times what arrives, divided among its links by
    weight.  The score of a host is its seed and all that arrives over links.
    The loop ends when all that can still arrive anywhere is below ``tolerance``.
    """
    out = stored(edges.groupBy("src").agg(F.sum("weight").alias("out")), "out")
    shares = stored(edges.join(out, on="src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share")), "shares")
    moving = seeds.where("seed > 0").select("host", F.col("seed").alias("score"))
    arrived = [moving]
    while True:
        moving = stored(moving.join(shares, on=moving["host"] == shares["src"]).groupBy(F.col("dst").alias("host"))
                        .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")), "moving")
        arrived.append(moving)
        if (moving.agg(F.sum("score")).first()[0] or 0.0) * damping <= tolerance * (1 - damping):
            break
    return reduce(DataFrame.union, arrived).groupBy("host").agg(F.sum("score").alias("score"))
