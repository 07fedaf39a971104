"""Jobs over the log of web redirects.

``redirects`` holds what an address answered, ``(source_url, target_url, status)``, and
``url_rules`` the starts of addresses that are allowed or blocked, ``(prefix, action)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.trails import longest_trails
from graphloom.plans.common import run_dir
from graphloom.sources import tables

#: Answers that send the reader on to another address.
REDIRECTING = (301, 302, 303, 307, 308)


def longest_rules(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """``(key, rule, action)``: the longest prefix with which any ``url`` of a key starts, ties by smaller prefix.

    Addresses meet the rules by equality: each is cut at the lengths that prefixes have, of which
    there are at most as many as the longest prefix has characters. Keys without a rule have no row.
    """
    lengths = [r["n"] for r in rules.select(F.length("prefix").alias("n")).distinct().collect() if r["n"] is not None]
    if not lengths:
        lengths = [0]
    cut = F.explode(F.array(*[F.when(F.length("url") >= n, F.substring("url", 1, n)) for n in sorted(lengths)]))
    starts = urls.select(key, cut.alias("prefix")).where("prefix IS NOT NULL").distinct()
    best = F.min(F.struct((-F.length("prefix")).alias("n"), "prefix", "action"))
    found = starts.join(rules, "prefix").groupBy(key).agg(best.alias("b"))
    return found.select(key, F.col("b.prefix").alias("rule"), F.col("b.action").alias("action"))


def redirect_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest chain of redirects to each final address, every loop, and the URL rule that decides each.

    ``(url, kind, n_redirects, urls, rule, action)``, with kind ``chain`` or ``loop``. An
    address with several targets leads to the smallest. The rule is the longest that fits
    any address of the chain or loop; it is null if none does.
    """
    log, rules = tables.redirects(spark, data_dir), tables.url_rules(spark, data_dir)
    edges = log.where(F.col("status").isin(*REDIRECTING)).select(F.col("source_url").alias("src"), F.col("target_url").alias("dst"))
    trails = longest_trails(edges, run_dir=run_dir(spark, "redirect_chain_report", log))
    found = trails.select(F.col("end").alias("url"), "kind", F.col("steps").cast("int").alias("n_redirects"), F.col("trail").alias("urls"))
    decided = longest_rules(found.select(F.col("url").alias("end"), F.explode("urls").alias("url")), rules, "end")
    return found.join(decided.withColumnRenamed("end", "url"), "url", "left")
