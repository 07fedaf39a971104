"""Allow or block URLs by rules, and pass the decisions on to aliases.

A rule is a host and the beginning of a path; it fits the host, all hosts below
it, and all paths that begin so. The longest rule that fits decides. A site that
is blocked under one address often comes back under another, which a redirect or
a canonical link gives away. Both tie two URLs together, and the connected
components of these ties are sets of aliases. A URL without a rule of its own is
allowed if an alias is allowed by a rule, else blocked if an alias is blocked,
else allowed.

Rules are found by an equi-join on the host and the hosts above it, so a list of
millions of rules works as a short one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import connected_components
from graphloom.llm.store import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target``: the canonical link that a page's HTML names, if any."""
    tag = F.regexp_extract(html_col, r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    href = F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    return pages.select(F.col(url_col).alias("source"), href.alias("target")).where("target != ''")


def url_verdicts(urls: DataFrame, rules: DataFrame, ties: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``urls``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), and
    ``ties`` the columns ``source`` and ``target``, URLs that lead to the same
    page, whether ``urls`` has them or not. ``rule`` is the text of the deciding
    rule, or null. A URL that is null or has no ``://`` has an empty host and path,
    so no rule fits it. Of two equal rules that disagree, ``allow`` counts.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    groups = saved(connected_components(ties, "source", "target").withColumnsRenamed({"node": "_url"}), "aliases")
    # Aliases outside the table can have rules, too.
    distinct = urls.select(F.col(url_col).alias("_url")).where("_url IS NOT NULL").union(groups.select("_url")).distinct()
    parts = distinct.select("_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    known = rules.select(F.col("host").alias("_at"), F.col("path").alias("_begin"), F.col("verdict").alias("_says"))
    fits = parts.select("_url", "path", F.explode(above).alias("_at")).join(known, "_at").where(F.startswith("path", "_begin"))
    text = F.concat("_at", "_begin")
    decided = saved(
        fits.groupBy("_url").agg(F.max(F.struct(F.length(text), text.alias("rule"), (F.col("_says") == "allow").alias("allow"))).alias("best"))
        .select("_url", "best.rule", "best.allow"),
        "decided",
    )

    spread = saved(groups.join(decided, "_url").groupBy("component").agg(F.max("allow").alias("allow_any")), "spread")
    aliases = groups.join(spread, "component").select("_url", "allow_any")
    judged = (
        distinct.join(decided, "_url", "left")
        .join(aliases, "_url", "left")
        .select("_url", "rule", F.coalesce("allow", "allow_any", F.lit(True)).alias("allow"))
    )
    # Columns of ``urls`` can have any names, so both sides are named.
    met = urls.join(judged, urls[url_col] == judged["_url"], "left")
    return met.select(
        *[urls[c] for c in own],
        url_host(urls[url_col]).alias("host"),
        url_path(urls[url_col]).alias("path"),
        judged["rule"],
        F.when(F.coalesce(judged["allow"], F.lit(True)), "allow").otherwise("block").alias("verdict"),
    )
