"""Jobs over the page graph, read from tab-separated page and link lines.

``page_lines`` holds lines ``id<TAB>title`` and ``link_lines`` lines
``src<TAB>dst``; each is split at its first tab only, and lines with no tab
are quarantined. Pages are the distinct page ids, each titled with its
smallest title (by code point). Live links are parsed links whose both ends
are page ids, compared exactly as text; they are the edges that ranking and
distances use. Repeated links and self-links are kept.

Every job takes a Spark session and the folder holding ``page_lines.parquet``
and ``link_lines.parquet`` (one raw line per row), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.graph import Graph, dedup_by_smallest, join_key, valid_edges
from graphloom.operators import paths, values
from graphloom.operators.components import bow_tie
from graphloom.operators.pagerank import pagerank, settling, top_k
from graphloom.plans.common import output_dir, run_dir
from graphloom.sources import lines, tables


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.page_lines(spark, data_dir), tables.link_lines(spark, data_dir)


def parse_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, title)`` for every page line with a tab, split at the first tab."""
    return lines.parse_page_lines(tables.page_lines(spark, data_dir))


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` for every link line with a tab, split at the first tab."""
    return lines.parse_link_lines(tables.link_lines(spark, data_dir))


def bad_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every page or link line without a tab, ``(source, line)``, written
    apart from the parsed tables."""
    pl, ll = _raw(spark, data_dir)
    out = output_dir(spark, "bad_line_quarantine", out_dir, pl, ll)
    return out.table(lines.quarantine(pl, ll), "quarantine")


def page_titles(pages: DataFrame) -> DataFrame:
    """``(id, title, n_lines)``: one row per page id with its smallest title."""
    return dedup_by_smallest(pages, "id", ["title"], "n_lines")


def wiki_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per page id, with its smallest title and line count."""
    return page_titles(parse_page_lines(spark, data_dir))


def page_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Pages ``(id, title)`` and live links ``(src, dst)``."""
    pages = page_titles(parse_page_lines(spark, data_dir)).select("id", "title")
    return Graph(pages, valid_edges(pages, parse_link_lines(spark, data_dir)))


def wiki_live_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed links whose both ends are pages; repeats and self-links kept."""
    return page_graph(spark, data_dir).edges


def wiki_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed links with an end that is not a page: ``(src, dst, missing)``,
    ``missing`` being ``src``, ``dst`` or ``both``."""
    pages = wiki_page_titles(spark, data_dir).select("id")
    links = parse_link_lines(spark, data_dir)
    flagged = links.join(pages.withColumnRenamed("id", "_d"), join_key("dst") == join_key("_d"), "left").join(
        pages.withColumnRenamed("id", "_s"), join_key("src") == join_key("_s"), "left"
    )
    s_bad, d_bad = F.col("_s").isNull(), F.col("_d").isNull()
    return flagged.where(s_bad | d_bad).select(
        "src",
        "dst",
        F.when(s_bad & d_bad, "both").when(s_bad, "src").otherwise("dst").alias("missing"),
    )


def duplicate_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids on two or more lines: ``(id, n_lines, n_titles)``."""
    return (
        parse_page_lines(spark, data_dir)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("title").alias("n_titles"))
        .where(F.col("n_lines") >= 2)
    )


def wiki_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live out-links per page with at least one: ``(id, out_degree)``."""
    return page_graph(spark, data_dir).out_degrees()


def _degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    g = page_graph(spark, data_dir)
    return g.degrees().join(g.vertices, "id")


def wiki_sink_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with no live out-link, with their live in-degree."""
    return _degrees(spark, data_dir).where(F.col("out_degree") == 0).select("id", "title", "in_degree")


def wiki_isolated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages in no live link, in either direction."""
    d = _degrees(spark, data_dir)
    return d.where((F.col("out_degree") == 0) & (F.col("in_degree") == 0)).select("id", "title")


def wiki_top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages with the most live in-links, ties by smaller id."""
    return top_k(_degrees(spark, data_dir), "in_degree", 10).select("id", "title", "in_degree")


def wiki_graph_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Show both schemas and return the ``n`` pages with the smallest ids."""
    g = page_graph(spark, data_dir)
    print(f"vertices: {g.vertices.schema.simpleString()}")
    print(f"edges: {g.edges.schema.simpleString()}")
    first = g.vertices.orderBy("id").limit(n)
    first.show(n, truncate=False)
    return first


def _to_rank(spark: SparkSession, data_dir: str) -> Graph:
    """Page ids and all parsed links: ranking itself keeps the live ones."""
    return Graph(wiki_page_titles(spark, data_dir).select("id"), parse_link_lines(spark, data_dir))


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    pl, ll = _raw(spark, data_dir)
    return pagerank(_to_rank(spark, data_dir), run_dir=run_dir(spark, "wiki_pagerank", pl, ll))


def wiki_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every page over the live links (damping 0.925, 20 rounds)."""
    return _ranks(spark, data_dir)


def wiki_pagerank_top10(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The page-ranking job: parse and quarantine the lines, rank the pages
    and write the ten highest-ranked, ``(id, title, pagerank)``."""
    pl, ll = _raw(spark, data_dir)
    out = output_dir(spark, "wiki_pagerank_top10", out_dir, pl, ll)
    out.table(lines.quarantine(pl, ll), "quarantine")
    titles = wiki_page_titles(spark, data_dir).select("id", "title")
    top = top_k(_ranks(spark, data_dir), "pagerank", 10).join(titles, "id").select("id", "title", "pagerank")
    return top_k(out.table(top, "top10"), "pagerank", 10)


def wiki_hops_from_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest live links from the most-linked page to every page: ``(id, hops)``."""
    pl, ll = _raw(spark, data_dir)
    g = page_graph(spark, data_dir)
    first = top_k(g.degrees(), "in_degree", 1).first()
    if first is None:
        return g.vertices.select("id", F.lit(None).cast("int").alias("hops"))
    source = first["id"]
    return values.bfs_hops(
        Graph(g.vertices.select("id"), g.edges), source, run_dir=run_dir(spark, "wiki_hops", pl, ll, source=source)
    )


def wiki_title_lookup_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click paths from the most-linked page to every page, as page titles: ``(id, hops, pred, path)``.

    ``pred`` is the page clicked just before, the smallest id of several. All but ``id``
    are null for pages that no click path reaches.
    """
    pl, ll = _raw(spark, data_dir)
    g = page_graph(spark, data_dir)
    out = output_dir(spark, "wiki_title_lookup_paths", None, pl, ll)
    tree = out.table(paths.tree_of_hops(wiki_hops_from_page(spark, data_dir), g.edges), "tree")
    titles = g.vertices.select("id", F.col("title").alias("label"))
    found = paths.reconstruct_paths(
        tree.withColumnRenamed("hops", "dist"), titles, run_dir=run_dir(spark, "wiki_title_paths", pl, ll)
    )
    return tree.join(found.select("id", F.col("path_labels").alias("path")), "id")


def wiki_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts describing the page and link files before ranking."""
    pl, ll = _raw(spark, data_dir)
    g = page_graph(spark, data_dir)
    no_tab = ~lines.has_tab(F.col("line"))
    page_counts = pl.agg(
        F.count(F.lit(1)).alias("page_lines"), F.sum(no_tab.cast("long")).alias("bad_page_lines")
    )
    link_counts = ll.agg(
        F.count(F.lit(1)).alias("link_lines"), F.sum(no_tab.cast("long")).alias("bad_link_lines")
    )
    live = (
        g.edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.sum("n").alias("live_links"),
            F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("self_links"),
            F.count(F.lit(1)).alias("distinct_live_pairs"),
        )
    )
    pages = g.degrees().agg(
        F.count(F.lit(1)).alias("pages"), F.sum((F.col("out_degree") == 0).cast("long")).alias("sink_pages")
    )
    stacked = page_counts.unionByName(link_counts, allowMissingColumns=True)
    stacked = stacked.unionByName(live, allowMissingColumns=True).unionByName(pages, allowMissingColumns=True)
    cols = [
        "page_lines", "bad_page_lines", "pages", "link_lines", "bad_link_lines",
        "live_links", "self_links", "distinct_live_pairs", "sink_pages",
    ]
    folded = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])
    dangling = F.col("link_lines") - F.col("bad_link_lines") - F.col("live_links")
    return folded.select(
        "page_lines", "bad_page_lines", "pages", "link_lines", "bad_link_lines", "live_links",
        dangling.alias("dangling_links"), "self_links", "distinct_live_pairs", "sink_pages",
    )


def wiki_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each page lies around the core of the live links: ``(id, zone)``."""
    pl, ll = _raw(spark, data_dir)
    g = page_graph(spark, data_dir)
    return bow_tie(Graph(g.vertices.select("id"), g.edges), run_dir=run_dir(spark, "wiki_bow_tie", pl, ll))


def wiki_rank_round_choice(spark: SparkSession, data_dir: str, damping: float = 0.925, max_iter: int = 20) -> DataFrame:
    """How far page ranks still move in each round, and when the top ten settles."""
    pl, ll = _raw(spark, data_dir)
    run = run_dir(spark, "wiki_rank_round_choice", pl, ll, damping=damping, max_iter=max_iter)
    return settling(_to_rank(spark, data_dir), damping, max_iter, run_dir=run).withColumnRenamed("top_shared", "top10_shared")


def _published(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the repaired page and link files, or find them; returns their folders."""
    pl, ll = _raw(spark, data_dir)
    out = output_dir(spark, "publish_clean_wiki_files", out_dir, pl, ll)
    pages = out.table(lines.clean_page_lines(pl), "clean_pages")
    line = F.concat_ws(lines.TAB, "id", "title").alias("line")
    page_file = out.lines(pages.select(line), "pages")
    links = lines.clean_link_lines(ll, pages).select(F.concat_ws(lines.TAB, "src", "dst").alias("line"))
    return {"pages": page_file, "links": out.lines(links, "links")}


def publish_clean_wiki_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish page and link files that ranking can read as they are; return their lines, read back.

    Stray spaces, carriage returns and further fields are cleaned away, which rescues
    the links that they would break. The files are folders of UTF-8 text,
    ``<out_dir>/pages/<version>`` and ``<out_dir>/links/<version>``.
    """
    read = [lines.read_text_lines(spark, path).select(F.lit(name).alias("file"), "line") for name, path in _published(spark, data_dir, out_dir).items()]
    return read[0].unionByName(read[1])


def rank_page_files(
    spark: SparkSession, page_file: str, link_file: str, damping: float = 0.925, max_iter: int = 20, run: str | None = None
) -> DataFrame:
    """``(id, title, pagerank)`` of the pages of a tab-separated page file, over the links of a link file.

    Each is a text file or a folder of them. Pages and links are taken as in the other jobs.
    """
    pages = page_titles(lines.read_page_file(spark, page_file)).select("id", "title")
    g = Graph(pages.select("id"), lines.read_link_file(spark, link_file))
    return pagerank(g, damping, max_iter, run_dir=run).join(pages, "id").select("id", "title", "pagerank")


def wiki_rank_repair_effect(
    spark: SparkSession, data_dir: str, page_file: str | None = None, link_file: str | None = None, damping: float = 0.925, max_iter: int = 20
) -> DataFrame:
    """Page ranks from the raw lines beside those from the repaired text files.

    ``(id, title, rank_raw, rank_repaired)``; a rank is null where the id is no page. The
    files are those that :func:`publish_clean_wiki_files` writes, unless others are named.
    """
    pl, ll = _raw(spark, data_dir)
    files = _published(spark, data_dir)
    page_file, link_file = page_file or files["pages"], link_file or files["links"]
    read = [lines.read_text_lines(spark, path) for path in (page_file, link_file)]
    run = run_dir(spark, "wiki_rank_repair_effect", pl, ll, *read, damping=damping, max_iter=max_iter)
    raw = pagerank(_to_rank(spark, data_dir), damping, max_iter, f"{run}/raw")
    raw = raw.join(wiki_page_titles(spark, data_dir), "id").select("id", F.col("title").alias("_title"), F.col("pagerank").alias("rank_raw"))
    repaired = rank_page_files(spark, page_file, link_file, damping, max_iter, f"{run}/repaired")
    both = raw.join(repaired.withColumnRenamed("pagerank", "rank_repaired"), "id", "full")
    return both.select("id", F.coalesce("title", "_title").alias("title"), "rank_raw", "rank_repaired")
