"""Tab-separated line sources for the page graph.

A page file holds lines ``id<TAB>title`` and a link file lines
``src<TAB>dst``, with no header. A line is split at its first tab only:
everything after it, further tabs, quotes, spaces and carriage returns
included, is the second field, byte for byte. A line with no tab cannot be
split; it is set aside in a quarantine table instead of failing the job.

``spark.read.csv`` is not used: it would treat quotes, extra tabs and empty
fields as syntax. Splitting is done with JVM string functions, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.graph import valid_edges

TAB = "\t"


def has_tab(line: Column) -> Column:
    return F.instr(line, TAB) > 0


def before_first_tab(line: Column) -> Column:
    return F.substring_index(line, TAB, 1)


def after_first_tab(line: Column) -> Column:
    # Characters after the first tab, to the end of the line.
    return line.substr(F.instr(line, TAB) + F.lit(1), F.length(line) + F.lit(1))


def split_lines(lines: DataFrame, first: str, second: str, line_col: str = "line") -> DataFrame:
    """Rows ``(first, second)`` for every line holding a tab; repeats are kept."""
    line = F.col(line_col)
    return lines.where(has_tab(line)).select(
        before_first_tab(line).alias(first), after_first_tab(line).alias(second)
    )


def bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with no tab, verbatim, empty lines included."""
    return lines.where(~has_tab(F.col(line_col))).select(F.col(line_col).alias("line"))


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Page lines as ``(id string, title string)``."""
    return split_lines(lines, "id", "title")


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Link lines as ``(src string, dst string)``."""
    return split_lines(lines, "src", "dst")


def cleaned(text: Column) -> Column:
    """``text`` with every run of spaces, tabs and line ends as one space, and none at its ends."""
    return F.btrim(F.regexp_replace(text, "[ \\t\\r\\n]+", " "), F.lit(" "))


def clean_page_lines(lines: DataFrame) -> DataFrame:
    """``(id, title)`` of page lines, both cleaned: one row per id that is not empty, with its smallest title."""
    parsed = parse_page_lines(lines).select(cleaned(F.col("id")).alias("id"), cleaned(F.col("title")).alias("title"))
    return parsed.where("id != ''").groupBy("id").agg(F.min("title").alias("title"))


def clean_link_lines(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """``(src, dst)`` of link lines, both cleaned, where both are ids of ``pages``.

    What follows a second tab is left out. Repeats are kept.
    """
    links = parse_link_lines(lines).select(
        cleaned(F.col("src")).alias("src"), cleaned(before_first_tab(F.col("dst"))).alias("dst")
    )
    return valid_edges(pages, links)


def quarantine(page_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Every line of either file that has no tab, tagged with its source."""
    return bad_lines(page_lines).select(F.lit("page_lines").alias("source"), "line").unionByName(
        bad_lines(link_lines).select(F.lit("link_lines").alias("source"), "line")
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file (or folder of files) as one ``line`` per row.

    Only line feeds end a line, so a carriage return before one stays part
    of the line.
    """
    return spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path).select(
        F.col("value").alias("line")
    )


def read_page_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a page file as ``(id, title)``; lines without a tab are dropped
    here and can be listed with :func:`bad_lines`."""
    return parse_page_lines(read_text_lines(spark, path))


def read_link_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a link file as ``(src, dst)``, repeats kept."""
    return parse_link_lines(read_text_lines(spark, path))
