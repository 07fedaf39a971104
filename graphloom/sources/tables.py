"""Typed table sources: the vertex and edge tables of the three graphs, and the redirect log.

Each table is read with its declared schema, so a file whose columns drift is
rejected at read time rather than silently re-typed. Only the columns a query
selects are read; filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the graph tables.
PLACES = "id bigint, label string, value int"
ROUTES = "src bigint, dst bigint, weight int"
PEOPLE = "id string, name string, age int"
RELATIONSHIPS = "src string, dst string, relationship string"
LINES = "line string"
REDIRECTS = "source_url string, target_url string, status int"
URL_RULES = "prefix string, action string"

SCHEMAS = {
    "places": PLACES,
    "routes": ROUTES,
    "people": PEOPLE,
    "relationships": RELATIONSHIPS,
    "page_lines": LINES,
    "link_lines": LINES,
    "redirects": REDIRECTS,
    "url_rules": URL_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` files."""
    path = table_path(data_dir, name)
    found = spark.read.parquet(path)
    if name not in SCHEMAS:
        return found
    missing = {column.split()[0] for column in SCHEMAS[name].split(", ")} - set(found.columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relationships")


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_lines")


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "redirects")


def url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "url_rules")
