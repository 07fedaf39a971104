"""Sources: typed graph tables and tab-separated line files."""

from graphloom.sources.lines import (
    bad_lines,
    parse_link_lines,
    parse_page_lines,
    quarantine,
    read_link_file,
    read_page_file,
    read_text_lines,
    split_lines,
)
from graphloom.sources.tables import read_table, table_path

__all__ = [
    "bad_lines",
    "parse_link_lines",
    "parse_page_lines",
    "quarantine",
    "read_link_file",
    "read_page_file",
    "read_table",
    "read_text_lines",
    "split_lines",
    "table_path",
]
