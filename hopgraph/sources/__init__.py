"""Batch readers and writers: header CSV, XML page dumps, and line-oriented text."""

from hopgraph.sources.csv_files import read_csv_strings, write_csv
from hopgraph.sources.text_lines import read_lines, write_lines
from hopgraph.sources.xml_dump import (
    PAGE_TEXT_SCHEMA,
    read_page_dump,
    read_page_dump_split,
    write_page_dump,
)

__all__ = [
    "PAGE_TEXT_SCHEMA",
    "read_csv_strings",
    "read_lines",
    "read_page_dump",
    "read_page_dump_split",
    "write_csv",
    "write_lines",
    "write_page_dump",
]
