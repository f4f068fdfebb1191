"""Wiki link extraction.

A link is the text after ``[[`` up to the first ``]`` on the same line, taken from every
non-overlapping match left to right.  ``.`` excludes the line terminators \\n, \\r, U+0085, U+2028
and U+2029, as in Java's default regex mode.  Values stay raw: labels, sections, namespaces and
empty links are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link pattern: the text between "[[" and the next "]" on the same line, lazily matched.
LINK_PATTERN = r"(?<=\[\[)(.*?)(?=\])"


def extract_all(text: str | Column, pattern: str, group: int = 1) -> Column:
    """Array of ``group`` of every match of ``pattern`` in ``text``; null text gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(pattern), group)


def wiki_links(text: str | Column) -> Column:
    """Array of every link target in a page's markup; null text gives null."""
    return extract_all(text, LINK_PATTERN, 1)
