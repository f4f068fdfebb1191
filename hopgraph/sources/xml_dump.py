"""Wiki XML page dumps: one nested row per ``<page>`` element.

Reads use a fixed schema (no inference pass) and keep the text's surrounding white space.  A dump
held in one large file is read either whole (one task per file, as Spark's XML reader does) or in
parallel pieces: the file is cut at every ``</page>`` by the line reader, which splits files at
byte ranges and hands each record to exactly one piece, and each record is parsed with
``from_xml``.  The piece-wise read requires that no CDATA section or comment holds ``</page>``.

A malformed page fails the read: the parser could otherwise skip every later page of its file unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Only what link jobs need: the title and the text of the dumped revision.
# The text is read as a plain string, because Spark drops text of nothing but white space from an
# element read as a struct; rows hold it as ``revision.text._VALUE``, as with Spark's own inference.
PAGE_TEXT_SCHEMA = "title STRING, revision STRUCT<text: STRING>"
# No real text equals this marker; with the default null text, white space alone would read as null.
_NO_NULL_TEXT = "\u0000"

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST", "nullValue": _NO_NULL_TEXT}


def _nested(pages: DataFrame) -> DataFrame:
    text = F.when(F.col("revision.text") != "", F.col("revision.text"))
    return pages.select("title", F.struct(F.struct(text.alias("_VALUE")).alias("text")).alias("revision"))


def read_page_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read title and text of a dump with row tag ``page``, one task per file; empty text is null."""
    return _nested(spark.read.format("xml").options(rowTag="page", **_XML_OPTIONS).schema(PAGE_TEXT_SCHEMA).load(path))


def read_page_dump_split(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump in parallel byte-range pieces; gives the same rows as :func:`read_page_dump`."""
    records = spark.read.option("lineSep", "</page>").text(path)
    start = F.instr(F.col("value"), "<page>")
    page_xml = F.concat(F.expr("substring(value, instr(value, '<page>'))"), F.lit("</page>"))
    parsed = records.where(start > 0).select(
        F.from_xml(page_xml, PAGE_TEXT_SCHEMA, _XML_OPTIONS).alias("page")
    )
    return _nested(parsed.select("page.*"))


def write_page_dump(pages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows of ``title`` and ``revision.text`` (plain string) as a ``mediawiki`` page dump."""
    (
        pages.write.mode(mode)
        .format("xml")
        .option("rowTag", "page")
        .option("rootTag", "mediawiki")
        .save(path)
    )
