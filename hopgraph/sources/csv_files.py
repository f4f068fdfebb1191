"""CSV with a header line, every column read as a string.

Both directions use RFC 4180 quoting (a quote inside a value is doubled) and keep surrounding
spaces, which Spark's writer trims by default.  An unquoted empty field reads as null and a quoted
empty field ``""`` as the empty string, so null and empty survive a round trip as themselves.

A large file is read in parallel by cutting it at line feeds, so values must not hold any: writing one
fails the job.  With ``multi_line`` on both sides such values are kept, and each file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker handed to the reader as its null text: no real field equals it, so only unquoted empty
# fields (which the parser reports as missing) become null and a quoted "" stays an empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv_strings(
    spark: SparkSession, path: str, header: bool = True, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files; columns are named by the header and typed string unless ``schema`` is given.

    No pass is spent inferring types, so ``01`` and ``1`` stay different values.
    """
    reader = (
        spark.read.option("header", header)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("lineSep", "\n")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _on_one_line(name: str) -> Column:
    value = F.col(f"`{name}`")
    failure = F.raise_error(F.lit(f"Column {name} holds a line feed: write and read it with multi_line"))
    return F.when(value.contains("\n"), failure.cast("string")).otherwise(value).alias(name)


def write_csv(
    df: DataFrame, path: str, header: bool = False, mode: str = "overwrite", multi_line: bool = False
) -> None:
    """Write ``df`` as CSV part files into ``path``; ``overwrite`` replaces the whole folder."""
    if not multi_line:
        df = df.select(*(_on_one_line(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`") for f in df.schema))
    (
        df.write.mode(mode)
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )
