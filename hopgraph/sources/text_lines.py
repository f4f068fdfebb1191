"""Line-oriented text files: one string row per newline-ended line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read text files as ``value`` rows split only at ``line_sep``.

    The default splits at ``\\n`` alone, so a carriage return inside or at the end of a line is
    kept as part of the value instead of ending it.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one string column as text, each value followed by a newline."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)
