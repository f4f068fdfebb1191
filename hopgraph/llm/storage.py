"""Intermediate tables of multi-step text jobs, written once to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgraph.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and return it read from there.

    The rows are computed once, survive lost executors, and later steps read only the columns they
    use.  Spark also knows the size of such a table, so it broadcasts it in a join only while it is
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
