"""Edge lists cleaned for traversal, and how the graph they form grows day by day."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def clean_handle(handles: pd.Series) -> pd.Series:
    """Lower case, composed Unicode form, no outer spaces.  Spark has no function for Unicode forms."""
    return handles.map(lambda h: unicodedata.normalize("NFC", unicodedata.normalize("NFC", h).lower()).strip(" "), na_action="ignore")


def _edges(rows: DataFrame) -> DataFrame:
    """``(name, friend, first_added_at, edge_rows)`` of the rows with both ends."""
    return rows.where("name IS NOT NULL AND friend IS NOT NULL").groupBy("name", "friend").agg(
        F.min("added_at").alias("first_added_at"), F.count(F.lit(1)).alias("edge_rows")
    )


def clean_edge_list(edges: DataFrame) -> DataFrame:
    """One row per pair of clean handles, with its first date and number of input rows.

    Repeats are counted before the handles are cleaned, so each distinct pair is cleaned once.
    """
    cleaned = _edges(edges).withColumns({"name": clean_handle("name"), "friend": clean_handle("friend")})
    return cleaned.groupBy("name", "friend").agg(
        F.min("first_added_at").alias("first_added_at"), F.sum("edge_rows").alias("edge_rows")
    )


def daily_graph_growth(edges: DataFrame) -> DataFrame:
    """``(day, new_edges, new_handles, edges, handles)`` for every UTC day from the first edge to the last.

    An edge counts on the day of its earliest row, and a handle on that of its first edge.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("first_added_at") / F.lit(86_400_000_000)).cast("int"))
    dated = _edges(edges).where("first_added_at IS NOT NULL").select("name", "friend", utc_day.alias("day"))
    handles = dated.select(F.explode(F.array("name", "friend")).alias("handle"), "day").groupBy("handle").agg(F.min("day").alias("day"))
    by_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("new_edges"))
    handles_by_day = handles.groupBy("day").agg(F.count(F.lit(1)).alias("new_handles"))
    days = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    # One row per day is left here, so a single running sum is small at any number of edges.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(by_day, "day", "left").join(handles_by_day, "day", "left").na.fill(0)
    return filled.select(
        "day", "new_edges", "new_handles", F.sum("new_edges").over(so_far).alias("edges"), F.sum("new_handles").over(so_far).alias("handles")
    )
