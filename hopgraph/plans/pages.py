"""Current-pages table: the latest dumped revision of every page, kept by upserts.

An upsert unions the stored table with a batch of dump rows and keeps, per page id, the greatest
``(revision timestamp, revision id, title, text)``.  That choice is a maximum, so the result does
not depend on batch order or split, and applying a batch twice changes nothing.  The maximum is
a grouped aggregate with a map-side partial step, so a page that appears many times sends one
row per map task across the shuffle.  The table is stored in buckets of page ids, and an upsert
writes only to the buckets of its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.buckets import last_merge, merge_buckets, read_buckets

CURRENT_SCHEMA = "id BIGINT, title STRING, revision_id BIGINT, revision_timestamp TIMESTAMP, text STRING"


def revisions(dump: DataFrame) -> DataFrame:
    """Flat revision rows of a page dump: rows without a revision are dropped."""
    return dump.where(F.col("revision").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"),
        "title",
        F.col("revision.id").cast("bigint").alias("revision_id"),
        F.col("revision.timestamp").alias("revision_timestamp"),
        F.col("revision.text._VALUE").alias("text"),
    )


def latest_revisions(rows: DataFrame) -> DataFrame:
    """One row per page id: the revision with the latest timestamp, ties by the greater revision id."""
    best = F.max(F.struct("revision_timestamp", "revision_id", "title", "text")).alias("best")
    return rows.groupBy("id").agg(best).select(
        "id", "best.title", "best.revision_id", "best.revision_timestamp", "best.text"
    )


def upsert_pages(store: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of dump rows into the current-pages table in ``store``; return the new table."""
    spark = batch.sparkSession
    number = (last_merge(spark, store) or 0) + 1
    merge_buckets(store, number, latest_revisions(revisions(batch)), "id", latest_revisions, CURRENT_SCHEMA)
    return read_buckets(spark, store, latest_revisions, CURRENT_SCHEMA)
