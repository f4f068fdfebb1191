"""How the links of wiki pages changed: from when until when each page linked to each target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.functions.links import wiki_links
from hopgraph.plans.link_jobs import PAGE_TEXT


def page_link_history(pages: DataFrame) -> DataFrame:
    """``(id, link, valid_from, valid_to)``: every unbroken run of versions of a page that have a link.

    A version is what a page was at one time; of several rows for that time, those with the greatest
    revision id count.  ``valid_to`` is the time of the first version without the link, null while the last
    one has it.  Rows without a time are left out.  Texts are read in place: only their links are shuffled.
    """
    rows = pages.where("revision.timestamp IS NOT NULL").select(
        "id", F.col("revision.timestamp").alias("at"), F.coalesce("revision.id", F.lit(-(2**63))).alias("revision"),
        F.array_distinct(wiki_links(F.col(PAGE_TEXT))).alias("links"),
    )
    by_time = Window.partitionBy("id").orderBy("at")
    versions = (
        rows.groupBy("id", "at").agg(F.max("revision").alias("revision"))
        .select("id", "at", "revision", F.row_number().over(by_time).alias("version"), F.lead("at").over(by_time).alias("until"))
    )
    links = rows.select(F.col("id").alias("page"), "at", "revision", F.explode("links").alias("link")).distinct()
    in_versions = versions.join(
        links.withColumnsRenamed({"at": "link_at", "revision": "link_revision"}),
        F.col("id").eqNullSafe(F.col("page")) & (F.col("at") == F.col("link_at")) & (F.col("revision") == F.col("link_revision")),
    )
    # Versions that follow one another keep the same distance to their rank among those with the link.
    rank = F.row_number().over(Window.partitionBy("id", "link").orderBy("version"))
    return (
        in_versions.select("id", "link", "at", "until", "version", (F.col("version") - rank).alias("run"))
        .groupBy("id", "link", "run")
        .agg(F.min("at").alias("valid_from"), F.max_by("until", "version").alias("valid_to"))
        .drop("run")
    )
