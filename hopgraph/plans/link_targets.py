"""Wiki links resolved to the pages they lead to, and an audit of every page by its links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.link_jobs import PAGE_TEXT, page_links


def target_part(link: str | Column) -> Column:
    """The part of a raw link that names a page: up to the first ``|`` or ``#``, without outer spaces."""
    return F.trim(F.regexp_extract(link, r"^[^|#]*", 0))


def _first_letter_folded(title: str) -> Column:
    return F.concat(F.lower(F.substring(title, 1, 1)), F.expr(f"substring({title}, 2)"))


def link_target_titles(links: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, link, target)`` for the distinct pairs of ``links (title, link)``.

    ``target`` is the title in ``titles (title)`` that equals the link's page name or, failing that,
    the least one that differs only in the case of its first letter; null if there is none.  Every
    distinct page name is looked up once, however many pages link to it.
    """
    pairs = links.select("title", "link").distinct().withColumn("_part", target_part("link"))
    known = titles.where("title IS NOT NULL").select("title").distinct()
    folded = known.groupBy(_first_letter_folded("title").alias("_folded")).agg(F.min("title").alias("_near"))
    parts = pairs.where("_part != ''").select("_part").distinct()
    found = (
        parts.withColumn("_folded", _first_letter_folded("_part"))
        .join(known.select(F.col("title").alias("_part"), F.col("title").alias("_same")), "_part", "left")
        .join(folded, "_folded", "left")
        .select("_part", F.coalesce("_same", "_near").alias("target"))
        .where("target IS NOT NULL")
    )
    return pairs.join(found, "_part", "left").select("title", "link", "target")


def current_pages(dump: DataFrame) -> DataFrame:
    """Dump rows that hold the latest revision of their page id: latest timestamp, then greatest revision id."""
    rows = dump.where("revision IS NOT NULL").withColumn("_version", F.struct("revision.timestamp", "revision.id"))
    latest = rows.groupBy(F.col("id").alias("_id")).agg(F.max("_version").alias("_latest"))
    is_latest = F.col("id").eqNullSafe(F.col("_id")) & F.col("_version").eqNullSafe(F.col("_latest"))
    return rows.join(latest, is_latest, "left_semi").drop("_version")


def page_link_audit(dump: DataFrame) -> DataFrame:
    """``(title, pages_in, pages_out, broken)`` for every title of a page dump.

    Counts other pages that link to the title, other pages it links to, and its distinct links that
    name a page which does not exist.  Only current revisions count.
    """
    titles = dump.select("title").distinct()
    links = link_target_titles(page_links(current_pages(dump), PAGE_TEXT), titles)
    between = links.where("target != title").select("title", "target").distinct()
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counted = (
        between.select(F.col("target").alias("title"), one.alias("pages_in"), none.alias("pages_out"), none.alias("broken"))
        .unionByName(between.select("title", none.alias("pages_in"), one.alias("pages_out"), none.alias("broken")))
        .unionByName(
            links.where(F.col("target").isNull() & (target_part("link") != ""))
            .select("title", none.alias("pages_in"), none.alias("pages_out"), one.alias("broken"))
        )
        .unionByName(titles.select("title", none.alias("pages_in"), none.alias("pages_out"), none.alias("broken")))
    )
    return counted.groupBy("title").agg(*(F.sum(c).alias(c) for c in ("pages_in", "pages_out", "broken")))
