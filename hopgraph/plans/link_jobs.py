"""Wiki link jobs: extract raw links from page dumps and analyse the link graph they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from hopgraph.functions.links import wiki_links
from hopgraph.operators.hops import hop_distances
from hopgraph.operators.rank import page_rank
from hopgraph.sources.csv_files import read_csv_strings, write_csv

PAGE_TEXT = "revision.text._VALUE"


def page_links(pages: DataFrame, text: str = PAGE_TEXT, keep_text: bool = False) -> DataFrame:
    """``(title, link)``: one row per link occurrence in each page row; null text gives none.

    Extraction is a native regex inside code generation and needs no shuffle.  The page text is
    not copied onto every link unless ``keep_text`` is set.
    """
    cols = [F.col("title"), F.explode(wiki_links(F.col(text))).alias("link")]
    if keep_text:
        cols.insert(1, F.col(text).alias("text"))
    return pages.select(*cols)


def link_adjacency(links: DataFrame) -> DataFrame:
    """``(title, links)``: the distinct link values of each title, sorted."""
    return links.groupBy("title").agg(F.array_sort(F.collect_set("link")).alias("links"))


def inbound_link_counts(links: DataFrame) -> DataFrame:
    """``(link, occurrences, pages)``: occurrences of each raw target and its distinct linking titles.

    Distinct titles are counted by first collapsing (link, title) pairs map-side, so a target
    linked from a fifth of all pages is never gathered as one group of rows.
    """
    pairs = links.groupBy("link", "title").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("link").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("pages")
    )


def top_linked_titles(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, link, pages)``: the ``k`` targets linked from the most titles, ties by link."""
    order = [F.col("pages").desc(), F.col("link").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "link", "pages")


def link_rank(pages: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``(vertex, rank)`` over all titles and link targets, edges the distinct (title, link) pairs."""
    vertices = pages.select(F.col("title").alias("vertex")).unionByName(links.select(F.col("link").alias("vertex")))
    edges = links.select(F.col("title").alias("src"), F.col("link").alias("dst"))
    return page_rank(vertices, edges, damping=damping, tolerance=tolerance)


def link_graph_hops(links: DataFrame, source: str, max_hops: int | None = 3) -> DataFrame:
    """``(name, distance)`` along raw links from the title ``source``."""
    return hop_distances(links.select(F.col("title").alias("name"), F.col("link").alias("friend")), source, max_hops)


def write_link_edges_csv(links: DataFrame, path: str) -> None:
    """Write links as an edge CSV with header ``name,friend``; empty links stay empty strings."""
    write_csv(links.select(F.col("title").alias("name"), F.col("link").alias("friend")), path, header=True)


def link_edges_csv(spark: SparkSession, links: DataFrame, path: str) -> DataFrame:
    """Write links as an edge CSV and return the file read back with its header."""
    write_link_edges_csv(links, path)
    return read_csv_strings(spark, path)
