"""Queries over ``wiki_dump``, a page dump read with a fixed nested schema, one row per page element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.links import extract_all
from hopgraph.operators.user_code import links_in_text, scalar_udf as as_column_function
from hopgraph.plans import link_jobs, link_targets
from hopgraph.plans.link_history import page_link_history as link_history
from hopgraph.plans.pages import upsert_pages
from hopgraph.plans.search_index import write_search_index
from hopgraph.session import read_table, work_dir

# A title present at every scale of the data, linked from about a fifth of all pages.
PORTAL = "Velmont Portal"
# Category links: the name after "Category:" up to the closing brackets, on one line.
CATEGORY_PATTERN = r"\[\[Category:([^\]\n]*)\]\]"


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_dump")


def page_links_table(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, link)`` for every link occurrence of every dump row."""
    return link_jobs.page_links(_dump(spark, folder))


# Link extraction in DuckDB: RE2 has no lookaround, so the pattern consumes the brackets.  Java's
# lookbehind also finds an empty link right after a match whose bracket-prefixed text ends in
# "[[", which the second branch adds.
PAGE_LINKS_SQL = r"""
WITH m AS (
  SELECT title, unnest(regexp_extract_all(revision.text._VALUE, '\[\[([^\]\n\r\x{85}\x{2028}\x{2029}]*)\]', 1)) AS link
  FROM wiki_dump)
SELECT title, link FROM m
UNION ALL
SELECT title, '' FROM m WHERE link <> '' AND ('[[' || link) LIKE '%[['
"""


def nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """Title and page text, the text pulled by its dotted path and named after its leaf."""
    return _dump(spark, folder).select("title", F.col("revision.text._VALUE"))


NESTED_FIELD_SQL = "SELECT title, revision.text._VALUE AS _VALUE FROM wiki_dump"


def regex_extract_all(spark: SparkSession, folder: str) -> DataFrame:
    """Title and the category names its text links to, in order."""
    dump = _dump(spark, folder)
    return dump.select("title", extract_all(F.col("revision.text._VALUE"), CATEGORY_PATTERN, 1).alias("categories"))


REGEX_EXTRACT_ALL_SQL = r"""
SELECT title, regexp_extract_all(revision.text._VALUE, '\[\[Category:([^\]\n]*)\]\]', 1) AS categories FROM wiki_dump
"""


def scalar_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Title and the links of its text, found by a user function returning ``array<string>``."""
    links = as_column_function(links_in_text, "array<string>")
    return _dump(spark, folder).select("title", links(F.col("revision.text._VALUE")).alias("links"))


def link_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw link targets of every title that has links."""
    return link_jobs.link_adjacency(page_links_table(spark, folder))


LINK_ADJACENCY_SQL = f"""
SELECT title, list_sort(list(DISTINCT link)) AS links FROM ({PAGE_LINKS_SQL}) GROUP BY title
"""


def inbound_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct linking titles of every raw link target."""
    return link_jobs.inbound_link_counts(page_links_table(spark, folder))


INBOUND_LINK_COUNTS_SQL = f"""
SELECT link, CAST(COUNT(*) AS BIGINT) AS occurrences, CAST(COUNT(DISTINCT title) AS BIGINT) AS pages
FROM ({PAGE_LINKS_SQL}) GROUP BY link
"""


def page_link_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when until when each page linked to each target, over all its dumped revisions."""
    return link_history(_dump(spark, folder))


PAGE_LINK_HISTORY_SQL = r"""
WITH r AS (SELECT id, revision.id AS rev, revision.timestamp AS ts, revision.text._VALUE AS text FROM wiki_dump WHERE revision.timestamp IS NOT NULL),
     v AS (SELECT id, ts, MAX(rev) AS rev, LEAD(ts) OVER (PARTITION BY id ORDER BY ts) AS until, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts) AS n
           FROM r GROUP BY id, ts),
     m AS (SELECT v.*, unnest(regexp_extract_all(text, '\[\[([^\]\n\r\x{85}\x{2028}\x{2029}]*)\]', 1)) AS link
           FROM r JOIN v ON r.id IS NOT DISTINCT FROM v.id AND r.ts = v.ts AND r.rev IS NOT DISTINCT FROM v.rev),
     l AS (SELECT id, ts, until, n, link FROM m UNION SELECT id, ts, until, n, '' FROM m WHERE link <> '' AND ('[[' || link) LIKE '%[['),
     g AS (SELECT *, n - ROW_NUMBER() OVER (PARTITION BY id, link ORDER BY n) AS run FROM l)
SELECT id, link, MIN(ts) AS valid_from, CASE WHEN COUNT(until) = COUNT(*) THEN MAX(until) END AS valid_to FROM g GROUP BY id, link, run
"""


def top_linked_titles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` link targets linked from the most titles."""
    return link_jobs.top_linked_titles(link_jobs.inbound_link_counts(page_links_table(spark, folder)), k)


TOP_LINKED_TITLES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pages DESC, link) AS INTEGER) AS rank, link, pages
FROM ({INBOUND_LINK_COUNTS_SQL}) ORDER BY pages DESC, link LIMIT 10
"""


def link_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Random-surfer score of every title and link target."""
    return link_jobs.link_rank(_dump(spark, folder), page_links_table(spark, folder), damping=damping)


def link_graph_hops(spark: SparkSession, folder: str, source: str = PORTAL, max_hops: int = 3) -> DataFrame:
    """Fewest link hops from the title ``source`` within ``max_hops``."""
    return link_jobs.link_graph_hops(page_links_table(spark, folder), source, max_hops)


LINK_GRAPH_HOPS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT title AS name, link AS friend FROM ({PAGE_LINKS_SQL})),
walk(name, hops) AS (
  SELECT DISTINCT name, 0 FROM e WHERE name = '{PORTAL}'
  UNION
  SELECT e.friend, w.hops + 1 FROM walk w JOIN e ON e.name = w.name WHERE w.hops < 3)
SELECT name, CAST(MIN(hops) AS INTEGER) AS distance FROM walk GROUP BY name
"""


def link_edges_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's links written as a ``name,friend`` edge CSV and read back."""
    return link_jobs.link_edges_csv(spark, page_links_table(spark, folder), work_dir(spark, "link-edges"))


LINK_EDGES_CSV_SQL = f"SELECT title AS name, link AS friend FROM ({PAGE_LINKS_SQL})"


def page_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The dump merged into an empty current-pages table: the latest revision of every page."""
    return upsert_pages(work_dir(spark, "current-pages"), _dump(spark, folder))


PAGE_CURRENT_UPSERT_SQL = """
SELECT id, arg_max(title, (revision.timestamp, revision.id, title, revision.text._VALUE)) AS title,
       CAST(max((revision.timestamp, revision.id, title, revision.text._VALUE))[2] AS BIGINT) AS revision_id,
       max((revision.timestamp, revision.id, title, revision.text._VALUE))[1] AS revision_timestamp,
       max((revision.timestamp, revision.id, title, revision.text._VALUE))[4] AS text
FROM wiki_dump WHERE revision IS NOT NULL GROUP BY id
"""


def page_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stored index of the words of all current pages, weighted for ranking."""
    return write_search_index(_dump(spark, folder), work_dir(spark, "page-search-index"))


PAGE_SEARCH_INDEX_SQL = r"""
WITH p AS (SELECT id, max((revision.timestamp, revision.id, revision.text._VALUE))[3] AS text FROM wiki_dump WHERE revision IS NOT NULL GROUP BY id),
     w AS (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}\p{N}]+')) AS word FROM p),
     c AS (SELECT word, id, COUNT(*) AS occurrences FROM w GROUP BY word, id)
SELECT word, id, occurrences, occurrences * ln((SELECT COUNT(DISTINCT id) FROM c) / COUNT(*) OVER (PARTITION BY word)) AS weight FROM c
"""


def link_target_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct link of every page with the existing title it leads to."""
    return link_targets.link_target_titles(page_links_table(spark, folder), _dump(spark, folder).select("title"))


def page_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pages in, pages out and broken links of every title, to find orphans and dead ends."""
    return link_targets.page_link_audit(_dump(spark, folder))
