"""Stored word index of the current wiki pages, searched without reading their texts again."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hopgraph.plans.pages import revisions
from hopgraph.session import cut_lineage

WORD = r"[\p{L}\p{M}\p{N}]+"


@F.pandas_udf(StringType())
def folded_word(words: pd.Series) -> pd.Series:
    """Words in lower case and composed form."""
    return words.map(lambda w: unicodedata.normalize("NFC", unicodedata.normalize("NFC", w).lower()), na_action="ignore")


def page_words(dump: DataFrame) -> DataFrame:
    """``(word, id, occurrences)`` for the latest revision of every page of ``dump``."""
    latest = F.max(F.struct("revision_timestamp", "revision_id", "text")).alias("latest")
    texts = revisions(dump).groupBy("id").agg(latest).select("id", "latest.text")
    written = texts.select("id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("written"))
    # Spellings are counted first, so that few words need folding.
    counts = written.groupBy("id", "written").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(folded_word("written").alias("word"), "id", "n").groupBy("word", "id").agg(F.sum("n").alias("occurrences"))


def write_search_index(dump: DataFrame, path: str) -> DataFrame:
    """Write the index of the pages of ``dump`` to the new folder ``path`` and return it.

    Its rows are ``(word, id, occurrences, weight)``: a word weighs more the oftener the page has it and the
    fewer pages do, and nothing if all do.  Rows lie in order of words, so a search reads little of the table,
    and a word that every page has is spread over many files.
    """
    words = cut_lineage(page_words(dump))
    pages = words.select("id").distinct().agg(F.count(F.lit(1)).alias("pages"))
    rarity = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(pages)).select("word", F.log(F.col("pages") / F.col("n")).alias("rarity"))
    # Read from a finished table, so that adaptive execution can split the rows of a frequent word.
    index = words.join(cut_lineage(rarity), "word").select("word", "id", "occurrences", (F.col("occurrences") * F.col("rarity")).alias("weight"))
    index.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)
    return dump.sparkSession.read.schema(index.schema).parquet(path)


def pages_with_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``(id, occurrences, weight)`` of the pages that have ``word``, greatest weight first, from the index at ``path``."""
    wanted = unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).lower())
    return spark.read.parquet(path).where(F.col("word") == wanted).select("id", "occurrences", "weight").orderBy(F.desc("weight"), "id")
