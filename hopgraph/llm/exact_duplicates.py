"""Exact deduplication as a stream with disk-backed state that never expires.

Documents are equal when their texts are the same after all ASCII white space is deleted.  They
arrive in batches of files.  Per digest, the state keeps the row that stays so far (its identifier
and where its content lies) and the number of rows seen; it lives in RocksDB, so it may outgrow the
executors' memory, and it has no watermark, so a copy is found however late it comes.  Rows of one
batch are combined before the shuffle: a text with millions of copies reaches the state as one row
per task.

A hit on the digest is a suspicion.  The full bytes of every such row are compared with those of the
row that stays, and rows that only share the digest are grouped by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.session import read_table, work_dir

#: Bytes of documents that one batch of the stream takes up.
BATCH_BYTES = 64 << 30
#: Copies of one text that are compared in one group.
COPIES_TOGETHER = 1000
#: State on disk; without space allocated ahead, which would be megabytes for each partition.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _digest_state(rows: DataFrame, batch_bytes: int) -> DataFrame:
    """Stream the stored table ``rows`` through the keyed state; return its ``digest``, ``first`` and ``seen``."""
    spark = rows.sparkSession
    (folder,) = {path.rpartition("/")[0] for path in rows.inputFiles()}
    progress = work_dir(spark, "digest-state")
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (
            spark.readStream.schema(rows.schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(folder)
            .groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("seen"))
            .writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = spark.read.format("statestore").load(progress)
    return state.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("seen"))


def _with_other_bytes(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Members ``(row, digest, text)`` whose full text isn't that of the first row of their digest."""
    suspects = members.where("seen > 1").select("row", "digest", "first", "seen")
    texts = stored(
        rows.select("row", "doc.text").join(suspects, "row").withColumn("text", without_space(F.col("text"))),
        "suspected-copies",
    )
    groups = F.ceil(F.col("seen") / COPIES_TOGETHER).cast("int")
    copies = texts.where("row != first.row").withColumn("part", F.pmod(F.xxhash64("row"), groups).cast("int"))
    # The first text is repeated for every thousand copies, so no task compares a whole large group.
    firsts = texts.where("row = first.row").select(
        "digest", F.col("text").alias("first_text"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("part")
    )
    return copies.join(firsts, ["digest", "part"]).where("text != first_text").select("row", "digest", "text")


def copy_groups(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, batch_bytes: int = BATCH_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Group the rows of ``docs (doc_id, text, ...)`` whose texts are equal without white space.

    Of a group, the row with the most code points in its original text stays, then the one with the
    smallest ``doc_id`` (null last), then the earliest.  Returns two stored tables: ``rows`` with
    every input row as struct ``doc`` under a number ``row``, and ``members`` with ``row``,
    ``doc_id``, ``digest``, ``keep_id``, ``keep_row`` and ``group_size`` for every row.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    place = F.struct(
        (-F.length(F.coalesce("doc.text", F.lit("")))).alias("shortness"),
        F.col("doc.doc_id").isNull().alias("unnamed"),
        F.col("doc.doc_id").alias("doc_id"),
        "row",
    )
    rows = stored(rows.select("doc", "row", digest(without_space(F.col("doc.text"))).alias("digest"), place.alias("place")), "copy-rows")
    if not rows.inputFiles():
        return rows, rows.select("row", "doc.doc_id", "digest", F.col("doc.doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size"))
    members = rows.select("row", "place", "digest").join(_digest_state(rows, batch_bytes), "digest")
    members = stored(members, "copy-members")
    others = stored(_with_other_bytes(rows, members), "digest-collisions")
    if not others.isEmpty():
        apart = others.join(members.select("row", "place"), "row")
        exact = apart.groupBy("digest", "text").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("seen"))
        fewer = others.groupBy("digest").agg(F.count(F.lit(1)).alias("fewer"))
        members = (
            members.join(others, "row", "left_anti").join(fewer, "digest", "left")
            .withColumn("seen", F.col("seen") - F.coalesce("fewer", F.lit(0))).drop("fewer")
            .unionByName(apart.join(exact, ["digest", "text"]).drop("text"))
        )
    return rows, members.select(
        "row", "place.doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), F.col("seen").alias("group_size")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The input rows, all columns, without those of which an equal text stays."""
    rows, members = copy_groups(docs)
    dropped = stored(members.where("row != keep_row").select("row"), "dropped-copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table, one row per document."""
    _, members = copy_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return members.select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256")
    )
