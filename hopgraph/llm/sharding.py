"""Consistent-hash sharding with virtual nodes and bounded loads.

Every shard owns many points on a hash ring.  A document belongs to the shard of the next point
clockwise from its own hash; when that shard is full, it goes on clockwise to the first shard with
room.  Shards are full at the mean load, so all end up equally large, while only the documents that
overflow leave their home shard.

The ring is filled in bulk.  Spark sums the bytes of each arc (the stretch before one point) and size
class, which gives a table whose length depends on the number of points alone.  The large documents
of all arcs are placed first, so that small ones level the shards out.  A document's place within its
arc and size class then tells its shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.session import read_table

SHARDS = 24
POINTS_PER_SHARD = 64
#: The ring has 2 to this power arcs; points lie at their borders.
ARC_BITS = 11
ROW_BYTES = 8


def ring_owners(shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[int]:
    """The shard of the next virtual node clockwise from every arc; a shard's nodes don't depend on the others."""
    arcs = 1 << ARC_BITS
    at = {}
    for shard in reversed(range(shards)):
        at.update(dict.fromkeys(np.random.default_rng([17, shard]).integers(0, arcs, points_per_shard).tolist(), shard))
    owners, owner = [0] * arcs, at[min(at)]
    for arc in reversed(range(arcs)):
        owner = owners[arc] = at.get(arc, owner)
    return owners


def fill_ring(loads: list[tuple[int, int, int, int]], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal out ``(size class, arc, bytes, rows)`` loads clockwise under equal bounds.

    Returns ``(size class, arc, from, to, shard)``: documents of that arc and class whose preceding
    bytes lie in ``[from, to)`` go to that shard.
    """
    total = sum(x[2] for x in loads)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    pieces = []
    for size_class, arc, load, rows in sorted(loads, key=lambda x: (-x[0], x[1])):
        ahead = owners[arc:] + owners[:arc]
        if rows == 1:
            # One document isn't cut: it goes to the first shard that can take it whole.
            shard = next((s for s in ahead if room[s] >= load), max(range(shards), key=room.__getitem__))
            pieces.append((size_class, arc, 0, load, shard))
            room[shard] -= load
            continue
        at = 0
        for shard in ahead:
            taken = min(max(room[shard], 0), load - at)
            if taken:
                pieces.append((size_class, arc, at, at + taken, shard))
                room[shard] -= taken
                at += taken
            if at == load:
                break
    return pieces


def assign_shards(docs: DataFrame, shards: int = SHARDS, points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Shard of every row of ``docs (doc_id, text, ...)`` with shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, the gapless place in the shard from 0 on.  Rows without a
    ``doc_id`` are placed by their text; repeated rows count each on their own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    position = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            position.alias("position"),
        ).withColumns(
            {
                "arc": F.shiftrightunsigned("position", 64 - ARC_BITS).cast("int"),
                "size_class": F.floor(F.log2("size")).cast("int"),
            }
        ),
        "shard-rows",
    )
    loads = rows.groupBy("size_class", "arc").agg(F.sum("size"), F.count(F.lit(1))).collect()
    pieces = pd.DataFrame(
        fill_ring([tuple(x) for x in loads], ring_owners(shards, points_per_shard), shards),
        columns=["size_class", "arc", "from", "to", "shard"],
    ).astype({"size_class": "int32", "arc": "int32", "from": "int64", "to": "int64", "shard": "int32"})
    # At most one piece for each arc and size class, and one more for each shard that fills up.
    pieces = F.broadcast(docs.sparkSession.createDataFrame(pieces, "size_class int, arc int, `from` bigint, `to` bigint, shard int"))
    in_arc = Window.partitionBy("size_class", "arc").orderBy("position", "doc_id", "text_crc32", "size")
    placed = stored(
        rows.withColumn("number", F.row_number().over(in_arc))
        .withColumn("before", F.sum("size").over(in_arc.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(pieces, ["size_class", "arc"])
        .where("before >= `from` AND before < `to`")
        .select("doc_id", "size", "text_crc32", "shard", "size_class", "arc", "from", "number"),
        "sharded-rows",
    )
    key = ["shard", "size_class", "arc", "from"]
    in_shard = Window.partitionBy("shard").orderBy("size_class", "arc", "from")
    firsts = (
        placed.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min("number").alias("first"))
        .withColumn("slots", F.sum("rows").over(in_shard) - F.col("rows"))
        .select(*key, (F.col("slots") - F.col("first")).alias("shift"))
    )
    return placed.join(F.broadcast(firsts), key).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("shift")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole ``documents`` table by equal bytes; they hold for one shard count only."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
