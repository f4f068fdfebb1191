"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set is its distinct runs of five words.  Two documents are linked when their sets have
a Jaccard similarity of at least 0.75; documents connected by links form a group.

The forest holds every distinct set in several trees.  Tree ``t`` sorts the sets by their signature
read from position ``4 t`` on, so sets that agree on many leading values, the likely near copies,
stand side by side.  Candidates of a set are, in every tree where it shares at least three leading
values with another set:

* its neighbour in the sorted order, the one with the longest common prefix; and
* the most central set of its region, that is the one that shares prefixes with the most other sets.
  In a group of edited copies this is usually the text they were made from, to which the copies are
  closer than to one another.

Both need one pair for each set and tree, however large the region.  Crowded regions are cut at a
greater depth before they are sorted, so no task has to hold a whole group of copies.  A candidate is
dropped only when its signatures agree far less than the threshold asks; every other one is confirmed
on the full sets.

In a region of more than two sets, others may stand between two that are linked.  The links that are
still missing there are found exactly, by the prefix rule of set joins: when every set is read from its
rarest shingle on, two similar sets share one of their first few.  Only sets in different groups are
paired, and a shingle pairs the few that are not in its largest group with the rest, so a large group of
copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.llm.tasks import freed
from hopgraph.llm.words import SPACED_WORDS, mixed, text_slices, word_hashes
from hopgraph.operators.components import weak_components
from hopgraph.session import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TREES = 24
VALUES = 4 * TREES
#: Leading signature values that two sets must share in a tree to be candidates there.
MIN_DEPTH = 3
#: Signature values that a tree sorts by.
SORT_DEPTH = 12
#: Regions with more sets than this are cut at twice the depth, and again for every further factor.
REGION_SETS = 100_000
#: Signatures of true links agree on 75 of 100 values; fewer than 50 happens to less than one in a million.
MIN_AGREEMENT = 0.5

_FACTORS = np.random.default_rng(7).integers(1, 2**62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(8).integers(1, 2**62, VALUES, dtype=np.uint64)
_ROWS_AT_ONCE = 2048
_SETS_AT_ONCE = 512
#: Sets that are counted to tell frequent shingles from rare ones, and frequent shingles remembered.
SAMPLE_SETS = 20_000
FREQUENT_SHINGLES = 500_000


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's word runs; a shorter text is one run, a blank one has none."""
    for _, _, data, offsets in text_slices(column):
        words, firsts = word_hashes(data, offsets, SPACED_WORDS)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
        runs = mixed(runs)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mixed(np.array([whole]) * np.uint64(31) + w)[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``VALUES`` hash functions, as big-endian 32-bit integers."""
    least = np.full(VALUES, 2**32 - 1, np.uint64)
    for k in range(0, len(shingles), _ROWS_AT_ONCE):
        part = (shingles[k : k + _ROWS_AT_ONCE, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(least, part.min(0), out=least)
    return least.astype(">u4")


def _set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    again = mixed(shingles + np.uint64(0x632BE59BD9B4E019))
    return np.array([shingles.sum(dtype=np.uint64), again.sum(dtype=np.uint64)], np.uint64).tobytes()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            digests.append(_set_digest(s) if len(s) else None)
            signatures.append(signature(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 256):
            sets = list(shingle_sets(batch.column(0).slice(k, 256)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"],
            )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs ``(a, b, signature_a, signature_b)`` whose signatures agree on enough values."""
    for batch in batches:
        x, y = (
            np.frombuffer(b"".join(batch.column(k).to_pylist()), ">u4").reshape(-1, VALUES) for k in (2, 3)
        )
        yield batch.select([0, 1]).filter(pa.array((x == y).mean(axis=1) >= MIN_AGREEMENT))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3), strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            keep.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of the distinct sets ``(set_id, signature)`` that the forest holds for likely links.

    Also returns the ``set_id`` of all sets in regions of more than two, where a link can have been missed.
    """
    leading = [F.substring(F.concat("signature", "signature"), 16 * t + 1, 4 * MIN_DEPTH) for t in range(TREES)]
    leaves = sets.select("set_id", F.posexplode(F.array(*leading)).alias("tree", "leading")).select(
        "set_id", "tree", F.xxhash64("tree", "leading").alias("region")
    )
    regions = leaves.groupBy("region").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = stored(leaves.join(regions, "region"), "forest-regions")
    weights = shared.groupBy("set_id").agg(F.sum("sets").alias("weight"))
    depth = F.least(F.lit(SORT_DEPTH), MIN_DEPTH * F.ceil(F.log("sets") / F.log(F.lit(REGION_SETS))))
    members = stored(
        shared.join(weights.join(sets, "set_id"), "set_id")
        .withColumn("path", F.expr(f"substring(concat(signature, signature), 16 * tree + 1, {4 * SORT_DEPTH})"))
        .withColumn("branch", F.col("path").substr(F.lit(1), (4 * depth).cast("int"))),
        "forest-members",
    )
    centres = members.groupBy("region").agg(F.max(F.struct("weight", "set_id", "signature")).alias("other"))
    to_centre = members.join(centres, "region")
    in_order = Window.partitionBy("region", "branch").orderBy("path", "set_id")
    to_next = members.withColumn("other", F.lead(F.struct("weight", "set_id", "signature")).over(in_order))
    pairs = (
        to_centre.select("set_id", "signature", "other")
        .unionByName(to_next.select("set_id", "signature", "other"))
        .where("set_id != other.set_id")
        .selectExpr("set_id AS a", "other.set_id AS b", "signature AS signature_a", "other.signature AS signature_b")
        .mapInArrow(freed(_likely), "a binary, b binary")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return pairs, shared.where("sets > 2").select("set_id").distinct()


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that repeat in a bounded sample of sets, the most frequent last.

    They only decide the order in which sets are read: a better one means fewer pairs to check.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(found, return_counts=True)], ["shingle", "n"])

    share = min(1.0, SAMPLE_SETS / max(1, sets.count()))
    chance = F.pmod(F.xxhash64("set_id"), F.lit(1 << 30)) / (1 << 30)
    counts = sets.where(chance < share).select("shingles").mapInArrow(freed(counted), "shingle bigint, n bigint")
    repeated = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    top = repeated.orderBy(F.col("n").desc(), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    return top.column("shingle").to_numpy().astype(np.int64).view(np.uint64)[::-1]


def crowded_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of ``sets (set_id, shingles)`` in different ``groups (set_id, component)`` that may be similar enough.

    No similar pair is left out.  Sets without a group are groups of their own.
    """
    frequent = _frequent_shingles(sets)
    by_value = np.argsort(frequent)
    ordered = frequent[by_value]

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rarest shingles of each set; ``few`` marks those that a set of at least its size must share one of."""
        for batch in batches:
            for k in range(0, len(batch), _SETS_AT_ONCE):
                part = batch.slice(k, _SETS_AT_ONCE)
                found, few, sizes, rows, places = [], [], [], [], []
                for row, data in enumerate(part.column(2).to_pylist()):
                    shingles = np.frombuffer(data, np.uint64)
                    rank = np.zeros(len(shingles), np.int64)
                    if len(ordered):
                        place = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
                        rank = np.where(ordered[place] == shingles, by_value[place] + 1, 0)
                    n = len(shingles)
                    # Shared shingles are at least 3/4 of the larger set and 6/7 of the smaller one.
                    first = shingles[np.lexsort((shingles, rank))[: n - (3 * n + 3) // 4 + 1]]
                    found.append(first)
                    few.append(np.arange(len(first)) < n - (6 * n + 6) // 7 + 1)
                    sizes.append(np.full(len(first), n))
                    rows.append(np.full(len(first), row))
                    places.append(np.arange(len(first)))
                rows = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), part.column(0).take(rows), part.column(1).take(rows),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(few)), pa.array(np.concatenate(places))],
                    ["shingle", "set_id", "component", "size", "few", "place"],
                )

    known = sets.join(groups, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component"), "shingles")
    rows = stored(
        known.mapInArrow(freed(leading), "shingle bigint, set_id binary, component binary, size bigint, few boolean, place bigint"), "rare-shingles"
    )
    largest = F.max(F.struct("n", "component")).alias("top")
    crossing = (
        rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max("few").alias("few"))
        .groupBy("shingle").agg(largest, F.count(F.lit(1)).alias("groups"), F.max("few").alias("few"))
        .where("groups > 1 AND few").select("shingle", F.col("top.component").alias("largest"))
    )
    near = stored(rows.join(crossing, "shingle").withColumn("main", F.col("component") == F.col("largest")).drop("largest"), "shared-rare-shingles")
    small = near.where("few").select("shingle", *(F.col(c).alias(f"small_{c}") for c in ("set_id", "component", "size", "main", "place")))
    # The first shingle that two sets share leaves enough of both for all that they must share.
    enough = "7 * least(size - place, small_size - small_place) >= 3 * (size + small_size)"
    fits = f"component != small_component AND small_size <= size AND 4 * small_size >= 3 * size AND {enough}"
    met = small.where("NOT small_main").join(near, "shingle").where(fits).unionByName(
        small.where("small_main").join(near.where("NOT main"), "shingle").where(fits)
    )
    return met.select(F.least("set_id", "small_set_id").alias("a"), F.greatest("set_id", "small_set_id").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return (
        pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
        .select("a", "b", "shingles_a", "shingles_b")
        .mapInArrow(freed(_confirmed), "a binary, b binary")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the near copies among ``docs (doc_id, text, ...)``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (whether that is the row's own).  Null texts and
    texts without words have an empty set and stand alone.  Rows whose ``doc_id`` is null are grouped
    with equal sets only.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(freed(_signed), f"doc_id {id_type}, n_shingles bigint, set_id binary, signature binary"), "signatures"
    )
    filled = signed.where("set_id IS NOT NULL")
    # Equal sets count once from here on; the group of a set is named by its smallest document.
    firsts = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    signatures = filled.join(firsts.withColumnRenamed("first_id", "doc_id"), ["set_id", "doc_id"]).dropDuplicates(["set_id"])
    pairs, crowded = candidate_pairs(signatures.select("set_id", "signature"))
    pairs = stored(pairs, "candidates")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(crowded).distinct().join(firsts, "set_id")
    wanted = stored(paired.select(F.col("first_id").alias("doc_id")), "candidate-ids")
    sets = stored(
        texts.join(wanted, "doc_id").select("text").mapInArrow(freed(_sets), "set_id binary, shingles binary")
        .dropDuplicates(["set_id"]),
        "candidate-sets",
    )
    links = stored(_links(pairs, sets), "links")
    groups = stored(weak_components(links, "a", "b").toDF("set_id", "component"), "forest-groups")
    missing = stored(_links(crowded_pairs(sets.join(crowded, "set_id", "left_semi"), groups), sets), "links-in-crowded-regions")
    links = links.unionByName(missing)
    linked = stored(weak_components(links, "a", "b").toDF("set_id", "component"), "linked-sets")
    names = linked.join(firsts, "set_id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = firsts.join(linked.join(names, "component").drop("component"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").eqNullSafe(component)).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
