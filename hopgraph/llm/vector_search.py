"""Exact nearest vectors by inner product, from an impact-ordered index read score at a time.

Components become integers, and each integer a sum of signed digits.  A digit is a posting whose impact
is its weight.  The index keeps blocks of vectors, each as one segment of postings per weight, the
greatest weight first.  A search adds the segments of a block to its scores in that order.  What the
segments to come can still change is bounded by the length of their digits times the length of the query
(Cauchy-Schwarz).  The search of a block stops once only few vectors can still reach the scores found so
far; these are scored exactly.

The queries are a stated set, and each block of vectors is compared with all of them: a task keeps the
best vectors of every query over all its blocks, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.session import read_table

SCALE = 256
#: Vectors in a block of the index, and queries scored against one at a time.
BLOCK_VECTORS = 8192
QUERY_ROWS = 256
#: Bytes of query vectors sent to the tasks at once; more queries take further passes over the index.
QUERY_BYTES = 32 << 20
#: A block is left for exact scores when one pair in so many can still be among the best.
FEW = 16
_PAIRS_AT_ONCE = 1 << 16
# Sums of integers below this are exact in 32-bit floating point numbers.
_EXACT_FLOAT = 1 << 24


def usable(vector: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~wrong


def digits(values: np.ndarray) -> list[np.ndarray]:
    """Signed digits of integers for :func:`weights`, the greatest weight first."""
    low = ((values + 8) & 15) - 8
    parts, values = [low], (values - low) >> 4
    while values.any():
        low = ((values + 128) & 255) - 128
        parts.append(low)
        values = (values - low) >> 8
    return parts[::-1]


def weights(n: int) -> list[int]:
    """Weights of ``n`` digits: 1, 16 and then 256 times the one before, in descending order."""
    return [16 << 8 * k for k in range(n - 2, -1, -1)] + [1]


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled and floored components of the vectors of a column, in rows of ``width`` with zeros at the end."""
    sizes = np.asarray(pc.list_value_length(column), np.int64)
    values = np.floor(np.asarray(column.flatten(), np.float64) * scale).astype(np.int64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out[:, :width]


def build_index(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> tuple[DataFrame, int]:
    """Store every usable vector of ``vectors (vec_id, <vector>, ...)`` in blocks; also return the width.

    One row per block: ``ids`` (64-bit integers) and ``segments``, one array of 8-bit digits per weight.
    """
    width = vectors.where(usable(vector)).agg(F.max(F.size(vector))).first()[0] or 0
    width = max(width, 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, held = [], [], 0

        def block() -> pa.RecordBatch:
            segments = [d.astype(np.int8).tobytes() for d in digits(np.concatenate(rows))]
            held_ids = np.concatenate(ids).astype("<i8").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([held_ids]), pa.array([segments])], ["ids", "segments"])

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                ids.append(part.column(0).to_numpy(zero_copy_only=False))
                rows.append(_matrix(part.column(1), width, scale))
                held += part.num_rows
                if held >= BLOCK_VECTORS:
                    yield block()
                    ids, rows, held = [], [], 0
        if held:
            yield block()

    kept = vectors.where(usable(vector) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint"), vector)
    return stored(kept.mapInArrow(blocks, "ids binary, segments array<binary>"), "vector-index"), width


def _longest(vectors: np.ndarray) -> float:
    return math.sqrt(float((vectors.astype(np.float64) ** 2).sum(1).max()))


class BestRows:
    """The ``k`` best vectors of each query so far, by score and then by id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add_block(self, ids: np.ndarray, segments: list[np.ndarray]) -> None:
        """Compare all queries with a block of vectors, given as digits by descending weight."""
        steps = [w * s.astype(np.int64) for w, s in zip(weights(len(segments)), segments, strict=True)]
        exact = sum(steps)
        # Greatest length of what is left of any vector after each segment.
        left, rest = [], exact
        for step in steps:
            rest = rest - step
            left.append(_longest(rest))
        sums = (_longest(exact) + left[0] + 1) * (self.lengths.max() + 1)
        kind = np.float32 if sums < _EXACT_FLOAT else np.float64
        columns = [step.astype(kind).T for step in steps]
        for a in range(0, len(self.queries), QUERY_ROWS):
            rows = slice(a, a + QUERY_ROWS)
            asked = self.queries[rows].astype(kind)
            partial = np.zeros((len(asked), len(ids)), kind)
            for column, rest in zip(columns, left, strict=True):
                partial += asked @ column
                query, place = self._reachable(rows, partial, self.lengths[rows] * rest)
                if len(query) * FEW <= partial.size:
                    break
            for b in range(0, len(query), _PAIRS_AT_ONCE):
                self._rescore(ids, exact, query[b : b + _PAIRS_AT_ONCE] + a, place[b : b + _PAIRS_AT_ONCE])

    def _reachable(self, rows: slice, partial: np.ndarray, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector that may be among the best, scores being off by ``slack`` at most."""
        floor = self.scores[rows, -1].astype(np.float64)
        place = partial.shape[1] - self.k - 1
        if place >= 0 and (floor < 0).any():
            # One of the k + 1 best may be the query's own vector.
            floor = np.maximum(floor, np.partition(partial, place, axis=1)[:, place] - slack - 1)
        return np.nonzero(partial >= (floor - slack - 1)[:, None])

    def _rescore(self, ids: np.ndarray, exact: np.ndarray, query: np.ndarray, place: np.ndarray) -> None:
        other = ids[place] != self.query_ids[query]
        query, place = query[other], place[other]
        scores = np.einsum("ij,ij->i", self.queries[query], exact[place])
        asked = np.unique(query)
        query = np.concatenate([query, np.repeat(asked, self.k)])
        scores = np.concatenate([scores, self.scores[asked].ravel()])
        found = np.concatenate([ids[place], self.ids[asked].ravel()])
        order = np.lexsort((found, -scores.astype(np.float64), query))
        starts = np.searchsorted(query[order], asked)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[asked], self.ids[asked] = scores[best], found[best]

    def rows(self) -> pa.RecordBatch:
        there = self.scores > np.iinfo(np.int64).min
        query = np.broadcast_to(self.query_ids[:, None], there.shape)
        return pa.RecordBatch.from_arrays(
            [pa.array(query[there]), pa.array(self.ids[there]), pa.array(self.scores[there])], ["query_id", "vec_id", "score"]
        )


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query vector.

    ``vectors`` and ``queries`` hold ``(vec_id, <vector>, ...)``; components are multiplied by ``scale``
    and rounded down before they are compared, so scores are integers.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores are ranked by ``vec_id``.  A vector is never found by
    a query of the same id.  Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors count as if zeros followed, and of longer queries only as many components as the
    longest vector has.  Ids are expected once: repeated rows of a vector are
    ranked one by one, and of the rows of one query id the greatest vector is taken.
    """
    spark = vectors.sparkSession
    index, width = build_index(vectors, vector, scale)
    asked = queries.where(usable(vector) & F.col("vec_id").isNotNull())
    asked = stored(asked.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max(vector).alias(vector)), "vector-queries")
    passes = max(1, math.ceil(asked.count() * width * 8 / QUERY_BYTES))
    found = [_search(spark, index, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == p), width, k, scale) for p in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(spark: SparkSession, index: DataFrame, queries: DataFrame, width: int, k: int, scale: int) -> DataFrame:
    """The best rows of each part of the index for a bounded number of queries."""
    table = queries.toArrow()
    ids = table.column(0).to_numpy().astype(np.int64)
    matrix = _matrix(table.column(1).combine_chunks(), width, scale) if len(ids) else np.zeros((0, width), np.int64)
    sent = spark.sparkContext.broadcast((ids, matrix))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = sent.value
        if not len(ids):
            return
        kept = BestRows(ids, matrix, k)
        for batch in batches:
            for block in batch.to_pylist():
                segments = [np.frombuffer(s, np.int8).reshape(-1, matrix.shape[1]) for s in block["segments"]]
                kept.add_block(np.frombuffer(block["ids"], "<i8"), segments)
        yield kept.rows()

    return index.mapInArrow(best, "query_id bigint, vec_id bigint, score bigint")


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest rows of the ``embeddings`` table for each row whose id is a multiple of ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)
