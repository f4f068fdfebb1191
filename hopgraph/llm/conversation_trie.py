"""The prefix trie of conversations: which openings they share, and how much text sharing would save.

Every distinct opening of one or more conversations is a node.  Conversations are sorted by their
turns and cut into ranges.  A node whose conversations lie in several ranges is an opening of a
conversation at which the ranges are split, so the trie of those splitters, the skeleton, is all that
ranges have in common.  It is sent to every task.  A task reads its range in order, holding only the
path to the current conversation, and finishes all nodes off the skeleton.  For nodes on the skeleton
it returns partial sums, which are added up over all ranges and then along the skeleton.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored

#: Turns in a range, about; and conversations drawn per range to choose the splitters from.
RANGE_TURNS = 100_000
DRAWN_PER_RANGE = 16
_TURN_BYTES = 32
_IDS_AT_ONCE = 8192
_ROWS_AT_ONCE = 5000

_PARTS = (
    "node bigint, parent_node bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_bytes bigint, last_bytes bigint, ends_sha256 string, range bigint, piece bigint, ids string"
)
_COLUMNS = [part.split()[0] for part in _PARTS.split(", ")]
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path``, a digest of 32 bytes for each turn, and ``sizes``, the bytes of the texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("t")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // _TURN_BYTES
    while low < high:
        half = (low + high + 1) // 2
        low, high = (half, high) if a[: half * _TURN_BYTES] == b[: half * _TURN_BYTES] else (low, half - 1)
    return low


class Skeleton:
    """The trie of the splitters; node 0 is the root, and ``nodes[s][d]`` the opening of ``d`` turns of splitter ``s``."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.parents: list[int | None] = [None]
        self.depths = [0]
        self.nodes: list[list[int]] = []
        for k, (path, _) in enumerate(splitters):
            shared = _shared_turns(splitters[k - 1][0], path) if k else 0
            nodes = self.nodes[-1][: shared + 1] if k else [0]
            for depth in range(shared + 1, len(path) // _TURN_BYTES + 1):
                self.parents.append(nodes[-1])
                self.depths.append(depth)
                nodes.append(len(self.parents) - 1)
            self.nodes.append(nodes)

    def range_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def along(self, path: bytes, number: int) -> list[int]:
        """Skeleton nodes among the openings of a path in a range, from the root down."""
        best = [0]
        for s in (number - 1, number):
            if 0 <= s < len(self.splitters):
                shared = _shared_turns(self.splitters[s][0], path)
                if shared >= len(best):
                    best = self.nodes[s][: shared + 1]
        return best


def splitters_of(paths: DataFrame, range_turns: int = RANGE_TURNS) -> list[tuple[bytes, int]]:
    """Conversations at which the sorted paths split into ranges of about equal size, drawn by a hash of their ids."""
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = math.ceil(turns / range_turns)
    if ranges < 2:
        return []
    drawn = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id")).limit(ranges * DRAWN_PER_RANGE).collect()
    drawn = sorted((bytes(r.path), r.conv_id) for r in drawn)
    return sorted({drawn[len(drawn) * k // ranges] for k in range(1, ranges)})


class _Node:
    """An opening on the path to the current conversation."""

    __slots__ = ("children", "conv_id", "ends", "leaves", "members", "pieces", "rows", "saved", "sha", "size", "skeleton")

    def __init__(self, size: int, skeleton: int | None):
        self.size, self.skeleton = size, skeleton
        self.conv_id: int | None = None
        self.members = self.children = self.leaves = self.saved = self.pieces = 0
        self.ends: list[str] = []
        self.sha = None
        self.rows: list[dict] = []  # finished children that wait for this node's least conversation


class RangeTrie:
    """Builds the nodes of one range from its conversations in order."""

    def __init__(self, skeleton: Skeleton, number: int):
        self.skeleton, self.number = skeleton, number
        self.path = b""
        self.open = [_Node(0, 0)]
        self.done: list[dict] = []

    def add(self, path: bytes, conv_id: int, sizes: list[int]) -> None:
        shared = _shared_turns(self.path, path)
        while len(self.open) > shared + 1:
            self._close()
        if len(sizes) > shared:
            skeleton = self.skeleton.along(path, self.number)
            for depth in range(shared + 1, len(sizes) + 1):
                self.open.append(_Node(sizes[depth - 1], skeleton[depth] if depth < len(skeleton) else None))
        self.path = path
        node = self.open[-1]
        node.members += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ends.append(str(conv_id))
        if len(node.ends) == _IDS_AT_ONCE:
            self._flush(node)

    def _flush(self, node: _Node) -> None:
        """Hash the ids held, or return them as one piece where further ranges may hold more."""
        if not node.ends:
            return
        ids = ("," if node.pieces else "") + ",".join(node.ends)
        node.ends = []
        if node.skeleton is None:
            node.sha = node.sha or hashlib.sha256()
            node.sha.update(ids.encode())
        else:
            self.done.append({"node": node.skeleton, "range": self.number, "piece": node.pieces, "ids": ids.lstrip(",")})
        node.pieces += 1

    def _close(self) -> None:
        node = self.open.pop()
        self._flush(node)
        above = self.open[-1] if self.open else None
        sums = {"conv_id": node.conv_id, "n_convs": node.members, "n_children": node.children}
        if node.skeleton is not None:
            sums |= {"node": node.skeleton, "n_leaves": node.leaves, "saved_bytes": node.saved, "last_bytes": node.size}
            self.done.append(sums)
        else:
            leaves = node.leaves if node.children else 1
            saved = node.saved + (node.members - 1) * node.size
            digest = (node.sha or hashlib.sha256()).hexdigest()
            row = sums | {"depth": len(self.open), "n_leaves": leaves, "saved_bytes": saved, "ends_sha256": digest}
            for child in node.rows:
                child["parent_conv_id"] = node.conv_id
            self.done += node.rows
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            if above.skeleton is None:
                above.rows.append(row)
            else:
                self.done.append(row | {"parent_node": above.skeleton})
        if above:
            above.members += node.members
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)

    def finish(self) -> None:
        while self.open:
            self._close()


def _range_parts(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes, partial sums of skeleton nodes and pieces of their conversation ids, from all ranges."""
    schema = pa.schema([(n, pa.string() if n in ("ends_sha256", "ids") else pa.int64()) for n in _COLUMNS])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            number = pa.array([skeleton.range_of(path, conv_id) for path, conv_id in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([number, *batch.columns], ["range", "conv_id", "path", "sizes"])

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            for number, conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if trie is None or trie.number != number:
                    if trie:
                        trie.finish()
                        yield pa.RecordBatch.from_pylist(trie.done, schema)
                    trie = RangeTrie(skeleton, number)
                trie.add(path, conv_id, sizes)
                if len(trie.done) >= _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(trie.done, schema)
                    trie.done = []
        if trie:
            trie.finish()
            yield pa.RecordBatch.from_pylist(trie.done, schema)

    ranges = paths.mapInArrow(numbered, "range bigint, conv_id bigint, path binary, sizes array<bigint>")
    ranges = ranges.repartitionById(len(skeleton.splitters) + 1, F.col("range").cast("int"))
    return ranges.sortWithinPartitions("range", "path", "conv_id").mapInArrow(built, _PARTS)


def _digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each skeleton node, read piece by piece in order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if at != node:
                    if sha:
                        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": sha.hexdigest()}])
                    node, sha = at, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
        if sha:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": sha.hexdigest()}])

    ordered = pieces.select("node", "range", "piece", "ids").repartition("node").sortWithinPartitions("node", "range", "piece")
    return ordered.mapInArrow(hashed, "node bigint, ends_sha256 string")


def _skeleton_nodes(spark: SparkSession, parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Rows of the skeleton nodes: partial sums of all ranges added up, then carried from the leaves to the root."""
    partial = parts.where("last_bytes IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("last_bytes").alias("last_bytes"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
    )
    nodes = {r.node: r.asDict() for r in partial.collect()}
    for k in sorted(nodes, reverse=True):  # children have greater numbers than their parents
        node, parent = nodes[k], nodes.get(skeleton.parents[k])
        node["depth"] = skeleton.depths[k]
        node["saved_bytes"] += max(node["n_convs"] - 1, 0) * node["last_bytes"]
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_bytes"] += node["saved_bytes"]
    names = ["node", *_NODE[:-1]]
    return spark.createDataFrame([tuple(n[c] for c in names) for n in nodes.values()], ", ".join(f"{c} bigint" for c in names))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """All distinct openings of the conversations in ``turns (conv_id, turn, role, text, ...)``.

    Turns stand in the order of ``turn``, null first, equal ones in the order of a digest of their role
    and text.  A null role or text counts as empty; rows without ``conv_id`` are left out.  Conversations
    that may have no turns are named by ``conversations (conv_id)``.  One row per opening:

    * ``conv_id``: the least conversation that begins so, ``depth``: the turns of the opening, and
      ``parent_conv_id``: the ``conv_id`` of the opening without its last turn, null for the root, which
      is the opening without turns;
    * ``n_convs``: conversations that begin so, ``n_children``: openings with one more turn, ``n_leaves``:
      openings from here on that no conversation continues;
    * ``saved_bytes``: text of the openings from here on that need not be stored again;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending and
      comma-joined.

    Without any conversation there are no rows.  The skeleton sent to all tasks holds at most one path per range.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    skeleton = Skeleton(splitters_of(paths, range_turns))
    parts = stored(_range_parts(paths, skeleton), "trie-parts")
    shared = _skeleton_nodes(spark, parts, skeleton)
    digests = _digests(parts.where("ids IS NOT NULL"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    top = shared.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    parents = shared.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("_above"))
    rest = parts.where("ends_sha256 IS NOT NULL").join(F.broadcast(parents), "parent_node", "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return top.select(*_NODE).unionByName(rest.select(*_NODE))
