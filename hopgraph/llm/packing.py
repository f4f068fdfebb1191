"""Sum-of-squares packing: whole documents as token ids in training windows of fixed length.

Every scan partition is packed on its own as its rows stream by.  An array counts the partly filled
windows at each fill level.  A document goes to the level for which the sum of the squared counts
becomes smallest, a new window counting as level 0.  That keeps all levels sparse, so that windows
for the remainders of later documents stay at hand and few windows remain open.  Documents longer
than a window fill whole windows first.  The windows still open at the end of a partition are poured
together, which cuts a few documents and leaves at most one window with padding per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.tasks import freed
from hopgraph.llm.tokens import TextEncoder, default_tokenizer
from hopgraph.session import read_table

WINDOW_TOKENS = 2048
DOCUMENT_END = 1
_PIECES_AT_ONCE = 2000

# A piece: document, first token in it, token ids, tokens of the whole document.
Piece = tuple[object, int, np.ndarray, int]


class SumOfSquaresPacker:
    """Online packing of pieces into windows; closed windows are returned as lists of pieces."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level that a piece joins: least sum of squared counts afterwards, fullest among equals."""
        before = self.counts[: self.size - length + 1]
        change = 1 - 2 * before
        change[before == 0] = 4 * (self.counts.max() + 1)
        change[0] = 0
        change[:-1] += 2 * self.counts[length : self.size] + 1
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) // self.size * self.size
        for a in range(0, whole, self.size):
            yield [(doc, a, ids[a : a + self.size], len(ids))]
        if whole == len(ids):
            return
        rest = len(ids) - whole
        level = self.level_for(rest)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append((doc, whole, ids[whole:].copy(), len(ids)))
        if level + rest == self.size:
            yield window
        else:
            self.open[level + rest].append(window)
            self.counts[level + rest] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Pour the open windows together, fullest first, cutting pieces where a window is full."""
        window, room = [], self.size
        for level in range(self.size - 1, 0, -1):
            for doc, start, ids, total in (p for w in self.open[level] for p in w):
                while len(ids):
                    window.append((doc, start, ids[:room], total))
                    taken = len(window[-1][2])
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        yield window
                        window, room = [], self.size
        if window:
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window_tokens: int = WINDOW_TOKENS, end_id: int = DOCUMENT_END
) -> DataFrame:
    """Pack ``docs (doc_id, text, ...)`` into windows of ``window_tokens`` ids.

    Each document is its token ids and then ``end_id``; a null text is empty.  One row per piece:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in that window).
    Pieces of a window follow each other without gaps.  Repeated rows are packed each on their own.
    """
    id_field = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = SumOfSquaresPacker(window_tokens), TextEncoder(tokenizer_path)
        context = TaskContext.get()
        number = (context.partitionId() if context else 0) << 33
        rows: list[tuple] = []
        id_type = None

        def place(windows: Iterator[list[Piece]]) -> None:
            nonlocal number
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for texts in batches:
            id_type, doc_ids = texts.schema.field(0).type, texts.column(0).to_pylist()
            for first, ids, offsets in encoder.encode(texts.column(1)):
                for k in range(len(offsets) - 1):
                    place(packer.add(doc_ids[first + k], np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id))))
                    if len(rows) >= _PIECES_AT_ONCE:
                        yield batch()
        for window in packer.finish():
            place(iter([window]))
            if len(rows) >= _PIECES_AT_ONCE:
                yield batch()
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(
        freed(packed),
        f"doc_id {id_field}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the whole ``documents`` table lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
