"""Token id files: every id in the fewest bits that hold the vocabulary, readable from any position.

A file holds, one after the other:

* blocks of 65,536 ids (the last may be shorter), each id in ``bits`` bits, lowest bit first; every
  block starts at a full byte;
* an Arrow stream with one row per document: ``doc_id`` and ``n_tokens``;
* the byte offset of every block as 64-bit integers;
* a trailer of six 64-bit integers: a format mark, bits per id, ids per block, number of ids, number
  of blocks and bytes of the Arrow stream.

All integers are little-endian.  Tasks write their files under names of their own and report them in
a manifest that Spark commits, so a repeated or lost task leaves no half-written file in the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.llm.tasks import freed
from hopgraph.llm.tokens import TextEncoder, default_tokenizer
from hopgraph.session import read_table, work_dir

BLOCK_IDS = 1 << 16
DOCUMENT_END = 2
_MARK = 0x31534449544942
_TRAILER = 6
_IDS_AT_ONCE = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, lowest bit first; the last byte is filled with zeros."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(((ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1).astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed run."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return flags.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class TokenFileWriter:
    """Appends documents to one file; ids wait in memory only until their block is full."""

    def __init__(self, uri: str, vocabulary_size: int):
        store, path = _opened(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path)
        self.bits = max(1, int(vocabulary_size - 1).bit_length())
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0
        self.block_offsets: list[int] = []
        self.doc_ids: list[object] = []
        self.lengths: list[int] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK_IDS * BLOCK_IDS
            for k in range(0, full, BLOCK_IDS):
                self._block(ids[k : k + BLOCK_IDS])
            self.waiting, self.held = [ids[full:].copy()], len(ids) - full

    def _block(self, ids: np.ndarray) -> None:
        self.block_offsets.append(self.file.tell())
        self.file.write(pack_bits(ids, self.bits))
        self.written += len(ids)

    def close(self, id_type: pa.DataType) -> int:
        """Write the index and return the number of ids."""
        if self.held:
            self._block(np.concatenate(self.waiting))
        start = self.file.tell()
        documents = pa.record_batch([pa.array(self.doc_ids, id_type), pa.array(self.lengths, pa.int64())], ["doc_id", "n_tokens"])
        with pa.ipc.new_stream(self.file, documents.schema) as out:
            out.write_batch(documents)
        index_bytes = self.file.tell() - start
        trailer = [_MARK, self.bits, BLOCK_IDS, self.written, len(self.block_offsets), index_bytes]
        self.file.write(np.array(self.block_offsets + trailer, "<i8").tobytes())
        self.file.close()
        return self.written


class TokenFile:
    """Random access to one file."""

    def __init__(self, uri: str):
        store, path = _opened(uri)
        self.file = store.open_input_file(path)
        end = self.file.size() - 8 * _TRAILER
        mark, self.bits, self.block_ids, self.n_ids, blocks, index_bytes = np.frombuffer(self.file.read_at(8 * _TRAILER, end), "<i8").tolist()
        if mark != _MARK:
            raise ValueError(f"{uri} is not a token id file")
        self.block_offsets = np.frombuffer(self.file.read_at(8 * blocks, end - 8 * blocks), "<i8")
        index = self.file.read_at(index_bytes, end - 8 * blocks - index_bytes)
        self.documents = pa.ipc.open_stream(index).read_all().combine_chunks()

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to, not including, ``end``."""
        parts = [np.zeros(0, np.uint32)]
        while start < end:
            block, skip = divmod(start, self.block_ids)
            count = min(end - start, self.block_ids - skip)
            first_bit = skip * self.bits
            spare = first_bit % 8
            # Start at a byte boundary of whole ids: step back to the last id that begins one.
            back = next(k for k in range(8) if (first_bit - k * self.bits) % 8 == 0) if spare else 0
            at = int(self.block_offsets[block]) + (first_bit - back * self.bits) // 8
            data = self.file.read_at(-(-(count + back) * self.bits // 8), at)
            parts.append(unpack_bits(data, self.bits, count + back)[back:])
            start += count
        return np.concatenate(parts)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = DOCUMENT_END
) -> DataFrame:
    """Encode ``docs (doc_id, text, ...)`` into files under ``folder`` in ascending ``doc_id`` order.

    Each document is its token ids and then ``end_id``; a null text is empty, a null ``doc_id`` comes
    first.  Returns the manifest: ``part`` (order of the files), ``path``, ``n_docs``, ``n_ids`` and
    ``first_id`` (ids in all files before it).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, id_type = TaskContext.get().partitionId(), None, None
        for batch in batches:
            if writer is None:
                text_encoder = TextEncoder(tokenizer_path)
                path, id_type = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids", batch.schema.field(0).type
                writer = TokenFileWriter(path, max(text_encoder.tokenizer.get_vocab_size(), end_id + 1))
            doc_ids = batch.column(0).to_pylist()
            for first, ids, offsets in text_encoder.encode(batch.column(1)):
                for k in range(len(offsets) - 1):
                    writer.add(doc_ids[first + k], np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id)))
        if writer is not None:
            count = writer.close(id_type)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(writer.doc_ids)], "n_ids": [count]})

    files = stored(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(freed(write), "part bigint, path string, n_docs bigint, n_ids bigint"),
        "token-manifest",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, id_type: str) -> DataFrame:
    """Documents of the files in a manifest: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in all files.  ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                source = TokenFile(path)
                doc_ids = source.documents.column("doc_id").combine_chunks()
                ends = np.cumsum(source.documents.column("n_tokens").to_numpy())
                starts, row = np.append(0, ends)[:-1], 0
                while row < len(ends):
                    stop = max(row + 1, int(np.searchsorted(ends, starts[row] + _IDS_AT_ONCE, "right")))
                    ids = source.read(int(starts[row]), int(ends[stop - 1])).astype("<u4")
                    bounds = ((np.append(starts[row:stop], ends[stop - 1]) - starts[row]) * 4).astype(np.int64)
                    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[row:stop], pa.array(starts[row:stop] + first), pa.array(ends[row:stop] - starts[row:stop]), values.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    row = stop

    # One file a task: the manifest is tiny, so Spark would otherwise read all files in one.
    spread = manifest.select("path", "first_id").repartition(max(1, manifest.count()))
    return spread.mapInArrow(freed(read), f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token id files, read them back and list every document."""
    docs = read_table(spark, folder, "documents")
    manifest = write_token_files(docs, work_dir(spark, "token-files"), default_tokenizer())
    read = read_token_files(manifest, docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
