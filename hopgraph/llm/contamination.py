"""Benchmark passages in training texts, found with suffix arrays over the training words.

Each task builds a suffix array for every few megabytes of whole documents: all word positions,
sorted by the words that follow them.  Every suffix of a benchmark item is then looked up by binary
search, word by word, until its window of ten words is complete or no document has it.  The range
that remains lists all places where the window occurs.  Neighbouring windows join to the longest
verbatim passages.  Documents never leave their task, so nothing is shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.tasks import freed
from hopgraph.llm.words import PLAIN_WORDS, mixed, text_slices, word_hashes
from hopgraph.session import read_table

WINDOW_WORDS = 10
#: Benchmark text that is sent to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20


@dataclass
class TestWindows:
    """Distinct word windows of benchmark items: their words, lengths and the items that hold them."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str | None], width: int) -> TestWindows:
        words, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        lengths, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        held = 0
        for row, _, data, offsets in text_slices(pa.array(texts, pa.string())):
            part, firsts = word_hashes(data, offsets, PLAIN_WORDS)
            sizes = np.diff(firsts)
            windows = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
            item = np.repeat(np.arange(len(sizes)), windows)
            starts.append(np.arange(len(item)) - (np.cumsum(windows) - windows)[item] + firsts[item] + held)
            lengths.append(np.minimum(sizes, width)[item])
            items.append(item + row)
            words.append(part)
            held += len(part)
        words, starts, lengths, items = map(np.concatenate, (words, starts, lengths, items))
        key = lengths.astype(np.uint64)
        for k in range(width):
            here = np.where(k < lengths, words[np.minimum(starts + k, max(held - 1, 0))] if held else 0, 0)
            key = mixed(key * np.uint64(31) + here.astype(np.uint64))
        _, chosen, window = np.unique(key, return_index=True, return_inverse=True)
        order = np.argsort(window, kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(window, minlength=len(chosen))))
        return cls(words, starts[chosen], lengths[chosen], bounds, items[order], item_ids)


class SuffixArray:
    """All word positions of a run of documents in the order of the words that follow them."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray):
        codes, self.known = pd.factorize(words)
        sizes = np.diff(firsts)
        documents = np.repeat(np.arange(len(sizes)), sizes)
        #: Word codes from 1 on, and a 0 behind every document.
        self.places = np.arange(len(words)) + documents
        self.documents = documents
        bits = max(1, len(self.known).bit_length())
        self.packed = 63 // bits
        self.text = np.zeros(len(words) + len(sizes) + self.packed + 1, np.int64)
        self.text[self.places] = codes + 1
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
        key = np.zeros(len(words), np.int64)
        for k in range(self.packed):
            key = key << bits | np.where(k < left, self.text[self.places + k], 0)
        self.bits = bits
        self.order = np.argsort(key, kind="stable")
        self.keys = key[self.order]
        self._sort_ties(left)

    def _sort_ties(self, left: np.ndarray) -> None:
        """Order suffixes that begin alike, with twice as many words compared in every round."""
        n, depth = len(self.order), self.packed
        slots = np.arange(n)
        head = np.append(True, self.keys[1:] != self.keys[:-1])[:n]
        rank = np.empty(n + 1, np.int64)
        rank[n] = -1
        rank[self.order] = np.maximum.accumulate(np.where(head, slots, 0))
        slots = np.flatnonzero(~(head & np.append(head[1:], True)))
        while len(slots):
            tied = self.order[slots]
            later = np.where(left[tied] > depth, rank[np.minimum(tied + depth, n)], -1)
            key = rank[tied] * (n + 1) + later + 1
            by_key = np.argsort(key, kind="stable")
            tied, key = tied[by_key], key[by_key]
            self.order[slots] = tied
            head = np.append(True, key[1:] != key[:-1])
            rank[tied] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))]
            alone = head & np.append(head[1:], True)
            depth *= 2
            slots = slots[~alone & (left[tied] > depth)]

    def _bound(self, low: np.ndarray, high: np.ndarray, ahead: int, word: np.ndarray) -> np.ndarray:
        """Per range whose suffixes share ``ahead`` words: the first one whose next word is at least ``word``."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.text[self.places[self.order[np.where(open_, middle, 0)]] + ahead] < word)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    def find(self, windows: TestWindows) -> tuple[np.ndarray, np.ndarray]:
        """``(window, word position)`` of every occurrence."""
        codes = pd.Index(self.known).get_indexer(windows.words) + 1
        asked = np.arange(len(windows.starts))
        first, last, known = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64), np.ones(len(asked), bool)
        for k in range(self.packed):
            inside = k < windows.lengths
            code = codes[np.minimum(windows.starts + k, len(codes) - 1)]
            known &= ~inside | (code > 0)
            first = first << self.bits | np.where(inside, code, 0)
            last = last << self.bits | np.where(inside, code, (1 << self.bits) - 1)
        asked, first, last = asked[known], first[known], last[known]
        low, high = np.searchsorted(self.keys, first, "left"), np.searchsorted(self.keys, last, "right")
        for k in range(self.packed, int(windows.lengths.max(initial=0))):
            left = low < high
            asked, low, high = asked[left], low[left], high[left]
            inside = np.flatnonzero(k < windows.lengths[asked])
            code = codes[windows.starts[asked[inside]] + k]
            a, b = low[inside], high[inside]
            low[inside], high[inside] = self._bound(a, b, k, code), np.where(code > 0, self._bound(a, b, k, code + 1), a)
        counts = np.maximum(high - low, 0)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return np.repeat(asked, counts), self.order[at]


def _passages(texts: pa.Array, windows: TestWindows) -> Iterator[tuple[int, list[dict], list[str]]]:
    """Per text: number of words, passages that occur in the benchmark, and items with occurring windows."""
    for _, _, data, offsets in text_slices(texts):
        words, firsts = word_hashes(data, offsets, PLAIN_WORDS)
        passages: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        items: list[list[str]] = [[] for _ in passages]
        if len(words) and len(windows.starts):
            array = SuffixArray(words, firsts)
            window, position = array.find(windows)
            # Counts over the text with a gap behind every document, so that passages end with it.
            change = np.zeros(len(array.text) + 1, np.int64)
            np.add.at(change, array.places[position], 1)
            np.add.at(change, array.places[position] + windows.lengths[window], -1)
            hit = np.append(0, np.cumsum(change) > 0).astype(np.int8)
            for a, b in zip(np.flatnonzero(np.diff(hit) == 1).tolist(), np.flatnonzero(np.diff(hit) == -1).tolist(), strict=True):
                row = int(array.documents[np.searchsorted(array.places, a)])
                start = a - row - int(firsts[row])
                passages[row].append({"start": start, "words": b - a})
            pairs = np.unique(array.documents[position] * len(windows.starts) + window)
            found = pairs % max(len(windows.starts), 1)
            for row, w in zip((pairs // len(windows.starts)).tolist(), found.tolist(), strict=True):
                held = windows.items[windows.item_bounds[w] : windows.item_bounds[w + 1]]
                items[row].extend(windows.item_ids[k] for k in held.tolist())
        yield from zip(np.diff(firsts).tolist(), passages, (sorted(set(x)) for x in items), strict=True)


def _joined(passages: list[dict], more: list[dict]) -> list[dict]:
    """Both lists in text order, overlapping or touching passages as one."""
    joined: list[dict] = []
    for p in sorted(passages + more, key=lambda x: x["start"]):
        if joined and p["start"] <= joined[-1]["start"] + joined[-1]["words"]:
            joined[-1]["words"] = max(joined[-1]["words"], p["start"] + p["words"] - joined[-1]["start"])
        else:
            joined.append(dict(p))
    return joined


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages of ``benchmark (item_id, text)`` in ``docs``, whose columns come back as struct ``doc``.

    Adds ``n_words``, ``passages`` (first word and number of words of every stretch that occurring
    windows cover) and ``item_ids``, the sorted ids of items with occurring windows.  A window is
    ``width`` consecutive words of an item; an item with fewer words, but not none, is one window.
    Null texts have no words; items without an id are not searched for.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(
        F.struct("*").alias("doc"),
        F.expr("CAST(0 AS bigint) AS n_words"),
        F.expr("CAST(array() AS array<struct<start: bigint, words: bigint>>) AS passages"),
        F.expr("CAST(array() AS array<string>) AS item_ids"),
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _with_windows(found, TestWindows.of([r[0] for r in part], [r[1] for r in part], width))
    return found


def _with_windows(found: DataFrame, windows: TestWindows) -> DataFrame:
    """Add the occurrences of one block of windows to the passages and items found so far."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, passages, items = [], batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for row, (count, more, more_items) in enumerate(_passages(pc.struct_field(batch.column(0), "text"), windows)):
                counts.append(count)
                if more:
                    passages[row] = _joined(passages[row], more)
                    items[row] = sorted({*items[row], *more_items})
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(passages, batch.column(2).type), pa.array(items, batch.column(3).type)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return found.mapInArrow(freed(search), found.schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark."""
    return find_passages(docs, benchmark).where("size(passages) = 0").select("doc.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of the whole ``documents`` table occurs in ``benchmark``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["words"])
    return find_passages(docs, read_table(spark, folder, "benchmark")).select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
