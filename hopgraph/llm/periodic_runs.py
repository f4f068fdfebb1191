"""Periodic runs of words in texts, by uniting classes of suffixes in the order of descending LCP.

A run is a stretch of words that repeats itself with a period and can't be extended.  All suffixes of
a text start in classes of their own.  Neighbours in the suffix array are united from the longest
common prefix (LCP) down, as Kruskal's method takes edges, and every class keeps its positions in
order.  When two classes meet at an LCP of ``n`` words, each pair of positions that are now next to
each other shares exactly ``n`` words; if they lie ``q`` words apart and ``q`` is small against ``n``,
they seed a run of period ``q`` and ``n + q`` words.

Texts are handled where they lie, in slices of bounded size: no shuffle, and no state between texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgraph.llm.words import EXACT_WORDS, mixed, text_slices, word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4

# First word, words, period.
Run = tuple[int, int, int]


def _least_shared(min_words: int, min_repeats: int) -> int:
    """Words that two positions of any run share at least, one period apart."""
    return min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))


def _texts_with_repeats(hashes: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the texts in which some stretch of ``n`` words occurs twice."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    starts = np.flatnonzero(np.arange(len(hashes)) + n <= firsts[1:][owner])
    keys = owner[starts].astype(np.uint64)
    for k in range(n):
        keys = mixed(keys ^ hashes[starts + k])
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    return np.unique(owner[starts[order[1:][again]]])


def _ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their first 1, 2, 4, ... words, until no two are equal.

    ``ends`` holds the end of each position's text.  Positions have equal ranks if those words are the
    same and lie within the same text.  Only positions that still share a rank are sorted again.
    """
    _, ranks, sizes = np.unique(words + ends.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    ranks = (np.cumsum(sizes) - sizes)[ranks]
    levels, span = [ranks], 1
    open_ = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
    while len(open_):
        after = open_ + span
        follower = np.where(after < ends[open_], ranks[np.minimum(after, len(ranks) - 1)] + 1, 0)
        order = np.lexsort((follower, ranks[open_]))
        old, follower, open_ = ranks[open_][order], follower[order], open_[order]
        place = np.arange(len(open_))
        new_class = np.append(True, old[1:] != old[:-1])
        new_part = new_class | np.append(True, follower[1:] != follower[:-1])
        class_start = np.maximum.accumulate(np.where(new_class, place, 0))
        part_start = np.maximum.accumulate(np.where(new_part, place, 0))
        ranks = ranks.copy()
        ranks[open_] = old + part_start - class_start
        levels.append(ranks)
        alone = new_part & np.append(new_part[1:], True)
        open_ = open_[~alone]
        span *= 2
    return levels


def _shared_words(levels: list[np.ndarray], ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and ``b`` of the same texts."""
    shared, last = np.zeros(len(a), np.int64), len(ends) - 1
    for k in range(len(levels) - 1, -1, -1):
        left, right = a + shared, b + shared
        inside = np.maximum(left, right) < ends[a]
        equal = levels[k][np.minimum(left, last)] == levels[k][np.minimum(right, last)]
        shared += np.where(inside & equal, 1 << k, 0)
    return shared


def _seeds(left: list[int], right: list[int], shared: int, widest: int) -> Iterator[tuple[int, int]]:
    """Positions from different sets that are next to each other in the union, at most ``widest`` apart."""
    few, many = (left, right) if len(left) <= len(right) else (right, left)
    last = len(few) - 1
    for k, x in enumerate(few):
        place = bisect_left(many, x)
        if place:
            before = many[place - 1]
            if x - before <= widest and (not k or few[k - 1] < before):
                yield before, x
        if place < len(many):
            after = many[place]
            if after - x <= widest and (k == last or few[k + 1] > after):
                yield x, after


def _united(left: list[int], right: list[int]) -> list[int]:
    """One ordered list of both; the shorter one is put into the longer one."""
    few, many = (left, right) if len(left) <= len(right) else (right, left)
    if many[-1] < few[0]:
        many.extend(few)
    elif 16 * len(few) < len(many):
        for x in few:
            insort(many, x)
    else:
        many.extend(few)
        many.sort()
    return many


def word_runs(words: np.ndarray, firsts: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """Runs of texts that stand one after the other in ``words`` (any 64-bit values, equal for equal words).

    Text ``k`` holds the words from ``firsts[k]`` to ``firsts[k + 1]``.  Starts count over all texts.
    """
    if not len(words):
        return []
    ends = np.repeat(firsts[1:], np.diff(firsts))
    levels = _ranks(words, ends)
    suffixes = np.argsort(levels[-1])
    shared = np.zeros(len(words), np.int64)
    together = np.flatnonzero(ends[suffixes[1:]] == ends[suffixes[:-1]]) + 1
    shared[together] = _shared_words(levels, ends, suffixes[together - 1], suffixes[together])
    edges = np.flatnonzero(shared >= _least_shared(min_words, min_repeats))
    edges = edges[np.argsort(-shared[edges], kind="stable")]

    first_words = set(firsts.tolist())
    word_class = levels[0].tolist()
    places = suffixes.tolist()
    # A class is a stretch of the suffix array; its positions are kept at both ends of the stretch.
    classes: dict[int, tuple[int, list[int]]] = {}
    runs = []
    for edge, n in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        low, left = classes.pop(edge - 1, None) or (edge - 1, [places[edge - 1]])
        high, right = classes.pop(edge, None) or (edge, [places[edge]])
        for a, b in _seeds(left, right, n, n // (min_repeats - 1)):
            if n + b - a >= min_words and (a in first_words or word_class[a - 1] != word_class[b - 1]):
                runs.append((a, n + b - a, b - a))
        both = _united(left, right)
        classes[low], classes[high] = (high, both), (low, both)
    return runs


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the periodic runs of every text of ``docs (doc_id, text, ...)`` and take out the repetition.

    Words are separated by ASCII white space and compare exactly.  A run has at least ``min_words``
    words (1 or more) and ``min_repeats`` periods (2 or more).  One row per row of ``docs``, other
    columns left out:

    * ``runs``: array of ``start`` (number of the first word, from 0), ``length`` and ``period``, in
      words, by start and then period;
    * ``collapsed``: the text without the words that any run holds after its first period, the others
      joined by one space.

    A null or empty text has no runs and an empty ``collapsed``.
    """
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    least = _least_shared(min_words, min_repeats)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                hashes, firsts = word_hashes(data, offsets, EXACT_WORDS)
                texts = _texts_with_repeats(hashes, firsts, least)
                runs: list[list[dict[str, int]]] = [[] for _ in range(end - row)]
                kept = np.ones(len(hashes), bool)
                if len(texts):
                    sizes = firsts[texts + 1] - firsts[texts]
                    starts = np.append(0, np.cumsum(sizes))
                    taken = np.arange(starts[-1]) + np.repeat(firsts[texts] - starts[:-1], sizes)
                    for a, length, period in sorted(word_runs(hashes[taken], starts, min_words, min_repeats)):
                        k = int(np.searchsorted(starts, a, "right")) - 1
                        text, a = int(texts[k]), a - int(starts[k])
                        runs[text].append({"start": a, "length": length, "period": period})
                        kept[firsts[text] + a + period : firsts[text] + a + length] = False
                collapsed = []
                for k in range(end - row):
                    words = data[offsets[k] : offsets[k + 1]].tobytes().split()
                    if runs[k]:
                        words = [words[i] for i in np.flatnonzero(kept[firsts[k] : firsts[k + 1]]).tolist()]
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(runs, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
