"""Words of UTF-8 text columns as numpy arrays: byte rules, slices of bounded size and word hashes.

Operators that compare texts word by word run inside ``mapInArrow`` tasks on Arrow string columns.
The functions here turn such a column into one array of 64-bit word hashes without a Python object
per word, in slices of a few megabytes, so that a task's memory does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_UPPER_TO_LOWER = 32


class WordRule:
    """Which bytes belong to words; A-Z count as a-z unless ``exact``, all other bytes as they are.

    Bytes of non-ASCII characters are either all word bytes or all separators, so a rule on
    characters that treats every non-ASCII character alike can be stated on UTF-8 bytes.
    """

    def __init__(self, word_bytes: bytes, exact: bool = False):
        self.inside = np.zeros(256, bool)
        self.inside[list(word_bytes)] = True
        values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if not exact:
            values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self.values = np.where(self.inside, values, np.uint64(0))


#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED_WORDS = WordRule(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
#: The same runs, with capital letters told apart from small ones.
EXACT_WORDS = WordRule(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D), exact=True)
#: Runs of ASCII letters, digits and all non-ASCII characters.
PLAIN_WORDS = WordRule(bytes(b for b in range(256) if b >= 0x80 or chr(b).isascii() and chr(b).isalnum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and ``len(column) + 1`` offsets into them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes; a longer text is a run of its own.

    Yields first row, end row, the bytes and their offsets.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), 0x9E3779B97F4A7C15, np.uint64))


_SHORT_POWERS = _powers(4096)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, rule: WordRule, leading: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and the index of each text's first word (one more at the end).

    With ``leading``, words count as equal when their first so many bytes are.
    """
    inside = rule.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    longest = int(spans.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    values = rule.values[data[starts[0] :]] * powers[place]
    if leading is not None:
        values[place >= leading] = 0
    hashes = np.add.reduceat(values, starts - starts[0])
    return mixed(hashes), np.searchsorted(starts, offsets)
