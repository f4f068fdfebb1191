"""Token ids of whole texts from a byte-level BPE vocabulary file of the ``tokenizers`` library.

Most words of a corpus repeat, so a task encodes a word once, puts the texts together from such ids and
keeps those of the words it meets most.  Byte-level BPE never merges across the start of a run of white
space that follows a visible character, nor from a letter to a sign; texts are cut only there, which
leaves their ids unchanged.
"""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from hopgraph.llm.words import text_slices

SLICE_BYTES = 1 << 19
#: Distinct words whose ids a task may hold between slices; beyond that it keeps the half it has met most.
KEPT_WORDS = 250_000
_IN_A_ROW = 200
_ROWS_AT_ONCE = 32
_WHITE_CHARS = " \t\n\v\f\r"

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
# A character whose last two bytes are these may itself be white space (U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000).
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[0xC2, 0x80, 0x81, 0x9A]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Second bytes of U+00C0 to U+00FF, which are letters but for the signs of multiplication and division.
_LATIN = np.zeros(256, bool)
_LATIN[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True
# ASCII signs; an apostrophe may begin a contraction, which belongs to its word.
_SIGN = np.zeros(256, bool)
_SIGN[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != ord("'")]] = True


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending byte positions at which the texts can be cut without changing any id, text starts included."""
    cuts = np.zeros(len(data), bool)
    if len(data) > 1:
        before = data[:-1]
        visible = (before > 0x20) & (before < 0x7F)
        wide = before >= 0x80
        wide[1:] &= ~_MAYBE_WHITE[data[:-2]]
        wide[0] = False
        letter = _LETTER[before]
        letter[1:] |= _LATIN[data[1:-1]] & (data[:-2] == 0xC3)
        cuts[1:] = _WHITE[data[1:]] & (visible | wide) | _SIGN[data[1:]] & letter
    cuts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cuts)


def _gathered(ids: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``ids`` one after the other, and where each of them begins and the last ends."""
    ends = np.append(0, np.cumsum(lengths))
    return ids[np.arange(ends[-1]) + np.repeat(firsts - ends[:-1], lengths)], ends


class TextEncoder:
    """Encodes Arrow string columns; strings that name special tokens are ordinary text.

    Make one per task, so that its words are freed when the task ends.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # Byte-level vocabularies write each byte of a token as one character.
        self.id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the half of the words that were met most, and halve their counts."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 2])
        words = list(self.places)
        self.places = {words[k]: place for place, k in enumerate(kept.tolist())}
        firsts, lengths = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        self.uses = self.uses[kept] // 2
        self.ids, self.ends = _gathered(self.ids, firsts, lengths)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one word after the other, and the number of ids of each."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), _ROWS_AT_ONCE):
            # An encoding takes many times the memory of its ids, so few are held at once.
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[k : k + _ROWS_AT_ONCE], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, words: list[str]) -> None:
        # Words that begin with white space and end visibly can be encoded in a row and told apart by length.
        plain = [w for w in words if w[0] in _WHITE_CHARS and ("!" <= w[-1] <= "~" or w[-1].isalpha())]
        rows = ["".join(plain[k : k + _IN_A_ROW]) for k in range(0, len(plain), _IN_A_ROW)]
        others = list(set(words).difference(plain)) if len(plain) < len(words) else []
        ids, _ = self._encoded(rows)
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in plain), np.int64, len(plain)))
        lengths = np.diff(np.searchsorted(np.cumsum(self.id_bytes[ids]), word_ends) + 1, prepend=0)
        more, more_lengths = self._encoded(others)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([lengths, more_lengths]))])
        self.ids = np.concatenate([self.ids, ids, more])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        self.places.update(zip(plain + others, range(len(self.places), len(self.places) + len(words)), strict=True))

    def encode(self, column: pa.Array):
        """Yield ``(first row, ids, offsets)`` for runs of rows; a null text has no ids."""
        for row, _, data, offsets in text_slices(column, SLICE_BYTES):
            starts = _pieces(data, offsets)
            bounds = np.append(starts, len(data)).astype(np.int64)
            pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
            coded = pieces.dictionary_encode()
            # Much faster than to_pylist(), which makes an Arrow scalar of every word first.
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.places) > KEPT_WORDS:
                self._forget()
            place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
            unknown = np.flatnonzero(place < 0)
            new = [words[k] for k in unknown.tolist()]
            self._learn(new)
            place[unknown] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
            place = place[coded.indices.to_numpy()] if len(words) else place
            self.uses += np.bincount(place, minlength=len(self.uses))
            ids, ends = _gathered(self.ids, self.ends[place], self.ends[place + 1] - self.ends[place])
            yield row, ids, ends[np.searchsorted(starts, offsets)]


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
