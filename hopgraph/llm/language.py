"""Language of texts by cross-parsing against suffix automata.

For every language, labelled text is turned into a suffix automaton, which accepts exactly the
strings that occur in it.  A text is then cut greedily into the longest phrases that the automaton
accepts.  The better the language fits, the longer its phrases are, so the language that needs the
fewest wins.  Each phrase costs the bits of a position in the labelled text, which makes languages
with more and with less of it comparable.

Texts are compared as bytes: A-Z count as a-z, and all other ASCII characters as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm.tasks import freed
from hopgraph.llm.words import text_slices
from hopgraph.session import read_table

#: Labelled text used per language, in bytes, from about so many rows and at most so many characters of each.
LEARNED_BYTES = 25_000
LEARNED_ROWS = 100
LEARNED_ROW_CHARS = 5_000
#: Texts are parsed in pieces of this many bytes side by side; a phrase ends with its piece.
PIECE_BYTES = 256
UNDETERMINED = "und"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = ord(" ")
_FOLDED[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_FOLDED[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 begins."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        back = last
        while back >= 0 and symbol not in moves[back]:
            moves[back][symbol] = state
            back = link[back]
        if back >= 0:
            target = moves[back][symbol]
            if longest[back] + 1 == longest[target]:
                link[state] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[back] + 1)
                link.append(link[target])
                link[target] = link[state] = twin
                while back >= 0 and moves[back].get(symbol) == target:
                    moves[back][symbol] = twin
                    back = link[back]
        last = state
    return moves


@dataclass
class LanguageModel:
    """One table of transitions per language, indexed by state and symbol class; 0 means none."""

    languages: list[str]
    classes: np.ndarray
    moves: list[np.ndarray]
    phrase_bits: np.ndarray

    @classmethod
    def of(cls, texts: dict[str, bytes]) -> LanguageModel:
        folded = {lang: _FOLDED[np.frombuffer(text, np.uint8)].tobytes() for lang, text in sorted(texts.items())}
        seen = sorted(set(b"".join(folded.values())))
        of_byte = np.zeros(256, np.intp)
        of_byte[seen] = range(1, len(seen) + 1)
        tables = []
        for text in folded.values():
            automaton = suffix_automaton(of_byte[np.frombuffer(text, np.uint8)].astype(np.uint8).tobytes())
            table = np.zeros((len(automaton) + 1, len(seen) + 1), np.int32)
            for state, moves in enumerate(automaton):
                table[state, list(moves)] = list(moves.values())
            # A symbol that the language never has is a phrase of its own: its state leads nowhere.
            table[0, table[0] == 0] = len(automaton)
            tables.append(table * np.int32(len(seen) + 1))
        bits = np.log2([len(text) + 2 for text in folded.values()])
        return cls(list(folded), of_byte[_FOLDED], [t.ravel() for t in tables], bits)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases of every text in every language, ``texts x languages``."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE_BYTES)
        text = np.repeat(np.arange(len(sizes)), pieces)
        part = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = offsets[text] + part * PIECE_BYTES
        lengths = np.minimum(sizes[text] - part * PIECE_BYTES, PIECE_BYTES)
        # The longest pieces come first, so those still being read are always a leading stretch.
        order = np.argsort(-lengths, kind="stable")
        begins, ascending = begins[order], lengths[order][::-1]
        symbols = self.classes[data]
        counts = np.ones((len(text), len(self.languages)), np.int64)
        states = [np.zeros(len(text), np.intp) for _ in self.languages]
        for k in range(int(lengths.max(initial=0))):
            active = len(text) - int(np.searchsorted(ascending, k, "right"))
            symbol = symbols[begins[:active] + k]
            for lang, moves in enumerate(self.moves):
                state = moves[states[lang][:active] + symbol]
                ended = state == 0
                counts[:active, lang] += ended
                states[lang][:active] = np.where(ended, moves[symbol], state)
        total = np.zeros((len(sizes), len(self.languages)), np.int64)
        np.add.at(total, text[order], counts)
        return total


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Build the automata from a bounded sample of ``labelled (doc_id, text, lang)``, the same in every run.

    Of a long text the middle is learned, away from title pages and licences.
    """
    middle = f"substring(text, 1 + greatest(0, length(text) - {LEARNED_ROW_CHARS}) div 2, {LEARNED_ROW_CHARS})"
    usable = labelled.where("text != '' AND lang IS NOT NULL")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).collect()
    share = F.create_map(*[F.lit(x) for lang, n in rows for x in (lang, LEARNED_ROWS / n)]) if rows else F.lit(None)
    texts: dict[str, bytes] = {}
    if rows:
        for lang, text in usable.where(chance < share[F.col("lang")]).orderBy(chance, "doc_id").selectExpr("lang", middle).collect():
            texts[lang] = (texts.get(lang, b"") + b" " + text.encode())[:LEARNED_BYTES]
    return LanguageModel.of(texts)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs (text, ...)``, whose columns come back as struct ``doc``.

    ``score`` is the share of the winner when every language is weighted by the chance that its
    phrases spell the text.  Null texts and texts without a letter are ``und`` with score 0, and so
    is every text if nothing was learned.  Of equally good languages the first by name wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for _, _, data, offsets in text_slices(batch.column(1)):
                bits = model.phrases(data, offsets) * model.phrase_bits
                if not model.languages:
                    bits = np.zeros((len(offsets) - 1, 1))
                best.append(bits.argmin(1))
                scores.append(1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1))
            names = np.array(model.languages or [UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))],
                ["doc", "lang_pred", "score"],
            )

    doc = docs.select(F.struct("*").alias("doc"))
    found = doc.select("doc", "doc.text").mapInArrow(freed(predict), f"doc {doc.schema['doc'].dataType.simpleString()}, lang_pred string, score double")
    known = has_letter(F.col("doc.text")) & (F.col("lang_pred") != UNDETERMINED)
    return found.select(
        "doc",
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning: a fixed share by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table, learned from two thirds of its labels."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(F.col("doc_id"), 3, 1)
    model = learn_languages(docs.where(~apart).select("doc_id", "text", "lang"))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc.doc_id", held_out(F.col("doc.doc_id"), 3, 1).alias("held_out"), "lang_pred", "score"
    )
