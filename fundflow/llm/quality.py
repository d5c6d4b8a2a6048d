"""Quality rules for documents: length, symbols and how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundflow.llm.repeats import covered, longest_repeats
from fundflow.llm.words import SPACES, Texts, pieces

SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, "
    "base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """A document is kept within all of these limits.

    The first three reject on their own account: too few words, or too large a share of words inside passages of
    repeat_words or more that occur twice. The others look for one long repeated passage (in words and as a share of
    the text) and for symbols strewn between the words.
    """

    least_words: int = 20
    repeat_words: int = 8
    most_repeated_percent: int = 30
    longest_repeat: int = 100
    longest_repeat_percent: int = 20
    most_symbols_per_word: float = 0.25


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    lines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], lines + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], lines]))
    words = np.concatenate([[0], np.cumsum(~SPACES[texts.data])])
    filled = words[ends] > words[starts]
    starts, ends = starts[filled], ends[filled]
    text = texts.text_of(starts)
    order = np.lexsort((ends - starts, hashes := texts.hashes(starts, ends), text))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in (text, hashes, ends - starts):
        same &= key[order][1:] == key[order][:-1]
    return np.bincount(text[order][1:][same], minlength=len(texts))


def measure(texts: Texts, limits: Limits) -> dict[str, np.ndarray]:
    """The columns of SCHEMA for some texts."""
    word = ~SPACES[texts.data]
    starts, ends = texts.spans(word)
    document = texts.text_of(starts)
    n_words = np.bincount(document, minlength=len(texts))
    longest = longest_repeats(texts.hashes(starts, ends), document)
    repeated = np.bincount(document[covered(longest, limits.repeat_words)], minlength=len(texts))
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, document, longest)
    symbols = texts.per_text(np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8)))
    failed = (n_words < limits.least_words) | (100 * repeated > limits.most_repeated_percent * n_words)
    kept = (
        ~failed
        & ((top <= limits.longest_repeat) | (100 * top <= limits.longest_repeat_percent * n_words))
        & (symbols <= limits.most_symbols_per_word * n_words)
    )
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(word & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": symbols,
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": repeated,
        "longest_repeat": top,
        "base_failed": failed,
        "kept": kept,
    }


def score(docs: DataFrame, id: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """One row per document with its counts and the verdict, in one pass and without a shuffle.

    A null or empty text has no words and is rejected. Other columns of the input are left out; repeated rows are
    each judged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in pieces(batch.column(1), lower=False):
                ids = batch.column(0).slice(first, len(texts))
                first += len(texts)
                found = measure(texts, limits)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], [id, *found])

    chosen = docs.select(id, text)
    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, {SCHEMA}")


def keep_good(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The documents within the limits, with all their columns, whatever those are called."""
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(texts, limits)["kept"] for texts in pieces(batch.column(position), lower=False)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
