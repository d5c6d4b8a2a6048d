"""Toxicity of texts by a weighted lexicon that is learnt from labelled documents.

Texts are folded first: letters that only look like Latin ones, accents and digits or signs in place of letters become
plain letters. The lexicon holds beginnings of words, so that inflected forms count too, and phrases that are harmless
although they hold such a word. One automaton finds all of them in a single pass over a text.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shared import new_folder

#: Characters that stand in for Latin letters: Cyrillic and Greek letters of the same shape, then digits and signs.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}

#: Lengths of word beginnings that may enter the lexicon.
STEMS = range(3, 13)
#: A text's least run of so many words tells near copies from other texts while learning.
RUN = 5


class _Folding(dict):
    """Folded form of each character code, found when the character first occurs."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower())[:1]
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            folded = ""  # accents of their own, and characters that are not seen
        else:
            folded = LOOKALIKES.get(char, char if char.isalnum() else " ")
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> list[str]:
    """The words of a text in plain small letters."""
    return (text or "").translate(_FOLDING).split()


@dataclass(frozen=True)
class Learning:
    """How a lexicon is learnt."""

    #: At most so many labelled documents are learnt from, chosen by a hash of their ids.
    documents: int = 20_000
    #: Least likelihood ratio (twice its logarithm) of toxic documents among those that hold an entry, against chance.
    least_evidence: float = 24.0
    #: Least logarithm of how much more often toxic documents hold an entry than others do.
    least_weight: float = 2.0
    #: A longer beginning that this share of the same toxic documents hold replaces a shorter one.
    same: float = 0.9
    #: A phrase around an entry is an exception if so many harmless documents hold it and its weight is below zero.
    least_exceptions: int = 5


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings and phrases (0 for exceptions), and how weight and length make up a score."""

    weights: dict[str, float]
    factors: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        found.make_automaton()
        return found


def _weight(automaton: ahocorasick.Automaton, words: list[str]) -> float:
    """Sum of the weights of the entries in a text: of overlapping ones the first, and of those the longest."""
    if not len(automaton):
        return 0.0
    total, reached = 0.0, 0
    for start, length, weight in sorted((end - size, -size, weight) for end, (size, weight) in automaton.iter(" " + " ".join(words))):
        if start + 1 >= reached:
            total, reached = total + weight, start + 1 - length
    return total


def _factors(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a score depends on, a row per text: a constant, and the weight for its length and in all."""
    return np.stack([np.ones(len(weight)), np.log1p(100 * weight / np.maximum(length, 1)), np.log1p(weight)], axis=1)


def _chance(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ factors, -30, 30)))


def _fitted(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps the factors finite."""
    factors = np.zeros(rows.shape[1])
    penalty = 0.01 * np.eye(rows.shape[1])
    for _ in range(30):
        chance = _chance(factors, rows)
        slope = rows.T @ (chance - toxic) + penalty @ factors
        factors = factors - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty, slope)
    return factors


def _sample(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, most: int) -> DataFrame:
    """words (folded, a space between them) and toxic of labelled documents, near copies once, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [fold(value) for value in batch["text"].to_pylist()]
            least = [" ".join(min(zip(*(own[i:] for i in range(RUN))), default=own)) for own in words]
            yield pa.RecordBatch.from_arrays([pa.array(least), pa.array(map(" ".join, words)), batch["toxic"]], ["run", "words", "toxic"])

    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("_labelled")).agg((F.max(label) > 0).alias("toxic"))
    chosen = known.where("_labelled IS NOT NULL").orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("text"))
    folded = (
        texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
        .select("text", "toxic")
        .mapInArrow(run, "run string, words string, toxic boolean")
    )
    path = new_folder(docs.sparkSession, "labelled")
    folded.groupBy("run").agg(F.min(F.struct("toxic", "words")).alias("first")).select("first.*").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _counted(sample: DataFrame, phrases) -> DataFrame:
    """entry, and how many toxic and harmless texts hold it. phrases: the set of entries of a list of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = Counter(), Counter()
        for batch in batches:
            for words, toxic in zip(batch["words"].to_pylist(), batch["toxic"].to_pylist()):
                holding[toxic].update(phrases(words.split()))
        entries = list(holding[0] | holding[1])
        counts = [pa.array([own[entry] for entry in entries], pa.int64()) for own in holding]
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *counts], ["entry", "harmless", "toxic"])

    found = sample.mapInArrow(run, "entry string, harmless long, toxic long")
    return found.groupBy("entry").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def learn(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", how: Learning = Learning()
) -> Lexicon:
    """A lexicon from documents and their labels (above 0: toxic).

    Rows of labels without id or label are left out; of several for one id the highest counts. Without toxic or without
    harmless documents among the labelled ones, the lexicon is empty and scores follow their share.
    """
    sample = _sample(docs, labels, id, text, label, how.documents)
    of = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, harmless = of.get(True, 0), of.get(False, 0)
    share = toxic / max(1, toxic + harmless)

    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("harmless") + 0.5) / (harmless + 1))
    weights: dict[str, float] = {}
    if 0 < share < 1:
        own = F.col("toxic") / (F.col("toxic") + F.col("harmless"))
        ratio = lambda count, part, usual: F.when(F.col(count) > 0, F.col(count) * F.log(part / usual)).otherwise(0.0)
        evidence = 2 * (ratio("toxic", own, share) + ratio("harmless", 1 - own, 1 - share))
        stems = _counted(sample, lambda words: {word[:n] for word in set(words) for n in STEMS if n <= len(word)})
        strong = stems.select("entry", "toxic", weight.alias("weight"), evidence.alias("evidence")).where(
            (F.col("weight") >= how.least_weight) & (F.col("evidence") >= how.least_evidence)
        )
        found = {row["entry"]: row for row in strong.collect()}
        longer: dict[str, int] = {}
        for entry, row in found.items():
            longer[entry[:-1]] = max(longer.get(entry[:-1], 0), row["toxic"])
        for entry in sorted(found, key=lambda entry: (len(entry), entry)):
            shorter = max((weights.get(entry[:n], 0.0) for n in STEMS if n < len(entry)), default=0.0)
            if found[entry]["weight"] > shorter and longer.get(entry, 0) < how.same * found[entry]["toxic"]:
                weights[entry] = found[entry]["weight"]

    def around(words: list[str]) -> set[str]:
        """Words that begin with an entry, alone and with either neighbour."""
        hits = [i for i, word in enumerate(words) if any(word[:n] in weights for n in STEMS)]
        return {" ".join(words[max(0, i + a) : i + b]) for i in hits for a, b in ((0, 1), (-1, 1), (0, 2))}

    if weights:
        phrases = _counted(sample, around).where((weight < 0) & (F.col("harmless") >= how.least_exceptions))
        weights |= {row["entry"]: 0.0 for row in phrases.select("entry").collect() if row["entry"] not in weights}

    automaton = Lexicon(weights, np.zeros(3)).automaton()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text.split() for text in batch["words"].to_pylist()]
            found = [pa.array([_weight(automaton, own) for own in words], pa.float64()), pa.array(map(len, words), pa.int64())]
            yield pa.RecordBatch.from_arrays([*found, batch["toxic"]], ["weight", "length", "toxic"])

    seen = sample.mapInArrow(measured, "weight double, length long, toxic boolean").toPandas().sort_values(["weight", "length", "toxic"])
    rows = _factors(seen["weight"].to_numpy(float), seen["length"].to_numpy(float))
    return Lexicon(weights, _fitted(rows, seen["toxic"].to_numpy(float)))


def score(docs: DataFrame, lexicon: Lexicon, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id and score (0 to 1, higher for toxic texts).

    Null and empty texts have the score of a text without any entry. Repeated documents are each scored; other columns
    are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.zeros((len(batch), 2))
            for i, value in enumerate(batch.column(1)):
                words = fold(value.as_py())
                found[i] = _weight(automaton, words), len(words)
            scores = _chance(lexicon.factors, _factors(found[:, 0], found[:, 1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id, "score"])

    chosen = docs.select(id, text)
    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, score double")
