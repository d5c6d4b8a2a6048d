"""Lexical search of many items at once over all documents, ranked by the weight and frequency of shared terms.

Many items hold the same common terms. Their shared parts are found first: terms that stand next to each other in several
items (commonest terms first) become one partial sum, pairs of such sums become larger ones, and so on. For each document
every partial sum is computed once, however many items use it, and an item's score is the sum of the few parts it is
left with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shared import new_folder
from fundflow.llm.words import Texts, pieces
from fundflow.operators.ranking import top_n_per_group

#: Terms are the longest runs of digits, letters A-Z and characters beyond ASCII; this is the same set, as characters and as bytes.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IN_TERM = np.ones(256, bool)
_IN_TERM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False

#: Items are searched for in groups that hold about so many terms together, each group in a pass of its own.
GROUP_TERMS = 200_000
#: Numbers held at once while documents are scored (8 bytes each).
CELLS = 1 << 22


@dataclass(frozen=True)
class Sums:
    """How the scores of many items are added up from those of their terms.

    Node i is term i; each round adds nodes that are sums of two earlier ones. An item's score is the sum of its nodes,
    nodes[starts[i]:starts[i + 1]].
    """

    rounds: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray


def shared_sums(items: list[list[int]], terms: int) -> Sums:
    """Finds sums that several items can share. items: the numbers of each item's terms, without repeats."""
    uses = Counter(term for item in items for term in item)
    sets = [sorted(item, key=lambda term: (-uses[term], term)) for item in items]
    rounds, size = [], terms
    while True:
        pairs = Counter(pair for nodes in sets for pair in zip(nodes, nodes[1:]))
        made: dict[tuple[int, int], int] = {}

        def joined(nodes: list[int]) -> list[int]:
            found, i = [], 0
            while i < len(nodes):
                pair, after = tuple(nodes[i : i + 2]), tuple(nodes[i + 1 : i + 3])
                if pairs[pair] > 1 and pairs[pair] >= pairs[after]:
                    found.append(made.setdefault(pair, size + len(made)))
                    i += 2
                else:
                    found.append(nodes[i])
                    i += 1
            return found

        sets = [joined(nodes) for nodes in sets]
        if not made:
            starts = np.cumsum([0, *map(len, sets)])
            return Sums(rounds, np.array([node for nodes in sets for node in nodes], np.int64), starts)
        rounds.append(np.array(list(made)))
        size += len(made)


def _terms(texts: Texts) -> tuple[np.ndarray, pa.Array]:
    """Number of the text that holds each term, and the terms."""
    inside = _IN_TERM[texts.data]
    starts, ends = texts.spans(inside)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[inside])])
    return texts.text_of(starts), terms


def _postings(id: str, known: pa.Array):
    """Per document with terms: how many it has, and number and frequency of those that are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in pieces(batch.column(1), lower=True):
                ids = batch.column(0).slice(first, len(texts))
                first += len(texts)
                text, terms = _terms(texts)
                place = pc.index_in(terms, value_set=known)
                found = place.is_valid().to_numpy(zero_copy_only=False)
                pair, frequency = np.unique(text[found] * len(known) + place.drop_null().to_numpy(), return_counts=True)
                offsets = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
                length = np.bincount(text, minlength=len(texts))
                rows = pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(length),
                        pa.ListArray.from_arrays(offsets, pa.array((pair % len(known)).astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(frequency.astype(np.int64))),
                    ],
                    [id, "length", "terms", "frequencies"],
                )
                yield rows.filter(pa.array(length > 0))

    return run


def _best(rows: pa.Table, id: str, top: int) -> pa.Table:
    """The first rows of each item: highest score first, then smallest id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), (id, "ascending")])
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _scores(id: str, sums: Sums, size: int, weights: np.ndarray, documents: int, words: int, top: int):
    """The best documents of each item among those of a task."""

    def scored(batch: pa.RecordBatch) -> np.ndarray:
        """A row per item and a column per document."""
        counts = np.diff(batch["terms"].offsets.to_numpy())
        length = batch["length"].to_numpy()
        relative = np.repeat(10 + 90 * length * documents // words, counts)
        term, frequency = batch["terms"].flatten().to_numpy(), batch["frequencies"].flatten().to_numpy()
        parts = np.zeros((size, len(length)), np.int64)
        parts[term, np.repeat(np.arange(len(length)), counts)] = weights[term] * (1_000_000_000 * frequency // (1000 * frequency + 8 * relative))
        first = len(weights)
        for pairs in sums.rounds:
            parts[first : first + len(pairs)] = parts[pairs[:, 0]] + parts[pairs[:, 1]]
            first += len(pairs)
        return np.add.reduceat(parts[sums.nodes], sums.starts[:-1], axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        step = max(1, CELLS // max(size, len(sums.nodes)))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                scores = scored(part)
                place = max(0, scores.shape[1] - top)
                least = np.maximum(np.partition(scores, place, axis=1)[:, place], 1)
                item, column = np.nonzero(scores >= least[:, None])
                found = pa.table({"item": item, "score": scores[item, column], id: part[id].take(pa.array(column))})
                best = _best(pa.concat_tables([best, found]) if best else found, id, top)
        if best:
            yield from best.combine_chunks().to_batches()

    return run


def search(
    docs: DataFrame, items: DataFrame, top: int = 10, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The highest-scoring documents of each item: item, rank (from 1), id and score.

    A document's score sums, over the item's distinct terms, the term's weight (the rarer, the higher) times a share of
    its frequency that levels off, sooner in documents shorter than the average. All numbers are whole, so equal inputs
    have equal scores on any cluster; of equal scores the smallest id comes first. Null and empty texts match nothing;
    documents that share no term with an item are not listed for it. Repeated documents are each ranked. Rows of items
    that share an id count as one item with the terms of all. Other columns are left out.
    """
    spark = docs.sparkSession
    lower = F.translate(F.col(item_text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = items.select(F.col(item).alias("item"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    groups = -(-wanted.count() // GROUP_TERMS)
    found = [
        _search_group(docs.select(id, text), wanted.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).toArrow(), top, id)
        for group in range(groups)
    ]
    kinds = f"item {wanted.schema[0].dataType.simpleString()}, rank int, `{id}` {docs.select(id).schema[0].dataType.simpleString()}, score long"
    return reduce(DataFrame.union, found, spark.createDataFrame([], kinds)).toDF(item, "rank", id, "score")


def _search_group(docs: DataFrame, wanted: pa.Table, top: int, id: str) -> DataFrame:
    """wanted: item and term, of a bounded number of rows."""
    spark = docs.sparkSession
    ids, terms = wanted["item"].unique(), wanted["term"].unique()
    sets: list[list[int]] = [[] for _ in ids]
    of_item = wanted["item"].combine_chunks().dictionary_encode("encode").indices.to_pylist()
    of_term = wanted["term"].combine_chunks().dictionary_encode().indices.to_pylist()
    for number, term in zip(of_item, of_term):
        sets[number].append(term)

    path = new_folder(spark, "postings")
    kind = docs.schema[0].dataType.simpleString()
    schema = f"`{id}` {kind}, length long, terms array<int>, frequencies array<long>"
    docs.mapInArrow(_postings(id, terms.cast(pa.large_binary())), schema).write.parquet(path)
    postings = spark.read.schema(schema).parquet(path)
    documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)

    sums = shared_sums(sets, len(terms))
    size = len(terms) + sum(map(len, sums.rounds))
    best = postings.mapInArrow(_scores(id, sums, size, weights, documents, words, top), f"item long, score long, `{id}` {kind}")
    ranked = top_n_per_group(best, ["item"], [F.col("score").desc(), F.col(id).asc_nulls_last()], top)
    names = spark.createDataFrame(pa.table({"number": range(len(ids)), "name": ids}))
    return ranked.join(F.broadcast(names), F.col("item") == F.col("number")).select("name", "rank", id, "score")
