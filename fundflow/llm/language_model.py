"""Scores documents with a smoothed n-gram model of the corpus, run as a weighted backoff automaton.

The model's states are the n-grams seen as contexts. A state has an arc for each word that followed it, and a failure
arc with the backoff weight to its own shorter context; the start state knows every word. Each document is read once
from left to right, carrying the state and adding up log-probabilities.

The model of a large corpus fits no single machine, so each block of documents gets the part that its texts can reach.
Blocks send the n-grams they hold with their own counts to buckets by hash; a bucket adds them up and tells each block
where the corpus has more than the block itself. Both the number of blocks and that of buckets follow the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.words import SPACES, mix, pieces

#: Words of context and one more.
ORDER = 3
#: The shorter context weighs as much as this power of the context's count. Different followers of a context grow about
#: so with its count, so a context seen once or twice already tells much, and a frequent one leaves room for new words.
FOLLOWERS = 0.8
#: Added to each word's count.
ADDED = 0.1
#: Text of one block, and of the blocks whose n-grams meet in one bucket.
BLOCK_BYTES, BUCKET_BYTES = 5 << 20, 8 << 20

_START, _END = mix(np.array([1, 2], np.uint64))
_LENGTHEN = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Sequences:
    """Words of some documents with a mark before and after each document.

    grams[k] has for each place the number of the k+1 words that end there; keys[k] the hash of each number, ascending;
    first[k] a place where each occurs. Places too near to a document's start have number -1.
    """

    document: np.ndarray
    grams: list[np.ndarray]
    keys: list[np.ndarray]
    first: list[np.ndarray]


def hash_bits(size: int) -> int:
    """Upper bits of the hashes that tell the n-grams of so many bytes of text apart.

    Less than one pair of different n-grams is expected to be alike up to 17 GB of text; beyond, all 64 bits are used.
    """
    return min(64, max(56, 2 * (size // 4).bit_length()))


def sequences(texts: pa.ChunkedArray, order: int, bits: int = 64) -> Sequences:
    """The n-grams of some texts, up to the order. Hashes of two words and more keep only their upper bits."""
    parts, document, seen = [], [], 0
    for part in pieces(texts, lower=True):
        starts, ends = part.spans(~SPACES[part.data])
        own = part.text_of(starts)
        count = np.bincount(own, minlength=len(part)) + 2
        edges = np.concatenate([[0], np.cumsum(count)])
        words = np.empty(edges[-1], np.uint64)
        inner = np.ones(len(words), bool)
        words[edges[:-1]], words[edges[1:] - 1] = _START, _END
        inner[edges[:-1]] = inner[edges[1:] - 1] = False
        words[inner] = part.hashes(starts, ends)
        parts.append(words)
        document.append(np.repeat(np.arange(len(part)) + seen, count))
        seen += len(part)
    words, number = np.concatenate(parts), np.concatenate(document)
    grams, keys, first = [], [], []
    hashes, valid = words, np.ones(len(words), bool)
    for length in range(1, order + 1):
        dropped = np.uint64(64 - bits if length > 1 else 0)
        own, places, gram = np.unique(hashes[valid] >> dropped << dropped, return_index=True, return_inverse=True)
        grams.append(np.full(len(words), -1))
        grams[-1][valid] = gram
        keys.append(own)
        first.append(np.flatnonzero(valid)[places])
        hashes = np.concatenate([[np.uint64(0)], mix(hashes[:-1] * _LENGTHEN + words[1:])])
        valid = np.concatenate([[False], valid[:-1] & (number[1:] == number[:-1])])
    return Sequences(number, grams, keys, first)


class Automaton:
    """The states and arcs that a block's documents can reach.

    counts[k] has how often each of the block's (k+1)-grams occurs in training.
    """

    def __init__(self, own: Sequences, counts: list[np.ndarray], tokens: int, distinct: int) -> None:
        self.words = len(own.keys[0])
        chance = (counts[0] + ADDED) / (tokens + ADDED * (distinct + 1))
        contexts = [0, *np.cumsum([1, *map(len, own.keys[:-1])]).tolist()]  # where the states of each length begin
        self.backoff, self.failure = [np.zeros(1)], [np.zeros(1, np.int64)]
        keys, scores, targets = [np.arange(self.words)], [np.log10(chance)], [self._state(own, contexts, 1, own.first[0])]
        for k in range(1, len(own.keys)):
            total = counts[k - 1].astype(float)
            weight = np.maximum(total, 1) ** FOLLOWERS
            self.backoff.append(np.log10(weight / (total + weight)))
            self.failure.append(self._state(own, contexts, k - 1, own.first[k - 1]))
            place = own.first[k]
            context, shorter = own.grams[k - 1][place - 1], own.grams[k - 1][place]
            chance = (counts[k] + weight[context] * chance[shorter]) / (total[context] + weight[context])
            seen = counts[k] > 0
            keys.append((contexts[k] + context[seen]) * self.words + own.grams[0][place[seen]])
            scores.append(np.log10(chance[seen]))
            targets.append(self._state(own, contexts, k + 1, place[seen]))
        self.backoff, self.failure = np.concatenate(self.backoff), np.concatenate(self.failure)
        order = np.argsort(keys := np.concatenate(keys))
        self.keys, self.scores, self.targets = keys[order], np.concatenate(scores)[order], np.concatenate(targets)[order]

    @staticmethod
    def _state(own: Sequences, contexts: list[int], length: int, place: np.ndarray) -> np.ndarray:
        """The state of the last words up to each place: as many as asked for, or as a context may have."""
        length = min(length, len(own.keys) - 1)
        if length <= 0:
            return np.zeros(len(place), np.int64)
        gram = own.grams[length - 1][place]
        known = contexts[length] + gram
        return known if (gram >= 0).all() else np.where(gram >= 0, known, Automaton._state(own, contexts, length - 1, place))

    def read(self, own: Sequences) -> np.ndarray:
        """Log-probability of each document. All documents are read side by side, a word of each at a time."""
        starts = np.flatnonzero(np.diff(own.document, prepend=-1))
        lengths = np.diff(np.append(starts, len(own.document)))
        longest_first = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest_first], lengths[longest_first]
        state = self._state_at_start(own, starts)
        total = np.zeros(len(starts))
        active = len(starts)
        for step in range(1, int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= step:
                active -= 1
            word = own.grams[0][starts[:active] + step]
            waiting = np.arange(active)
            while len(waiting):
                key = state[waiting] * self.words + word[waiting]
                arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[arc] == key
                done, arc = waiting[found], arc[found]
                total[done] += self.scores[arc]
                state[done] = self.targets[arc]
                waiting = waiting[~found]
                total[waiting] += self.backoff[state[waiting]]
                state[waiting] = self.failure[state[waiting]]
        result = np.empty(len(total))
        result[longest_first] = total
        return result

    def _state_at_start(self, own: Sequences, starts: np.ndarray) -> np.ndarray:
        return 1 + own.grams[0][starts] if len(own.keys) > 1 else np.zeros(len(starts), np.int64)


def _training_counts(own: Sequences, training: np.ndarray) -> list[np.ndarray]:
    """How often each of a block's n-grams occurs in its training documents; the mark before a text is no word."""
    used = training[own.document]
    return [np.bincount(gram[used & (gram >= 0)], minlength=len(keys)) for gram, keys in zip(own.grams, own.keys, strict=True)]


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte place, each place compressed by itself: small numbers and common bytes take little room."""
    codec = pa.Codec("zstd", 1)
    places = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    parts = [codec.compress(place.tobytes(), asbytes=True) for place in places]
    return np.array([len(numbers), *map(len, parts)], "<u4").tobytes() + b"".join(parts)


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    codec, result = pa.Codec("zstd"), []
    for value in column:
        packed = value.as_buffer()
        count, *sizes = np.frombuffer(packed, "<u4", 9).tolist()
        places, start = np.empty((count, 8), np.uint8), 36
        for place, size in enumerate(sizes if count else ()):
            places[:, place] = np.frombuffer(codec.decompress(packed.slice(start, size), count), np.uint8)
            start += size
        result.append(places.view("<u8").ravel())
    return result


def _steps(ascending: np.ndarray) -> np.ndarray:
    """Differences of neighbours, from which a running sum restores the numbers."""
    return np.diff(ascending.astype(np.uint64), prepend=np.uint64(0))


def _slices(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in ascending hashes; buckets are equal ranges of the upper 32 bits."""
    return np.searchsorted(keys >> np.uint64(32), -(-(np.arange(buckets + 1) << 32) // buckets))


def _requests(buckets: int, order: int, bits: int):
    """Per block and bucket: the n-grams of each order and how often the block's training documents have them."""

    def run(table: pa.Table) -> pa.Table:
        own = sequences(table["text"], order, bits)
        counts = _training_counts(own, table["training"].to_numpy(zero_copy_only=False))
        rows: dict[str, list] = {"bucket": [], "block": [], "size": [], "grams": [], "counts": []}
        cuts = [_slices(keys, buckets) for keys in own.keys]
        for bucket in np.flatnonzero(sum(np.diff(cut) for cut in cuts)).tolist():
            part = [slice(cut[bucket], cut[bucket + 1]) for cut in cuts]
            rows["bucket"].append(bucket)
            rows["block"].append(table["block"][0].as_py())
            rows["size"].append([at.stop - at.start for at in part])
            rows["grams"].append(_packed(_steps(np.concatenate([keys[at] for keys, at in zip(own.keys, part, strict=True)]))))
            rows["counts"].append(_packed(np.concatenate([count[at] for count, at in zip(counts, part, strict=True)])))
        return pa.table(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("size", pa.list_(pa.int64())), ("grams", pa.binary()), ("counts", pa.binary())]))

    return run


def _merged(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order of a bucket: how many entries each row has, and for each entry its n-gram, its own count, the sum over
    all rows, and whether it is the first of its n-gram."""
    sizes = np.array(table["size"].to_pylist())
    grams, counts = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(table["grams"])], _unpacked(table["counts"])
    ends = np.cumsum(sizes, axis=1)
    for k in range(sizes.shape[1]):
        part = [slice(end[k] - size[k], end[k]) for end, size in zip(ends, sizes, strict=True)]
        keys = np.concatenate([gram[at] for gram, at in zip(grams, part, strict=True)])
        own = np.concatenate([count[at] for count, at in zip(counts, part, strict=True)]).astype(np.int64)
        order = np.argsort(keys)
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        total = np.empty(len(keys), np.int64)
        total[order] = np.add.reduceat(own[order], np.flatnonzero(new))[np.cumsum(new) - 1] if len(keys) else 0
        first = np.zeros(len(keys), bool)
        first[order[new]] = True
        yield sizes[:, k], keys, own, total, first


def _replies(table: pa.Table) -> pa.Table:
    """Per block and bucket: the places in the block's request where the corpus has more, and how much more."""
    places: list[list[np.ndarray]] = [[] for _ in range(len(table))]
    more: list[list[np.ndarray]] = [[] for _ in range(len(table))]
    before = np.zeros(len(table), np.int64)
    for size, _, own, total, _ in _merged(table):
        ends = np.cumsum(size)
        changed = np.flatnonzero(total != own)
        cuts = np.searchsorted(changed, np.concatenate([[0], ends]))
        for row, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            at = changed[start:end]
            places[row].append(at - (ends[row] - size[row]) + before[row])
            more[row].append(total[at] - own[at])
        before += size
    return pa.table({
        "block": table["block"],
        "bucket": table["bucket"],
        "places": pa.array([_packed(_steps(np.concatenate(parts))) for parts in places], pa.binary()),
        "more": pa.array([_packed(np.concatenate(parts)) for parts in more], pa.binary()),
    })


def _totals(table: pa.Table) -> pa.Table:
    """Training tokens and distinct ones in a bucket; the mark before a text is none."""
    _, grams, own, total, first = next(_merged(table))
    word = grams != _START
    return pa.table({"tokens": [int(own[word].sum())], "distinct": [int((first & (total > 0) & word).sum())]})


def _scores(id: str, buckets: int, order: int, bits: int):
    """Scores the documents of a block with the counts that the buckets returned."""

    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        own = sequences(docs["text"], order, bits)
        training = docs["training"].to_numpy(zero_copy_only=False)
        known = _training_counts(own, training)
        cuts = [_slices(keys, buckets) for keys in own.keys]
        answers = zip(replies["bucket"].to_pylist(), _unpacked(replies["places"]), _unpacked(replies["more"]), strict=True)
        for bucket, steps, more in answers:
            places, before = np.cumsum(steps).astype(np.int64), 0
            for counts, cut in zip(known, cuts, strict=True):
                size = cut[bucket + 1] - cut[bucket]
                here = (places >= before) & (places < before + size)
                counts[cut[bucket] + places[here] - before] += more[here].astype(np.int64)
                before += size
        tokens, distinct = replies["tokens"][0].as_py(), replies["distinct"][0].as_py()
        automaton = Automaton(own, known, tokens, distinct)
        word = own.grams[0] != np.searchsorted(own.keys[0], _START)
        count = known[0][own.grams[0]]
        per_document = lambda values: np.bincount(own.document[word], values[word], minlength=len(docs))
        base = np.log10((count + ADDED) / (tokens + ADDED * (distinct + 1)))
        return pa.table({
            id: docs["id"],
            "held_out": pa.array(~training),
            "n_tokens": pa.array(per_document(np.ones(len(count))).astype(np.int64)),
            "n_known": pa.array(per_document(count > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(docs), tokens)),
            "base_score": pa.array(per_document(base)),
            "score": pa.array(automaton.read(own)),
        })

    return run


def held_out(id: Column) -> Column:
    """True for a tenth of the documents, by the CRC-32 of the id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def score(docs: DataFrame, id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents that are not held out, and scores all. Words are separated by white space, with
    A-Z in lower case; each text ends in one more token. score is the model's log10 probability of the text,
    base_score that of single words without context. Null and empty texts have the end token alone; repeated rows are
    each learnt from and scored. Other columns are left out.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 1
    blocks, buckets = -(-size // BLOCK_BYTES), -(-size // BUCKET_BYTES)
    blocked = rows.withColumn("training", ~held_out(F.col("id"))).withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    requests = blocked.groupBy("block").applyInArrow(
        _requests(buckets, order, hash_bits(size)), "bucket long, block long, size array<long>, grams binary, counts binary"
    )
    replies = requests.groupBy("bucket").applyInArrow(_replies, "block long, bucket long, places binary, more binary")
    totals = requests.groupBy("bucket").applyInArrow(_totals, "tokens long, distinct long").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")
    )
    kind = docs.select(id).schema[0].dataType.simpleString()
    return (
        blocked.groupBy("block")
        .cogroup(replies.crossJoin(F.broadcast(totals)).groupBy("block"))
        .applyInArrow(
            _scores(id, buckets, order, hash_bits(size)),
            f"`{id}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
