"""Packs tokenised documents into training sequences of fixed length, with as few sequences as it can.

Longer documents are cut into full sequences and one shorter piece. Pieces are packed in cohorts of bounded size: first
each into the fullest sequence that has room, longest first; then a local search moves pieces into the fuller of two
sequences, alone or in exchange for one or two shorter ones. Each step raises the sum of squared fills, which empties
the least filled sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shared import stored
from fundflow.llm.tokens import token_ids

LENGTH = 1024
#: Follows each document.
END = 2
#: Pieces that are packed together; more would save less than one sequence in ten thousand.
COHORT = 20_000


def pieces(
    docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", length: int = LENGTH, batch: Column | None = None
) -> DataFrame:
    """One row per piece of a document: id, piece, start, length, the CRC-32 of its ids as 32-bit integers, and its batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for number, value in enumerate(batch.column(1)):
                ids = np.append(token_ids(value.as_py() or "", vocabulary), END).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((number, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *map(pa.array, table[:, 2:].T)]
            columns.append(batch.column(2).take(pa.array(table[:, 0])))
            yield pa.RecordBatch.from_arrays(columns, [id, "piece", "start", "length", "ids_crc32", "batch"])

    chosen = docs.select(id, text, (F.lit(None) if batch is None else batch).cast("long").alias("batch"))
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id}` {kind}, piece int, start long, length long, ids_crc32 long, batch long")


@dataclass
class Bins:
    """Sequences being filled. bins holds the lengths in each, room what is left in it."""

    size: int
    bins: list[list[int]] = field(default_factory=list)
    room: list[int] = field(default_factory=list)

    def best_fit(self, lengths: list[int]) -> None:
        """Puts each length into the fullest bin that has room; by_room's keys are also the bits of a number."""
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0
        for length in sorted(lengths, reverse=True):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                bin = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[bin].append(length)
            else:
                room, bin = self.size, len(self.bins)
                self.bins.append([length])
                self.room.append(room)
            self.room[bin] = room - length
            by_room[room - length].append(bin)
            rooms |= 1 << (room - length)

    def fewest(self) -> int:
        """No packing has fewer bins than this."""
        return max(-(-sum(map(sum, self.bins)) // self.size), sum(2 * length > self.size for bin in self.bins for length in bin))

    def search(self) -> None:
        """Fills underfull bins from emptier ones until nothing improves or no bin can be saved."""
        improved = True
        while improved and sum(map(bool, self.bins)) > self.fewest():
            improved = False
            order = sorted((bin for bin, room in enumerate(self.room) if room and self.bins[bin]), key=self.room.__getitem__)
            holders: dict[int, set[int]] = defaultdict(set)
            for bin in order:
                for length in self.bins[bin]:
                    holders[length].add(bin)
            lengths = sum(1 << length for length in holders)
            for bin in order:
                for length in set(self.bins[bin]):
                    holders[length].discard(bin)
                    lengths &= ~(0 if holders[length] else 1 << length)
                while self.room[bin] and (step := self._best_step(bin, lengths)):
                    given, taken = step
                    source = min(holders[taken], key=lambda other: (-self.room[other], other))
                    if self.room[source] + taken - sum(given) < 0 or self.room[source] < self.room[bin]:
                        break
                    self._exchange(bin, given, source, taken)
                    for length in {taken, *given}:
                        present = length in self.bins[source]
                        (holders[length].add if present else holders[length].discard)(source)
                        lengths = lengths | 1 << length if holders[length] else lengths & ~(1 << length)
                    improved = True

    def _best_step(self, bin: int, lengths: int) -> tuple[tuple[int, ...], int] | None:
        """What to give for which length so that the bin gets fullest; nothing, one length or two for one longer."""
        own = sorted(set(self.bins[bin]))
        twice = {length for length, count in Counter(self.bins[bin]).items() if count > 1}
        pairs = [(a, b) for i, a in enumerate(own) for b in own[i:] if a != b or a in twice]
        best, most = None, 0
        for given in [(), *((length,) for length in own), *pairs]:
            room = self.room[bin] + sum(given)
            taken = (lengths & ((1 << (room + 1)) - 1)).bit_length() - 1
            if taken - sum(given) > most:
                best, most = (given, taken), taken - sum(given)
        return best

    def _exchange(self, bin: int, given: tuple[int, ...], source: int, taken: int) -> None:
        self.bins[source].remove(taken)
        self.bins[bin].append(taken)
        for length in given:
            self.bins[bin].remove(length)
            self.bins[source].append(length)
        self.room[bin] -= taken - sum(given)
        self.room[source] += taken - sum(given)


def place(lengths: np.ndarray, size: int) -> np.ndarray:
    """For each piece the number of its sequence."""
    bins = Bins(size)
    bins.best_fit(lengths[lengths < size].tolist())
    bins.search()
    waiting: dict[int, list[int]] = defaultdict(list)
    for piece in np.flatnonzero(lengths < size)[::-1].tolist():
        waiting[int(lengths[piece])].append(piece)
    sequence = np.zeros(len(lengths), np.int64)
    filled = list(filter(None, bins.bins))
    for number, bin in enumerate(filled):
        for length in bin:
            sequence[waiting[length].pop()] = number
    full = np.flatnonzero(lengths == size)
    sequence[full] = len(filled) + np.arange(len(full))
    return sequence


def separate(sequence: np.ndarray, lengths: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """The sequences of the pieces, after exchanges that part pieces of one document from each other.

    A piece is exchanged with one of another sequence, of about its length, if both then fit and neither meets its own
    document again; it stays where no such piece exists. There are as many sequences as before.
    """
    sequence = sequence.copy()
    order = np.lexsort((document, sequence))
    again = order[1:][(sequence[order][1:] == sequence[order][:-1]) & (document[order][1:] == document[order][:-1])]
    if not len(again):
        return sequence
    room = size - np.bincount(sequence, lengths, minlength=sequence.max() + 1).astype(np.int64)
    held: dict[int, Counter[int]] = defaultdict(Counter)
    for own, number in zip(document.tolist(), sequence.tolist()):
        held[number][own] += 1
    by_length = np.argsort(lengths, kind="stable")
    place_of = np.argsort(by_length)
    for piece in again.tolist():
        own, here = int(document[piece]), int(sequence[piece])
        first, last = np.searchsorted(lengths, [lengths[piece] - room.max(), lengths[piece] + room[here] + 1], sorter=by_length)
        places = np.arange(first, last)
        for other in by_length[places[np.argsort(np.abs(places - place_of[piece]), kind="stable")]].tolist():
            met, there, more = int(document[other]), int(sequence[other]), int(lengths[other] - lengths[piece])
            if there != here and -more <= room[there] and not held[here][met] and not held[there][own]:
                sequence[piece], sequence[other] = there, here
                room[here], room[there] = room[here] - more, room[there] + more
                held[here].update({own: -1, met: 1})
                held[there].update({own: 1, met: -1})
                break
    return sequence


def _offsets(sequence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each piece begins, if those of a sequence follow each other without gaps."""
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    ordered = sequence[order]
    offset = np.empty(len(order), np.int64)
    offset[order] = before - before[np.searchsorted(ordered, ordered)]
    return offset


def file_order() -> Column:
    """Batches of documents that were written in order and read back from files: by file number, then by row."""
    number = F.regexp_extract("_metadata.file_name", r"part-([0-9]+)", 1).try_cast("long")
    return F.coalesce(number, F.lit(0)) * 4096 + F.floor(F.col("_metadata.row_index") / COHORT)


def pack(
    docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", length: int = LENGTH, batch: Column | None = None
) -> DataFrame:
    """One row per piece: those of pieces, with its sequence_id and its offset in that sequence.

    batch may number groups of documents that are packed together, such as those of file_order: sequence ids then rise
    with it, so that training can follow the documents' order. Without it, pieces are dealt by a hash. A null or empty
    text is one piece with the end token alone. Repeated rows are packed each, and apart from each other wherever another
    piece can take the place. Other columns are left out. vocabulary is that of token_ids; each worker must be able to
    read it.
    """
    cut = stored(pieces(docs, vocabulary, id, text, length, batch))
    cohorts = -(-cut.count() // COHORT) or 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (id, "ascending"), ("piece", "ascending")])
        lengths, document = table["length"].to_numpy(), table[id].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        sequence = separate(place(lengths, length), lengths, document, length)
        numbers = pa.array(sequence + (table["cohort"][0].as_py() << 32))
        return table.drop_columns(["cohort", "batch"]).append_column("sequence_id", numbers).append_column("offset", pa.array(_offsets(sequence, lengths)))

    dealt = F.pmod(F.xxhash64(id, "piece", "ids_crc32"), F.lit(cohorts))
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in cut.schema if field.name != "batch")
    cohort = F.coalesce("batch", dealt).alias("cohort")
    return cut.select("*", cohort).groupBy("cohort").applyInArrow(run, f"{schema}, sequence_id long, offset long")
