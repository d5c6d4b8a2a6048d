"""The mix reaches its targets, and packing keeps every token in few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from samples import documents, odd_documents, odd_texts, sentence, words
from tokenizers import Tokenizer

from fundflow.llm import mixing, packing

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"


def shared_out(sizes: list[int]) -> list[float]:
    """Targets by weight; what a source cannot take goes to the others, again and again."""
    weights = [(5, 2, 1)[number % 3] for number in range(len(sizes))]
    full: set[int] = set()
    while True:
        rest = sum(sizes) - sum(3 * sizes[number] for number in full)
        free = sum(weight for number, weight in enumerate(weights) if number not in full)
        found = [3.0 * size if number in full else rest * weights[number] / free for number, size in enumerate(sizes)]
        above = {number for number, target in enumerate(found) if target > 3 * sizes[number]} - full
        if not above:
            return found
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_mix_reaches_the_targets(spark, seed):
    rng = random.Random(seed)
    names = ["B", "a", "é", "z", None][: 5 - seed]
    rows = [(number, sentence(rng, rng.randrange(80)), name) for number in range(600) for name in [names[min(int(rng.expovariate(1)), len(names) - 1)]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in mixing.mix(docs).collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for number, text, name in rows:
        row = found[number]
        assert row.size == len(words(text))
        assert row.taken <= 3 * row.size
        assert row.taken == row.size * len(row.positions)
        assert all(0 <= position <= 1 for position in row.positions)
        sizes[name] += row.size
        taken[name] += row.taken
        largest[name] = max(largest[name], row.size)
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    for name, target in zip(order, shared_out([sizes[name] for name in order]), strict=True):
        own = next(found[number] for number, _, source in rows if source == name)
        assert own.source_size == sizes[name]
        assert own.target == pytest.approx(target)
        assert abs(taken[name] - target) <= largest[name]


def test_mix_does_not_depend_on_partitions(spark):
    docs = odd_documents(spark)
    result = lambda rows: sorted(map(str, mixing.mix(rows).collect()))
    assert result(docs) == result(docs.repartition(7))


def test_sources_follow_their_schedules(spark):
    docs = spark.createDataFrame([(number, "a b c", "abc"[number % 3]) for number in range(3000)], "doc_id long, text string, source string")
    middle = {}
    for row in mixing.mix(docs).collect():
        middle.setdefault("abc"[row.doc_id % 3], []).extend(row.positions)
    means = [float(np.mean(middle[name])) for name in "abc"]
    assert means == pytest.approx([0.5 + slope / 6 for slope in mixing.SLOPES], abs=0.02)


def test_packing_keeps_every_token(spark):
    rng = random.Random(9)
    texts = odd_texts() + [sentence(rng, rng.randrange(1, 700), 5000) for _ in range(400)] + ["it's  12 fish\n\n  <|endoftext|>  'll", " " * 5000]
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(documents(spark, texts), VOCABULARY).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    total = 0
    for number, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        own = sorted(pieces[number], key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(-(-len(ids) // 1024)))
        assert [row.start for row in own] == [sum(row.length for row in own[:at]) for at in range(len(own))]
        assert all(row.length == 1024 for row in own[1:])
        assert sum(row.length for row in own) == len(ids)
        for row in own:
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-total // 1024) + 2


def test_local_search_empties_bins():
    rng = np.random.Generator(np.random.PCG64(1))
    lengths = rng.integers(1, 700, 3000)
    bins = packing.Bins(1024)
    bins.best_fit(lengths.tolist())
    before = len(bins.bins)
    bins.search()
    held = sorted(length for bin in bins.bins for length in bin)
    assert held == sorted(lengths.tolist())
    assert all(sum(bin) <= 1024 and sum(bin) + room == 1024 for bin, room in zip(bins.bins, bins.room, strict=True))
    assert bins.fewest() <= sum(map(bool, bins.bins)) <= before


def test_any_two_pieces_can_be_exchanged():
    """Only the last two of twelve pieces, 3 and 5 long, make room for the 9 that fills the sequence."""
    bins = packing.Bins(649, [[64] * 10 + [3, 5], [9]], [1, 640])
    assert bins._best_step(0, 1 << 9) == ((3, 5), 9)


def test_repeats_of_a_document_are_kept_apart(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(5, 300), 5000) for _ in range(200)]
    uses = documents(spark, texts).union(documents(spark, texts)).union(documents(spark, texts))
    rows = packing.pack(uses, VOCABULARY).collect()
    held = defaultdict(list)
    for row in rows:
        held[row.sequence_id].append(row)
    for own in held.values():
        assert len({row.doc_id for row in own}) == len(own)
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [sum(row.length for row in own[:at]) for at in range(len(own))]
        assert sum(row.length for row in own) <= 1024
    assert len(rows) == 600
    assert len(held) == packing.place(np.array(sorted((row.length for row in rows), reverse=True)), 1024).max() + 1


def test_a_document_alone_is_packed_with_itself():
    lengths = np.array([300, 300, 300])
    assert packing.separate(np.zeros(3, np.int64), lengths, np.zeros(3, np.int64), 1024).tolist() == [0, 0, 0]


def test_sequences_follow_the_order_of_files(spark, scratch):
    docs = documents(spark, [f"text {number}" for number in range(3000)]).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{scratch}/ordered")
    rows = packing.pack(spark.read.parquet(f"{scratch}/ordered"), VOCABULARY, batch=packing.file_order()).collect()
    batches = defaultdict(list)
    for row in rows:
        batches[row.sequence_id >> 32].append(row.doc_id)
    assert len(batches) == 6
    in_order = [batches[number] for number in sorted(batches)]
    assert all(max(one) < min(next) for one, next in zip(in_order, in_order[1:]))
