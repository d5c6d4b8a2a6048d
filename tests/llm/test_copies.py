"""Exact and near copies against all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from samples import documents, lower, odd_texts, words

from fundflow.llm import exact_copies


def test_exact_copies_match_grouping_by_text(spark):
    texts = odd_texts() + ["a b", "a  b", "a\tb ", " a b", "a b", None]
    groups = defaultdict(list)
    for number, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(number)
    expected = {
        number: (members[0], len(members), number == members[0], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for number in members
    }
    found = exact_copies.find_copies(documents(spark, texts), every_digest=True).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept, row.digest) for row in found} == expected
    lazy = exact_copies.find_copies(documents(spark, texts)).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in lazy} == {number: row[:3] for number, row in expected.items()}
    assert all(row.digest == expected[row.doc_id][3] for row in lazy if row.group_size > 1)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = words(lower(text))
    return {tuple(found[at : at + 5]) for at in range(max(1, len(found) - 4))} if found else set()


def linked(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Per text the size of its set and the smallest text that it reaches, from all pairs."""
    sets = [shingles(text) for text in texts]
    least = list(range(len(texts)))
    find = lambda number: number if least[number] == number else find(least[number])
    for b, other in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((find(a), find(b)))
                least[high] = low
    return {number: (len(own), find(number)) for number, own in enumerate(sets)}


def mutated(rng: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced, dropped or added."""
    own = text.split()
    for _ in range(changes):
        at = rng.randrange(len(own))
        own[at : at + 1] = rng.choice([[], ["other"], [own[at], f"n{rng.randrange(99)}"]])
    return " ".join(own)
