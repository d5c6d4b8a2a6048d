"""Ranked search against a plain loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from samples import SCHEMA, documents, lower, odd_documents, sentence

from fundflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, top):
    """docs and items: (id, text) rows; the same ranking computed one document and one item at a time."""
    terms = [(number, Counter(TERM.findall(lower(text)))) for number, text in docs]
    terms = [(number, counts) for number, counts in terms if counts]
    words = sum(counts.total() for _, counts in terms)
    holding = Counter(term for _, counts in terms for term in counts)
    found = []
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall(lower(text)))
    for item, own in wanted.items():
        scores = []
        for number, counts in terms:
            relative = 10 + 90 * counts.total() * len(terms) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[term] + 1)))
                * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * relative))
                for term in own
                if term in counts
            )
            if score > 0:
                scores.append((-score, number is None, number, -score))
        found += [(item, rank, row[2], -row[0]) for rank, row in enumerate(sorted(scores)[:top], 1)]
    return found


def ranked(rows):
    return Counter(tuple(row) for row in rows.collect())


def test_ranking_equals_a_plain_loop(spark):
    rng = random.Random(11)
    texts = [sentence(rng, rng.randrange(1, 60), 80) for _ in range(300)] + ["w1 w2 w3"] * 40 + ["W1, w2;w3\x7fw4 _w5_", None, "", "!?"]
    items = [(n, sentence(rng, 12, 90)) for n in range(30)] + [(30, "w1 w1 W1 w2"), (31, "absent"), (32, None), (33, ""), (30, "w7 w8"), (None, "w9")]
    docs = list(enumerate(texts))
    found = search.search(documents(spark, texts).repartition(5), spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert ranked(found) == Counter(plain_search(docs, items, 7))


def test_groups_of_items_and_small_parts_change_nothing(spark, monkeypatch):
    rng = random.Random(12)
    texts = [sentence(rng, 40, 50) for _ in range(60)]
    items = [(n, sentence(rng, 10, 50)) for n in range(12)]
    monkeypatch.setattr(search, "GROUP_TERMS", 30)
    monkeypatch.setattr(search, "CELLS", 500)
    found = search.search(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert ranked(found) == Counter(plain_search(list(enumerate(texts)), items, 10))


def test_odd_documents_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]
    items = [(1, "one more w1 W2 café 東京 changed line"), (2, "b c")]
    wanted = spark.createDataFrame(items, "item_id long, text string")
    assert ranked(search.search(docs, wanted)) == Counter(plain_search(rows, items, 10))
    assert search.search(spark.createDataFrame([], SCHEMA), wanted).count() == 0
    assert search.search(docs, wanted.limit(0)).count() == 0


def test_shared_sums_add_up_to_each_item():
    rng = random.Random(13)
    items = [rng.sample(range(40), rng.randrange(1, 20)) for _ in range(50)]
    sums = search.shared_sums(items, 40)
    members = {term: [term] for term in range(40)}
    for pairs in sums.rounds:
        for first, second in pairs:
            members[len(members)] = members[first] + members[second]
    for number, item in enumerate(items):
        nodes = sums.nodes[sums.starts[number] : sums.starts[number + 1]]
        assert sorted(term for node in nodes for term in members[node]) == sorted(item)
    assert len(sums.nodes) + sum(map(len, sums.rounds)) < sum(map(len, items))
