"""The toxicity lexicon: folding, matching against a plain search, and accuracy on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
from samples import SCHEMA, odd_documents, sentence

from fundflow.llm import toxicity
from fundflow.llm.toxicity import Lexicon

INSULTS = ("blockhead", "nitwit", "numskull")


def test_disguised_letters_are_folded():
    assert toxicity.fold("N1TW!T, nítwìt nіtwіt​ ｎｉｔｗｉｔ n​itwit $illy") == ["nitw", "t", "nitwit", "nitwit", "nitwit", "nitwit", "silly"]
    assert toxicity.fold(None) == toxicity.fold(" \t") == []


def plain_weight(weights, words):
    line, at, total = " " + " ".join(words), 0, 0.0
    while at < len(line):
        here = max((entry for entry in weights if line.startswith(f" {entry}", at)), key=len, default=None)
        total += weights[here] if here else 0.0
        at += len(here) + 1 if here else 1
    return total


def test_weight_equals_a_plain_search():
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(1, 5)))
    for _ in range(500):
        weights = {" ".join(word() for _ in range(rng.randrange(1, 3))): float(2**n) for n in range(rng.randrange(1, 8))}
        words = [word() for _ in range(rng.randrange(12))]
        assert toxicity._weight(Lexicon(weights, np.zeros(3)).automaton(), words) == plain_weight(weights, words)


def made_texts(rng, count):
    """Made-up texts, a fifth of them insulting in one of several spellings, some with a harmless phrase that holds an insult."""
    for number in range(count):
        words = sentence(rng, rng.randrange(20, 120)).split()
        toxic = number % 5 == 0
        if toxic:
            for _ in range(2):
                insult = rng.choice(INSULTS) + rng.choice(["", "s", "ed"])
                words.insert(rng.randrange(len(words)), rng.choice([insult, insult.upper(), insult.replace("i", "1"), insult.replace("o", "о")]))
        elif number % 25 == 1:
            words.insert(rng.randrange(len(words)), "blockhead sculpture")
        yield number, " ".join(words), int(toxic)


def test_texts_not_learnt_from_are_told_apart(spark):
    rows = list(made_texts(random.Random(22), 1500))
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(n, toxic) for n, _, toxic in rows if n < 1000] + [(None, 1), (3, None), (7, 0), (7, 0)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labels)
    assert any(weight == 0 and "sculpture" in entry for entry, weight in lexicon.weights.items())
    scores = {row.doc_id: row.score for row in toxicity.score(docs, lexicon).collect()}
    unseen = [(scores[n] >= 0.5) == bool(toxic) for n, _, toxic in rows if n >= 1000]
    assert sum(unseen) / len(unseen) > 0.98


def test_odd_documents_and_missing_labels(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(1, 0), (5, 0)], none.schema), spark.createDataFrame([(1, 1), (5, 0), (None, 1)], none.schema)):
        rows = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
        assert len(rows) == docs.count()
        assert all(0 <= row.score <= 1 for row in rows)
    assert toxicity.score(spark.createDataFrame([], SCHEMA), toxicity.learn(docs, none)).count() == 0
