"""The document pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from samples import odd_documents, sentence


def test_stages_drop_what_they_should(spark, scratch):
    rng = random.Random(12)
    clean = [sentence(rng, 200, 3000) for _ in range(60)]
    texts = [*clean, clean[3], clean[4].replace(" ", "\n"), clean[5] + " end", "too short", "again and again " * 50]
    rows = [(number, text, "en", "abc"[number % 3], len(text)) for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        left.append(docs.count())
    assert left == [63, 61, 60]
    assert sorted(row.doc_id for row in docs.collect()) == list(range(60))
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.collect()} <= set(range(60))


def test_odd_documents_pass_through(spark, scratch):
    odd_documents(spark).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 0
