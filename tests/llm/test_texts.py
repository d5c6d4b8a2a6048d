"""Quality, licences and the language model against plain loops over words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import log10

import pytest
from samples import documents, lower, odd_texts, sentence, words

from fundflow.llm import language_model, licenses, quality


def repeated_words(own: list[str], width: int = 8) -> int:
    windows = Counter(tuple(own[at : at + width]) for at in range(len(own) - width + 1))
    return len({at + step for at in range(len(own) - width + 1) if windows[tuple(own[at : at + width])] > 1 for step in range(width)})


def test_quality_counts_match_plain_loops(spark):
    rng = random.Random(1)
    texts = odd_texts() + [sentence(rng, rng.randrange(5, 200), rng.choice([2, 3, 30, 300])).replace("w1 ", "w1\n") for _ in range(150)]
    passage = sentence(rng, 110)
    texts += [f"{passage} {sentence(rng, 200)} {passage}", f"{passage} {sentence(rng, 2000)} {passage}"]
    found = {row.doc_id: row for row in quality.score(documents(spark, texts)).collect()}
    for number, text in enumerate(texts):
        row, own = found[number], words(text)
        filled = [line for line in (text or "").split("\n") if words(line)]
        assert row.n_words == len(own)
        assert row.word_chars == sum(map(len, own))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(filled) - len(set(filled))
        assert row.n_repeat_words == repeated_words(own)
        assert row.base_failed == (len(own) < 20 or 100 * row.n_repeat_words > 30 * len(own))
        assert not (row.kept and row.base_failed)
    assert found[len(texts) - 2].longest_repeat == 110
    assert found[len(texts) - 1].kept


def test_patterned_strings_are_told_apart(spark):
    """Thue-Morse strings and their opposites, whose polynomial hashes modulo a power of two are equal."""
    texts = []
    for length in (64, 256, 1024, 2048, 4096):
        pattern = "".join("ab"[number.bit_count() % 2] for number in range(length))
        opposite = pattern.translate(str.maketrans("ab", "ba"))
        texts += [f"{pattern}\n{opposite}", f"{pattern}\n{opposite}\n{pattern}"]
    found = quality.score(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.n_dup_lines for row in found] == [0, 1] * 5
    assert [row.longest_repeat for row in found] == [0, 1] * 5


def test_licence_phrases_match_a_plain_search(spark):
    texts = odd_texts() + [
        "MIT  License, mit-license; mit licenses", "The Apache\nLicense. GNU General Public License", "general public general public license",
        "mit", "license", "permit license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. " * 2,
    ]
    phrases = [(phrase.split(), label) for phrase, label in licenses.PHRASES.items()]
    for row in licenses.scan(documents(spark, texts)).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        places = [(at, label) for phrase, label in phrases for at in range(len(own)) if own[at : at + len(phrase)] == phrase]
        starts = [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("label", licenses.TEMPLATES)
def test_licence_templates_are_found_with_small_changes(spark, label):
    rng = random.Random(2)
    template = licenses.TEMPLATES[label][0]
    changed = template.split()
    changed[len(changed) // 2] = "whatever"
    texts = [template, f"{sentence(rng, 50)} {' '.join(changed).upper()} {sentence(rng, 50)}", sentence(rng, 50)]
    found = [row.labels.split(",") for row in licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()]
    assert label in found[0]
    assert label in found[1] or len(changed) < 15
    assert found[2] == [""]


def test_similar_licences_are_told_apart(spark):
    kinds = {
        "cc-by": "", "cc-by-nc": "-NonCommercial", "cc-by-sa": "-ShareAlike", "cc-by-nd": "-NoDerivatives",
        "cc-by-nc-sa": "-NonCommercial-ShareAlike", "cc-by-nc-nd": "-NonCommercial-NoDerivatives",
    }
    texts = [f"This work is licensed under a Creative Commons Attribution{kind} 4.0 International License." for kind in kinds.values()]
    texts += [f"Licensed under {label.upper().replace('-', ' ', 1)} 4.0." for label in kinds]
    found = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in found] == [*kinds, *kinds]


@pytest.mark.parametrize("size", [language_model.BLOCK_BYTES, 4000])
def test_scores_match_a_plain_trigram_model(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", size)
    rng = random.Random(4)
    texts = odd_texts() + [sentence(rng, rng.randrange(40), rng.choice([5, 50])) for _ in range(200)]
    held_out = [zlib.crc32(str(number).encode()) % 10 == 0 for number in range(len(texts))]
    sequences = [["<start>", *words(lower(text)), "<end>"] for text in texts]
    single, seen = Counter(), Counter()
    for own, out in zip(sequences, held_out, strict=True):
        if not out:
            single.update(own[1:])
            seen.update(tuple(own[at : at + size]) for size in (1, 2, 3) for at in range(len(own) - size + 1))
    total = single.total()
    alone = lambda word: (single[word] + 0.1) / (total + 0.1 * (len(single) + 1))

    def after(context: tuple[str, ...], word: str) -> float:
        if not context:
            return alone(word)
        weight = max(seen[context], 1) ** language_model.FOLLOWERS
        return (seen[*context, word] + weight * after(context[1:], word)) / (seen[context] + weight)

    for row in language_model.score(documents(spark, texts)).collect():
        own = sequences[row.doc_id]
        assert row.held_out == held_out[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own) - 1, sum(word in single for word in own[1:]))
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(sum(log10(alone(word)) for word in own[1:]))
        assert row.score == pytest.approx(sum(log10(after(tuple(own[max(0, at - 2) : at]), own[at])) for at in range(1, len(own))))


def test_held_out_copies_are_likely(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 100, 300) for _ in range(50)]
    rows = language_model.score(documents(spark, texts * 4)).where("held_out").collect()
    assert rows
    assert all(row.score > row.base_score / 4 for row in rows)


def test_context_improves_held_out_texts(spark):
    rng = random.Random(8)
    chain = {word: [rng.randrange(300) for _ in range(3)] for word in range(300)}

    def walk() -> str:
        word, own = rng.randrange(300), []
        for _ in range(300):
            own.append(f"w{word}")
            word = rng.choice(chain[word])
        return " ".join(own)

    rows = language_model.score(documents(spark, [walk() for _ in range(600)])).where("held_out").collect()
    assert rows
    assert all(row.score > row.base_score for row in rows)
