"""Exact patterns against Python's own regular expressions, and the judged spans on made-up examples.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest
from samples import documents, odd_texts

from fundflow.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def fits(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) if place % 2 else digit for place, digit in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def expected(text: str | None) -> list[tuple[str, int, int]]:
    return [(kind, found.start(), found.end()) for kind, pattern in PATTERNS.items() for found in re.finditer(pattern, text or "") if fits(kind, found[0])]


def some_texts() -> list[str | None]:
    rng = random.Random(11)
    parts = ["a@b.cd", "@", ".", "-", " ", "+", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "7", "0042",
             "+44 20 7946 0958", "+1 (212) 555-0100", "x", "%", "é", "\U0001f600", "\n", "(", ")", "a.b", "378282246310005", "_"]
    return [*odd_texts(), *("".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)),
            "a@" + "b." * 20_000 + "c", "1." * 20_000 + "1", "1 " * 30_000, "+1" + " " * 20_000, "+1 " * 5_000, "a" * 100_000 + "@", "me@x.org " * 3_000]


def test_exact_spans_match_regular_expressions(spark):
    texts = some_texts()
    for row in personal_data.find(documents(spark, texts).repartition(8)).collect():
        own = expected(texts[row.doc_id])
        assert [(span.kind, span.start, span.end) for span in row.base_spans] == own, texts[row.doc_id][:200]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == one for one, _, _ in own) for kind in personal_data.KINDS]
        assert {tuple(span) for span in row.base_spans} <= {tuple(span) for span in row.spans}


def test_context_decides_on_loose_candidates(spark):
    texts = ["call me: (212) 555-0188 today", "phone 020 7946 0991", "order 4455667 shipped", "since 2021-03-04 we", "write to kim7(at)example(dot)net now"]
    found = [[texts[row.doc_id][span.start : span.end] for span in row.spans] for row in personal_data.find(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["(212) 555-0188"], ["020 7946 0991"], [], [], ["kim7(at)example(dot)net"]]


def test_trees_tell_held_out_examples_apart(spark):
    judge = personal_data.Judge(spark)
    rows = personal_data.examples(spark).where("id % 3 = 0")
    found = rows.select("label", judge.accepts(rows["value"], rows["before"]).alias("accepted")).groupBy("label", "accepted").count().collect()
    count = {(row.label, row.accepted): row["count"] for row in found}
    assert count[1, True] >= 0.9 * (count[1, True] + count.get((1, False), 0))
    assert count.get((0, True), 0) <= 0.02 * count[1, True]


@pytest.mark.parametrize(("text", "clean"), [("me a@b.cd, 10.0.0.1!", "me [email], [ip]!"), ("", ""), ("none", "none")])
def test_redacted_texts(spark, text, clean):
    found = personal_data.find(documents(spark, [text]))
    assert found.select(personal_data.redacted(found)).first()[0] == clean
