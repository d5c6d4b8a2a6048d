"""Small made-up documents with everything that may be odd about them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = (
    "doc_id long, text string, source string, lang string, _text string, _id string, _group int, _row int, "
    "`group` string, id string, size string, node string, block string, digest string, bucket string, part string"
)
CLASHING = ("a", "b", 1, 2, "c", "d", "e", "f", "g", "h", "i", "j")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]+", lambda part: part[0].lower(), text or "")


def sentence(rng: random.Random, length: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def odd_texts() -> list[str | None]:
    """Null and empty texts, only white space, one word, other scripts, copies, near copies and a very long text."""
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = base.replace(base.split()[60], "changed", 1)
    return [
        None, "", " \t\n", "one", "A b\x0bC\x1cd", base, base.replace(" ", "\n  "), base.upper(), near, near + " more",
        "naïve café 東京 \U0001f600 " * 3, "line one\nline two\nline one\nline two\n", "x" * 50_000, sentence(rng, 60_000), "a " * 3_000,
        "\x00 \x00", "<b># $5 | 6</b> " * 10,
    ]


def odd_documents(spark):
    """The odd texts, with nulls in every column, repeated ids and rows, and columns of clashing names."""
    rows = [(number, text, "ab"[number % 2] if number % 5 else None, "en", *CLASHING) for number, text in enumerate(odd_texts())]
    rows += [rows[5], rows[5], rows[1], (5, "same id, another text", "a", "en", *CLASHING), (None,) * 16, (None, rows[5][1], *(None,) * 14)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def documents(spark, texts, first: int = 0):
    return spark.createDataFrame([(first + number, text) for number, text in enumerate(texts)], "doc_id long, text string")
