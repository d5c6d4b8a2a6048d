"""Token ids of a byte-level vocabulary, computed quickly and for texts of any length."""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Splits a text into the parts within which bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Longer texts are encoded in parts of about this many characters.
LONG = 100_000


@cache
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """Reads a file with one base-64 token and its id in each line; the next free id ends a text."""
    lines = (line.split() for line in Path(f"{vocabulary}.tiktoken").read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(number) for token, number in lines}
    return tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(f"{vocabulary}.json")


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text. vocabulary: path of two files with the same tokens, without their endings .tiktoken and .json.

    The quicker library encodes; the other takes over where a run of a million spaces is too much for the first. A
    long text is cut before single spaces between words, where no token can cross.
    """

    def encode(part: str) -> np.ndarray:
        try:
            return _encoding(vocabulary).encode_to_numpy(part, allowed_special="all")
        except ValueError:
            return np.array(_tokenizer(vocabulary).encode(part, add_special_tokens=False).ids, np.uint32)

    if len(text) <= LONG:
        return encode(text)
    parts, start = [], 0
    while start < len(text):
        cut = start + LONG
        while 0 < (cut := text.find(" ", cut)) and not (text[cut - 1].isalnum() and text[cut + 1 : cut + 2].isalnum()):
            cut += 1
        cut = cut if cut > 0 else len(text)
        parts.append(encode(text[start:cut]))
        start = cut
    return np.concatenate(parts)
