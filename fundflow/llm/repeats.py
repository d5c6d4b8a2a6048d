"""Repeated passages within documents, from a suffix array over their words."""

from __future__ import annotations

import numpy as np

from fundflow.llm.words import mix


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the place of its first equal in sorted order, and that order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return rank, order


def longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur a second time in its document (overlaps count).

    words: hashes of the words of several documents in reading order; document: the number of each word's document,
    ascending. The suffixes are sorted by prefix doubling: in round k, suffixes equal in their first 2^k words are told
    apart by the 2^k words that follow. The ranks of each round then give the longest common prefix of neighbours in
    the suffix array, and the longer of a suffix's two common prefixes is its longest repeat. A document's number is
    part of its words, so nothing is shared between documents.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    rank, _ = _ranks(words + mix(document.astype(np.uint64)))
    end = np.searchsorted(document, document, side="right")
    levels, width = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(size[rank] > 1)
        if not len(tied):
            break
        follows = np.where(tied + width < end[tied], rank[np.minimum(tied + width, n - 1)] + 1, 0)
        order = np.lexsort((follows, rank[tied]))
        old, new = rank[tied][order], follows[order]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        equal = np.maximum.accumulate(np.where(np.r_[True, (old[1:] != old[:-1]) | (new[1:] != new[:-1])], place, 0))
        rank = rank.copy()
        rank[tied[order]] = old + equal - group
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    together = levels[0][suffixes[:-1]] == levels[0][suffixes[1:]]
    left, right = suffixes[:-1][together], suffixes[1:][together]
    common = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels) - 1)):
        level = np.append(levels[k], -1)
        common += np.where(level[left + common] == level[right + common], 1 << k, 0)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside any repeated passage of at least that many words."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0
