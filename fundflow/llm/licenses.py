"""Finds licence notices in texts: exact phrases, and long passages shared with licence templates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundflow.llm.words import Texts, pieces

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening notices of common licences, by label.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "Released under the MIT License.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "Licensed under the Apache License, Version 2.0.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-nc-sa": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "cc-by-nc-nd": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "cc0": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work.",
        "This work is marked with CC0 1.0 Universal.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
}

#: A passage counts from this many words on, or from half of a shorter template.
LEAST_MATCH = 5
#: A licence is reported from this share of one of its templates on.
LEAST_COVERAGE = 0.75

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "matches array<struct<label:string,first_word:long,last_word:long,coverage:double>>"
)

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased run of letters and digits, and the number of its text."""
    starts, ends = texts.spans(WORD_BYTES[texts.data])
    return texts.hashes(starts, ends), texts.text_of(starts)


def _hashes(text: str) -> list[int]:
    return word_hashes(next(pieces(pa.array([text]), lower=True)))[0].tolist()


class SuffixAutomaton:
    """Generalised suffix automaton: accepts every passage of every sequence it was built from.

    State 0 is the start. arcs holds the moves of each state, length its longest passage, and link the state of the
    longest shorter passage that ends in other places too.
    """

    def __init__(self, sequences: list[list[int]]) -> None:
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for token in sequence:
                last = self._extend(last, token)

    def _state(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.arcs) - 1

    def _split(self, source: int, token: int) -> int:
        """The state reached by a token from a source whose longest passage is one shorter than that state's."""
        target = self.arcs[source][token]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(dict(self.arcs[target]), self.link[target], self.length[source] + 1)
        self.link[target] = copy
        while source >= 0 and self.arcs[source].get(token) == target:
            self.arcs[source][token] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.arcs[last]:
            return self._split(last, token)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and token not in self.arcs[last]:
            self.arcs[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def matching(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: for each token, the longest known passage that ends with it, as (length, state)."""
        state = length = 0
        for token in tokens:
            while state and token not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.arcs[state]:
                state, length = self.arcs[state][token], length + 1
            yield length, state


class Scanner:
    """Finds the phrases and the template passages in hashed words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, ...]]) -> None:
        self.phrases = [(np.array(_hashes(phrase), np.uint64), label) for phrase, label in phrases.items()]
        self.labels = [label for label, texts in templates.items() for _ in texts]
        self.templates = [_hashes(text) for texts in templates.values() for text in texts]
        self.automaton = SuffixAutomaton(self.templates)
        self.known = np.unique(np.array([token for template in self.templates for token in template], np.uint64))
        self.places: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for number, template in enumerate(self.templates):
            for place in range(len(template) - 1):
                self.places.setdefault(tuple(template[place : place + 2]), []).append((number, place))

    def phrase_places(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all phrases, and for each the number of the phrase."""
        starts, which = [], []
        for number, (phrase, _) in enumerate(self.phrases):
            at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for step in range(1, len(phrase)):
                at = at[(words[at + step] == phrase[step]) & (text[at + step] == text[at])]
            starts.append(at)
            which.append(np.full(len(at), number))
        return np.concatenate(starts), np.concatenate(which)

    def _chains(self, tokens: list[int], first: int) -> Iterator[tuple[str, int, int, float]]:
        """Chains the longest matches of a run of template words: per template the best-covered span.

        A match is a passage that cannot be longer. Matches follow each other in the text; those that also follow each
        other in a template, with gaps no wider than the template, make one span of it. Where templates have the same
        span, those that cover most of its words count: a licence's name may be that of another with words left out.
        """
        statistics = list(self.automaton.matching(tokens))
        chains: dict[int, list[list[int]]] = {}
        for place, (length, _) in enumerate(statistics):
            if length < 3 or place + 1 < len(statistics) and statistics[place + 1][0] > length:
                continue
            start = place + 1 - length
            passage = tokens[start : place + 1]
            for number, at in self.places.get(tuple(passage[:2]), ()):
                template = self.templates[number]
                if template[at : at + length] != passage or length < min(LEAST_MATCH, (len(template) + 1) // 2):
                    continue
                own = chains.setdefault(number, [])
                for chain in own:  # start and end in the text, end in the template, words covered
                    if chain[2] <= at and chain[1] <= start <= chain[1] + len(template):
                        chain[1:] = [place + 1, at + length, chain[3] + length]
                        break
                else:
                    own.append([start, place + 1, at + length, length])
        most: dict[tuple[int, int], int] = {}
        for start, end, _, words in (chain for own in chains.values() for chain in own):
            most[start, end] = max(words, most.get((start, end), 0))
        for number, own in chains.items():
            for start, end, _, words in own:
                if words == most[start, end]:
                    yield self.labels[number], first + start, first + end - 1, words / len(self.templates[number])

    def template_spans(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, label, first word, last word, coverage); only stretches with three template words in a row are read."""
        known = np.append(np.isin(words, self.known), False)
        dense = np.flatnonzero(known[:-3] & known[1:-2] & known[2:-1]) if len(known) > 3 else np.zeros(0, int)
        dense = dense[text[dense] == text[dense + 2]]
        breaks = np.flatnonzero((np.diff(dense) > 50) | (np.diff(text[dense]) > 0)) + 1
        for group in np.split(dense, breaks) if len(dense) else ():
            first, last = int(group[0]), int(group[-1]) + 3
            for span in self._chains(words[first:last].tolist(), first):
                yield int(text[first]), *span


@cache
def _scanner() -> Scanner:
    return Scanner(PHRASES, TEMPLATES)


def scan_texts(texts: Texts, scanner: Scanner) -> list[tuple]:
    """The values of SCHEMA for each text."""
    words, text = word_hashes(texts)
    before = np.searchsorted(text, np.arange(len(texts) + 1))
    starts, which = scanner.phrase_places(words, text)
    phrases: dict[int, list[tuple[int, int]]] = {}
    for start, number in zip(starts.tolist(), which.tolist(), strict=True):
        phrases.setdefault(int(text[start]), []).append((start, number))
    spans: dict[int, list[dict]] = {}
    for number, label, first, last, coverage in scanner.template_spans(words, text):
        if coverage >= LEAST_COVERAGE:
            offset = int(before[number])
            span = {"label": label, "first_word": first - offset, "last_word": last - offset, "coverage": coverage}
            spans.setdefault(number, []).append(span)
    rows = []
    for number in range(len(texts)):
        found = [start - int(before[number]) for start, _ in phrases.get(number, ())]
        base = {scanner.phrases[phrase][1] for _, phrase in phrases.get(number, ())}
        matches = sorted(spans.get(number, ()), key=lambda span: (span["first_word"], span["label"], span["last_word"]))
        labels = base | {span["label"] for span in matches}
        score = max([0.5 if base else 0.0, *(min(1.0, span["coverage"]) for span in matches)])
        rows.append((
            int(before[number + 1] - before[number]), len(found), min(found, default=None), max(found, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, matches,
        ))
    return rows


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences that it names or quotes, in one pass and without a shuffle.

    Phrases count wherever their words stand together, whatever the case and punctuation. A template counts where
    enough of it is quoted, also with small changes; matches has those places. The score is the largest share of a
    template found, at least 0.5 where a phrase stands. Null and empty texts have no words, no labels and score 0;
    repeated rows are each scanned; other columns are left out.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
            [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())]
        ))]
        for batch in batches:
            first = 0
            for texts in pieces(batch.column(1), lower=True):
                ids = batch.column(0).slice(first, len(texts))
                first += len(texts)
                columns = zip(*scan_texts(texts, _scanner()), strict=True)
                arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([ids, *arrays], [id, *names])

    chosen = docs.select(id, text)
    return chosen.mapInArrow(run, f"`{id}` {chosen.schema[0].dataType.simpleString()}, {SCHEMA}")
