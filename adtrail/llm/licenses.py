"""License notices, found by matching templates word for word.

A template is the wording of a notice with markup: ``[[...]]`` holds words that may be missing,
``{{n}}`` stands for up to n words of any kind, such as a version or a holder's name. All other words
must follow each other exactly. Templates are compiled into one automaton over words, which
starts wherever a template's first word stands.

Words are runs of digits, letters a to z and characters beyond ASCII, after lower-casing A to
Z. A null text has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+")
DONE = -1

# Names of licenses: a text that has one speaks of the license, whatever it says about it.
NAMES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}

# Wording that puts a text under a license.
NOTICES = {
    "apache-notice": [
        "licensed under the apache license [[version {{2}}]]",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ],
    "bsd-notice": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met "
        "[[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer "
        "[[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution "
        "[[ [[3]] neither the name of {{10}} nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission ]] "
        "this software is provided by {{10}} as is and any express or implied warranties including but not limited to the "
        "implied warranties of merchantability and fitness for a particular purpose are disclaimed "
        "in no event shall {{10}} be liable for any direct indirect incidental special exemplary or consequential damages "
        "including but not limited to procurement of substitute goods or services loss of use data or profits or business "
        "interruption however caused and on any theory of liability whether in contract strict liability or tort including "
        "negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of "
        "such damage",
    ],
    "cc-by-nc-notice": ["licensed under [[a]] [[the]] cc by nc [[{{2}}]]"],
    "cc-by-notice": ["licensed under [[a]] [[the]] cc by 4 0", "licensed under [[a]] [[the]] cc by 3 0"],
    "gpl-notice": [
        "licensed under the [[terms of the]] gnu general public license [[version {{1}}]]",
        "under the terms of the gnu general public license as published by the free software foundation",
    ],
    "mit-notice": [
        "[[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all "
        "copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement "
        "in no event shall {{6}} be liable for any claim damages or other liability whether in an action of contract tort "
        "or otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ],
}


class LicenseAutomaton:
    """States that each read one word, or any word, and then lead to others."""

    def __init__(self, templates: dict[str, list[str]]):
        self.labels = list(templates)
        self.words: list[bytes | None] = []
        self.follow: list[frozenset[int]] = []
        self.starts: dict[bytes, list[tuple[int, frozenset[int]]]] = {}
        for number, wordings in enumerate(templates.values()):
            for wording in wordings:
                self._add(number, wording)

    def _add(self, label: int, wording: str) -> None:
        tokens = MARKUP.findall(wording)
        entry = self._build(tokens, frozenset([DONE]))
        if tokens or DONE in entry:
            raise ValueError(f"optional parts don't match up, or nothing is mandatory: {wording}")
        by_word: dict[bytes, set[int]] = {}
        for state in entry:
            if self.words[state] is None:
                raise ValueError(f"a template must start with a word: {wording}")
            by_word.setdefault(self.words[state], set()).update(self.follow[state])
        for word, following in by_word.items():
            self.starts.setdefault(word, []).append((label, frozenset(following)))

    def _build(self, tokens: list[str], after: frozenset[int]) -> frozenset[int]:
        """States that a stretch of a template starts with. Reads the tokens from the end."""
        while tokens:
            token = tokens.pop()
            if token == "]]":
                after |= self._build(tokens, after)
            elif token == "[[":
                return after
            elif token.startswith("{{"):
                for _ in range(int(token[2:-2])):
                    after |= self._state(None, after)
            else:
                after = self._state(token.encode(), after)
        return after

    def _state(self, word: bytes | None, after: frozenset[int]) -> frozenset[int]:
        self.words.append(word)
        self.follow.append(after)
        return frozenset([len(self.words) - 1])

    def places(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """(label, first word, word after the last) of every match, the longest at each start."""
        found = []
        for start in [i for i, word in enumerate(words) if word in self.starts]:
            for label, states in self.starts[words[start]]:
                at, stop = start + 1, None
                while True:
                    if DONE in states:
                        stop = at
                    if at == len(words):
                        break
                    states = frozenset().union(*[self.follow[s] for s in states
                                                 if s != DONE and self.words[s] in (None, words[at])])
                    if not states:
                        break
                    at += 1
                if stop is not None:
                    found.append((self.labels[label], start, stop))
        return found


PLACES = "n_words long, places array<struct<label: string, start: long, stop: long>>"
PLACE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def find_licenses(text: Column, templates: dict[str, list[str]] = NAMES | NOTICES) -> Column:
    """Struct column: how many words each whole text has, and where which templates match."""
    automaton = LicenseAutomaton(templates)

    def rows(texts: Iterable) -> Iterable[tuple[int, list[dict]]]:
        for text_ in texts:
            words = WORD.findall((text_.as_py() or "").encode("utf-8", "replace").lower())
            yield len(words), [dict(zip(("label", "start", "stop"), p, strict=True)) for p in automaton.places(words)]

    @F.arrow_udf(PLACES)
    def find(texts: pa.Array) -> pa.Array:
        counts, places = zip(*rows(texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(places, PLACE_TYPE)], ["n_words", "places"])

    return find(text)
