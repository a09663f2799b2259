"""Licence texts and notices found in documents by word bigrams.

A passage matches a template when the Dice coefficient of their word bigrams,
2 * common / (passage + template), reaches a threshold. That bounds a
passage's length by the template's, so only templates whose bigrams occur
densely enough within that length are compared at all. The passages of a text
are all runs of words that start and end with a bigram of the template.

Notices of different licences, or of two versions of one, differ in few words.
A passage therefore also has to hold the words that name the licence and its
version, as far as the template has any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import table_path

LEAST_DICE = 0.8
WORD = re.compile(r"[^\W_]+")

# SPDX identifiers, and the names by which short notices call the licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL v3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

# Longer grants and headers as their licences word them.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
# What names the licence in these texts; those without a name are known by their wording alone.
NAMES_IN_TEXTS = {"Apache-2.0": ["Apache License, Version 2.0"], "MPL-2.0": ["Mozilla Public License, v. 2.0"]}
# The header that the GNU licences recommend, and what each of them puts into it.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published
    by the Free Software Foundation, either {} of the License, or (at your option) any later version."""
GNU_NAMES = {
    "GPL-2.0": ["GNU General Public License", "version 2"], "GPL-3.0": ["GNU General Public License", "version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License", "version 2.1"], "LGPL-3.0": ["GNU Lesser General Public License", "version 3"],
    "AGPL-3.0": ["GNU Affero General Public License", "version 3"],
}


class Template(NamedTuple):
    license: str
    bigrams: frozenset[tuple[str, str]]
    names: list[list[str]]  # runs of words that a passage must hold


class Match(NamedTuple):
    dice: float
    start: int  # first and last word, then characters
    end: int
    license: str


def words_of(text: str) -> list[str]:
    return list(map(str.lower, WORD.findall(text)))


def templates() -> list[Template]:
    """Every notice, header and text."""
    known = [(spdx, notice.format(name), [name.removeprefix("the ")]) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    known += [(spdx, GNU_HEADER.format(*names), names) for spdx, names in GNU_NAMES.items()]
    known += [(spdx, text, NAMES_IN_TEXTS.get(spdx, [])) for spdx, text in TEXTS.items()]
    return [Template(spdx, frozenset(zip(w, w[1:])), [words_of(n) for n in names]) for spdx, text, names in known for w in [words_of(text)]]


def named_upto(words: list[str], start: int, stop: int, names: list[list[str]]) -> int | None:
    """The word by which all ``names`` have occurred in words[start:stop], or None."""
    upto = start
    for name in names:
        place = next((i for i in range(start, stop - len(name) + 1) if words[i:i + len(name)] == name), None)
        if place is None:
            return None
        upto = max(upto, place + len(name) - 1)
    return upto


class Finder:
    """Looks for all templates in one text after another."""

    def __init__(self, least: float = LEAST_DICE):
        self.least = least
        self.templates = templates()
        self.number: dict[tuple[str, str], int] = {}
        holders: dict[int, list[int]] = {}
        for k, template in enumerate(self.templates):
            for bigram in sorted(template.bigrams):
                holders.setdefault(self.number.setdefault(bigram, len(self.number)), []).append(k)
        self.holders = [np.array(holders[i]) for i in range(len(self.number))]

    def find(self, text: str | None) -> list[Match]:
        """Matches in order that do not overlap; of overlapping ones the best, then the longest, stays."""
        words = words_of(text or "")
        number = self.number
        hits = [(i, number[b]) for i, b in enumerate(zip(words, words[1:])) if b in number]
        if not hits:
            return []
        by_template: dict[int, list[tuple[int, int]]] = {}
        for at, bigram in hits:
            for k in self.holders[bigram]:
                by_template.setdefault(int(k), []).append((at, bigram))
        found = [m for k, own in by_template.items() for m in self._matches(k, own, words)]
        taken, covered = [], bytearray(len(words))
        for m in sorted(found, key=lambda m: (-m.dice, m.start - m.end, m)):
            if 1 not in covered[m.start:m.end + 1]:
                taken.append(m)
                covered[m.start:m.end + 1] = b"\1" * (m.end + 1 - m.start)
        if not taken:
            return []
        spans = [w.span() for w in WORD.finditer(text)]
        return [m._replace(start=spans[m.start][0], end=spans[m.end][1]) for m in sorted(taken, key=lambda m: m.start)]

    def _matches(self, k: int, hits: list[tuple[int, int]], words: list[str]) -> Iterator[Match]:
        spdx, bigrams, names = self.templates[k]
        size = len(bigrams)
        # 2c / (a + size) >= least with c <= a and c <= size bounds the common count c and the passage's size a.
        fewest, longest = self.least * size / (2 - self.least), (2 - self.least) / self.least * size
        places = np.array([at for at, _ in hits])
        within = np.searchsorted(places, places + longest, "left") - np.arange(len(places))
        for i in np.flatnonzero(within >= fewest):
            start = int(places[i])
            named = named_upto(words, start, min(len(words), start + int(longest) + 2), names)
            if named is None:
                continue
            seen: set[int] = set()
            best = None
            for at, bigram in hits[i:i + within[i]]:
                seen.add(bigram)
                dice = 2 * len(seen) / (at - start + 1 + size)
                if dice >= self.least and at + 1 >= named and (best is None or dice >= best.dice):
                    best = Match(dice, start, at + 1, spdx)
            if best:
                yield best


def find_licenses(docs: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """One row per licence passage in ``docs`` (doc_id, text, ...).

    Returns doc_id, license (SPDX identifier), dice, and start and end in
    characters of the text. NULL and empty texts have none,
    repeated rows give repeated results, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(least)
        for batch in batches:
            rows = [(i, m.license, m.dice, m.start, m.end) for i, t in zip(batch["doc_id"], batch["text"], strict=True)
                    for m in finder.find(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "dice", "start", "end"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(run, "doc_id long, license string, dice double, start long, end long"))


def documents_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence passages in every document."""
    return find_licenses(spark.read.parquet(table_path(root, "documents")))
