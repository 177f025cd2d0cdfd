"""Licence statements in documents, found by Dice coefficient over word bigrams.

Lines, sentences and blocks between blank lines are normalised to words and compared
with licence templates.  Two texts of a and b bigrams can reach a coefficient t only
if neither is larger than (2 - t) / t times the other, so most templates are ruled out
by size and the rest by having no bigram in common.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import alnum_words, table

LEAST = 0.8

#: Usual wordings of licence statements; several may stand for one licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

_SENTENCES = re.compile(r"(?<=[.!?:])\s+|\n")
_BLOCKS = re.compile(r"\n\s*\n")


def bigrams(text: str) -> Counter:
    """Word pairs with their numbers; a single word pairs with nothing and counts as one."""
    words = alnum_words(text)
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter([(w, b"") for w in words])


class Templates:
    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least, self.known = least, [(name, pairs, pairs.total()) for name, text in templates for pairs in [bigrams(text)]]
        self.holders = defaultdict(set)
        for number, (_, pairs, _) in enumerate(self.known):
            for pair in pairs:
                self.holders[pair].add(number)
        reach = (2 - least) / least
        sizes = [size for _, _, size in self.known]
        self.sizes = min(sizes) / reach, max(sizes) * reach
        self.reach = reach

    def matches(self, passage: str) -> Iterator[tuple[str, float]]:
        """Licences whose template is close enough, with the coefficient."""
        # A passage of n bigrams has at least 2n letters, digits and separators.
        if len(passage) < 2 * self.sizes[0]:
            return
        pairs = bigrams(passage)
        size = pairs.total()
        if not self.sizes[0] <= size <= self.sizes[1]:
            return
        for number in set().union(*(self.holders[p] for p in pairs if p in self.holders)):
            name, other, other_size = self.known[number]
            if other_size <= self.reach * size and size <= self.reach * other_size:
                dice = 2 * (pairs & other).total() / (size + other_size)
                if dice >= self.least:
                    yield name, dice


def licences_in(text: str | None, templates: Templates) -> dict[str, tuple[float, str]]:
    """Per licence the best coefficient and the passage that has it; the first of equals."""
    found: dict[str, tuple[float, str]] = {}
    for passage in dict.fromkeys([*_SENTENCES.split(text), *_BLOCKS.split(text), text] if text else []):
        # Versions of a licence differ in a word or two: a passage states the closest one.
        for dice, name in sorted(((d, n) for n, d in templates.matches(passage)), reverse=True)[:1]:
            if dice > found.get(name, (0.0, ""))[0]:
                found[name] = dice, passage.strip()
    return found


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = LEAST) -> DataFrame:
    """(doc_id, licence, dice, passage): one row per document row and licence that its whole text states.

    Texts that are null, empty or state no licence have no row.
    """
    known = Templates(TEMPLATES if templates is None else templates, least)

    @F.pandas_udf("array<struct<licence: string, dice: double, passage: string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"licence": n, "dice": d, "passage": p} for n, (d, p) in sorted(licences_in(t, known).items())] for t in texts
        ])

    return docs.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.*")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences that the documents state."""
    return find_licences(table(spark, base, "documents"))
