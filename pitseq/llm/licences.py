"""Licence notices in documents, by Dice similarity to templates.

Each line of a document and each template is normalised to lower-case words.
Their similarity is the Dice coefficient of their sets of word pairs: twice the
shared pairs over the pairs of both. A coefficient of at least t needs set
sizes within a factor of t / (2 - t), so a line is compared only with the
templates whose size allows a match, and most lines with none.

Notices are often wrapped, so the words from the start of each line on, as many
as a template has, are compared with it too, whatever lines they stand on. That
is done only in documents that hold enough of a template's word pairs at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
MATCHES = "array<struct<line: int, similarity: double, licence: string>>"

#: Notices by licence, one template for each paragraph as licences and file headers word it.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Lower-case words of a string: its runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    paired = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(paired, lambda p: p.isNotNull()))


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_notices, licences, notices`` of every document.

    ``notices`` has ``line`` (from 0), ``licence`` and ``similarity`` for each
    line that matches a template or starts a wrapped notice that does; of equally
    similar templates, the last in the alphabet counts. ``licences`` lists their
    names once each. Null and empty texts have none; repeated rows stay repeated.
    """
    names = [(name, text) for name, texts in templates.items() for text in texts]
    table = docs.sparkSession.createDataFrame([([text for _, text in names],)], "texts array<string>")
    split = table.select(F.transform("texts", words).alias("words")).select("words", F.transform("words", word_pairs).alias("pairs")).first()
    known = [(name, pairs, len(spelled)) for (name, _), spelled, pairs in zip(names, split.words, split.pairs) if pairs]
    reach = threshold / (2 - threshold)

    def literal(pairs: list[str]) -> Column:
        return F.array(*map(F.lit, pairs))

    def similarity(pairs: Column, template: list[str]) -> Column:
        return 2 * F.size(F.array_intersect(pairs, literal(template))) / (F.size(pairs) + len(template))

    def match(line: Column, name: str, template: list[str]) -> Column:
        fits = F.size(line).between(len(template) * reach, len(template) / reach)
        return F.when(fits, F.struct(similarity(line, template).alias("similarity"), F.lit(name).alias("licence")))

    def best(line: Column) -> Column:
        return F.array_max(F.filter(F.array(*(match(line, name, pairs) for name, pairs, _ in known)), lambda m: m["similarity"] >= threshold))

    def on_lines(lines: Column) -> Column:
        found = F.transform(F.transform(F.transform(lines, word_pairs), best), lambda m, i: F.struct(i.alias("line"), m["similarity"].alias("similarity"), m["licence"].alias("licence")))
        return F.filter(found, lambda m: m["licence"].isNotNull())

    def enough(shared: Column, template: list[str]) -> Column:
        return F.size(F.array_intersect(shared, literal(template))) >= len(template) * reach

    def starts(ahead: Column, shared: Column) -> Column:
        """Lines from which on the words match a template, and better than any template from the lines before and after."""
        compared = lambda a, name, pairs, n: F.struct(let(F.slice(a["words"], 1, n), lambda w: similarity(word_pairs(w), pairs)).alias("similarity"), F.lit(name).alias("licence"))
        near = F.transform(ahead, lambda a: F.array_max(F.array(*(F.when(enough(shared, pairs), compared(a, name, pairs, n)) for name, pairs, n in known))))
        at = lambda near, i: F.coalesce(F.get(near, i)["similarity"], F.lit(0.0))
        peak = lambda near, i: (at(near, i) >= threshold) & (at(near, i) > at(near, i - 1)) & (at(near, i) >= at(near, i + 1))
        found = lambda near: F.transform(near, lambda m, i: F.when(peak(near, i), F.struct(F.get(ahead, i)["line"].alias("line"), m["similarity"].alias("similarity"), m["licence"].alias("licence"))))
        return F.filter(let(near, found), lambda m: m.isNotNull())

    def wrapped(lines: Column) -> Column:
        none, longest = F.array().cast(MATCHES), max(n for *_, n in known)
        full = F.filter(F.transform(lines, lambda w, i: F.struct(i.alias("line"), w.alias("words"))), lambda x: F.size(x["words"]) > 0)
        # Each of these lines has a word at least, so as many lines as a template has words are enough.
        following = lambda full, i: F.slice(F.flatten(F.transform(F.slice(full, i + 1, longest), lambda x: x["words"])), 1, longest)
        ahead = let(full, lambda full: F.transform(full, lambda x, i: F.struct(x["line"].alias("line"), following(full, i).alias("words"))))
        search = lambda shared: let(ahead, lambda ahead: starts(ahead, shared))
        some = lambda shared: F.when(reduce(or_, (enough(shared, pairs) for _, pairs, _ in known)), search(shared)).otherwise(none)
        every = literal(sorted({pair for _, pairs, _ in known for pair in pairs}))
        return let(F.array_intersect(let(F.flatten(lines), word_pairs), every), some)

    def notices(lines: Column) -> Column:
        """The best match of each line."""
        ordered = F.sort_array(F.concat(on_lines(lines), wrapped(lines)))
        last = lambda found: F.filter(found, lambda m, i: F.coalesce(F.get(found, i + 1)["line"] != m["line"], F.lit(True)))
        return F.transform(let(ordered, last), lambda m: F.struct(m["line"].alias("line"), m["licence"].alias("licence"), m["similarity"].alias("similarity")))

    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), words)
    found = docs.select("doc_id", (let(lines, notices) if known else F.array().cast(MATCHES)).alias("notices"))
    licences = F.array_sort(F.array_distinct(F.transform("notices", lambda m: m["licence"])))
    return found.select("doc_id", F.size("notices").alias("n_notices"), licences.alias("licences"), "notices")
