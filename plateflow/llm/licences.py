"""Finding licence notices by the Dice coefficient of word bigrams.

Licences are named in a line of their own, in a paragraph, by a whole text, or
in the middle of a longer line, so lines, paragraphs, the text and runs of
about a template's length are compared with the templates.  Two sets of bigrams
with sizes a and b share at most min(a, b), so a coefficient of t needs
``min(a, b) >= t / (2 - t) * max(a, b)``: templates outside those bounds, for
most spans all of them, are never compared.  Nor is a text searched for a template
of which it holds too few bigrams altogether.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)


def _full_text(name: str) -> str:
    return pkgutil.get_data("plateflow.llm", f"licence_texts/{name}.txt").decode()


# Common notices, as licences ask authors to place them, and the texts of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (full notice)": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License."
    ),
    "MIT": "Released under the MIT License.",
    "MIT (permission)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-2.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 2 of the License, or (at your option) any later version."
    ),
    "GPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "LGPL-2.1 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."
    ),
    "LGPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "AGPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "BSD-2-Clause (conditions)": _BSD,
    "BSD-3-Clause (conditions)": _BSD + (
        " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means."
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty."
    ),
} | {f"{name} (full text)": _full_text(name) for name in ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")}

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


# Lengths of the runs compared with a template, as parts of the range that can reach the limit.
RUN_LENGTHS = 9


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words in lower case, without punctuation, in order."""
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """The different word pairs of a text."""
    return frozenset(word_pairs(text))


class Templates:
    """Licence templates in order of size."""

    def __init__(self, notices: Mapping[str, str], least: float):
        self.items = sorted(((len(b), name, b) for name, text in notices.items() if (b := bigrams(text))), key=lambda x: x[:2])
        self.sizes = [size for size, _, _ in self.items]
        self.least, self.ratio = least, least / (2 - least)
        self.known = frozenset().union(*(b for _, _, b in self.items))

    def possible(self, pairs: list[tuple[str, str]]) -> list[tuple[int, str, frozenset]]:
        """Templates of which a text with these word pairs holds enough for some part of it to match."""
        common = self.known.intersection(pairs)
        return [x for x in self.items if len(common) >= x[0] * self.ratio and len(common & x[2]) >= x[0] * self.ratio] if common else []

    def runs(self, pairs: list[tuple[str, str]], possible: list[tuple[int, str, frozenset]]) -> Iterator[tuple[float, str]]:
        """The best matches among runs of word pairs; of overlapping ones the most similar, then the longest."""
        found = []
        for size, name, template in possible:
            low, high = size * self.ratio, size / self.ratio
            for length in sorted({max(1, round(low + (high - low) * k / (RUN_LENGTHS - 1))) for k in range(RUN_LENGTHS)}):
                inside, shared, last = Counter(), 0, None
                for end, pair in enumerate(pairs, 1):
                    inside[pair] += 1
                    shared += inside[pair] == 1 and pair in template
                    if end > length:
                        gone = pairs[end - length - 1]
                        inside[gone] -= 1
                        if not inside[gone]:
                            del inside[gone]
                            shared -= gone in template
                    if end >= length and (dice := 2 * shared / (len(inside) + size)) >= self.least:
                        run = (-dice, -length, name, end)
                        if last and end - length < last[3]:
                            last = min(last, run)
                            found[-1] = last
                        else:
                            last = run
                            found.append(run)
        taken: list[tuple[int, int]] = []
        for dice, length, name, end in sorted(found):
            if all(end + length >= b or end <= a for a, b in taken):
                taken.append((end + length, end))
                yield -dice, name

    def best(self, span: str) -> tuple[float, str] | None:
        """The most similar template of a span, if similar enough; of equals the first by name."""
        pairs = bigrams(span)
        low = bisect_left(self.sizes, len(pairs) * self.ratio)
        high = bisect_right(self.sizes, len(pairs) / self.ratio)
        scores = [(2 * len(pairs & template) / (len(pairs) + size), name) for size, name, template in self.items[low:high]]
        return min((x for x in scores if x[0] >= self.least), key=lambda x: (-x[0], x[1]), default=None) if pairs else None


def spans(text: str) -> Iterator[str]:
    """Each line, each paragraph of several lines, and the whole text if it has several paragraphs."""
    paragraphs = re.split(r"\n[ \t\r]*\n", text)
    for paragraph in paragraphs:
        lines = paragraph.split("\n")
        yield from lines
        if len(lines) > 1:
            yield paragraph
    if len(paragraphs) > 1:
        yield text


def licence_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``licence``, ``dice`` and ``licences``.

    ``licence`` is the template most similar to any part of the text, with
    its coefficient (of equals the first by name), and ``licences`` lists all
    templates that are the best match of some part.  Null, empty and
    unlicensed texts have null, null and an empty list.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(notices, least)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found: dict[str, float] = {}
                pairs = word_pairs(text or "")
                if possible := templates.possible(pairs):
                    for match in chain(map(templates.best, spans(text)), templates.runs(pairs, possible)):
                        if match:
                            found[match[1]] = max(match[0], found.get(match[1], 0.0))
                top = min(found, key=lambda name: (-found[name], name), default=None)
                rows.append((top, found.get(top), sorted(found)))
            result = pd.DataFrame(rows, columns=["licence", "dice", "licences"])
            result.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield result

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(scan, "doc_id long, licence string, dice double, licences array<string>")
