"""License notices in texts, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words in braces name the license or its version: without them, or with such a word
# of another license between them, a notice doesn't count.
_APACHE = ("Licensed under the {Apache} License, Version {2.0}",
           "Licensed under the {Apache} License, {v2} {0}",
           """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
           except in compliance with the License. You may obtain a copy of the License at
           http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
           writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
           WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
           specific language governing permissions and limitations under the License.""")
_MPL = ("Released under the {Mozilla} Public License, version {2.0}",
        """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy
        of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""")
_GNU = {"Library": "{GNU} {Library} General {Public} License", "GPL": "{GNU} General {Public} License", "LGPL": "{GNU} {Lesser} General {Public} License",
        "AGPL": "{GNU} {Affero} General {Public} License"}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-{ShareAlike}", "BY-NC": "Attribution-{NonCommercial}",
            "BY-ND": "Attribution-{NoDerivatives}", "BY-NC-SA": "Attribution-{NonCommercial}-{ShareAlike}",
            "BY-NC-ND": "Attribution-{NonCommercial}-{NoDerivatives}"}


def _gnu_notices(title: str, version: str) -> tuple[str, ...]:
    """The ways in which a file declares a GNU license."""
    start, *rest = version.split(".")
    short = " ".join([f"{{v{start}}}", *(f"{{{r}}}" for r in rest)])
    rights = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    begin = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return (f"This work is licensed under the {title}, version {{{version}}}",
            f"This work is licensed under the {title} {short}",
            f"{begin} {title} as published by the Free Software Foundation, either version {{{version}}} of the"
            f" License, or (at your option) any later version. {rights}",
            f"{begin} {title} version {{{version}}} as published by the Free Software Foundation. {rights}")


# Notices by which common licenses are declared in a text.
NOTICES = {
    "Apache-2.0": _APACHE,
    "MIT": "Released under the {MIT} License",
    "MIT-0": "Released under the {MIT-0} License",
    "ISC": "Released under the {ISC} License",
    "MPL-2.0": _MPL,
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the {Eclipse}
        Public License {2.0}""",
    **{f"{kind}-{version}": _gnu_notices(_GNU[kind], version[:-2] if version.endswith(".0") else version)
       for kind, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    "LGPL-2.0": _gnu_notices(_GNU["Library"], "2"),
    **{f"CC-{kind}-{version}": (
        "Licensed under {CC} BY " + " ".join(f"{{{k}}}" for k in kind.split("-")[1:]) + f" {{{version}}}",
        f"Licensed under a {{Creative}} Commons {title} {{{version}}} License")
       for kind, title in _COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")},
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the {BSD} License"),
    "reserved": "All rights reserved",
}


def license_templates() -> dict[str, tuple[str, ...]]:
    """``NOTICES`` and the whole texts of common licenses.

    The Creative Commons 4.0 licenses share most of their terms, and so do the
    GNU GPL and AGPL 3; one text of each family stands for all under their titles.
    """
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
             for file in files("covisit.llm").joinpath("license_texts").iterdir() if file.name.endswith(".txt")}
    shared = texts["CC-BY-SA-4.0"]
    for kind, title in _COMMONS.items():
        texts[f"CC-{kind}-4.0"] = shared.replace("Attribution-ShareAlike", re.sub("[{}]", "", title))
    texts["AGPL-3.0"] = re.sub(r"(GNU\s+)(General\s+Public)", r"\1Affero \2", texts["GPL-3.0"], flags=re.I)
    found = {name: _listed(notices) for name, notices in NOTICES.items()}
    for name, text in sorted(texts.items()):
        found[name] = (*found.get(name, ()), re.sub("[{}]", " ", text))
    return found


def _listed(notices: str | Sequence[str]) -> tuple[str, ...]:
    return (notices,) if isinstance(notices, str) else tuple(notices)


# Other words that make a license's name another license's.
QUALIFIERS = ("share", "alike", "non", "commercial", "no", "derivatives", "derivs", "noderivs", "lesser", "library",
              "affero", "sa", "nc", "nd")
WORD = re.compile(r"\w+")
MARKED = re.compile(r"\{([^}]*)\}|(\w+)")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.I)
TAG_ID = re.compile(r"(?:\bWITH[ \t]+)?[\w.+-]+", re.I)
SCHEMA = ("doc_id long, license string, first_word long, last_word long, matched long, "
          "coverage double")


def patience_matches(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matched positions ``(in text, in template)``, in order in both.

    Words that occur once in each are anchors, of which the longest increasing
    run is kept.  The gaps between anchors are aligned in the same way.  A gap
    without anchors keeps its equal beginning and end.
    """
    matches, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        if a == b or c == d:
            continue
        once, here = Counter(text[a:b]), Counter(template[c:d])
        place = {text[k]: k for k in range(a, b)}
        anchors = [(place[template[k]], k) for k in range(c, d)
                   if here[template[k]] == 1 and once[template[k]] == 1]
        run = _longest_increasing(anchors)
        matches += run
        if run:
            ends = [(a - 1, c - 1), *run, (b, d)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(ends, ends[1:])]
    return sorted(matches)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` whose first members increase."""
    tops, last, before = [], [], []
    for n, (key, _) in enumerate(pairs):
        pile = bisect_left(tops, key)
        before.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1], last[pile:pile + 1] = [key], [n]
    run, n = [], last[-1] if last else -1
    while n >= 0:
        run.append(pairs[n])
        n = before[n]
    return run[::-1]


def _densest(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The part of ``matches`` left when stray words far before or after it are dropped."""
    best, score, first, part = 0.0, 0.0, 0, (0, 0)
    for n, (at, _) in enumerate(matches):
        score -= 0.5 * (at - matches[n - 1][0] - 1) if n else 0
        if score <= 0:
            score, first = 0.0, n
        score += 1
        if score > best:
            best, part = score, (first, n + 1)
    return matches[slice(*part)]


class NoticeFinder:
    """Finds the notices of ``templates`` in texts.

    ``templates`` gives one or more notices for each license; words in braces
    are required.
    """

    def __init__(self, templates: Mapping[str, str | Sequence[str]], coverage: float = 0.8):
        self.coverage, self.vocabulary, self.templates = coverage, {}, []
        self.names = {name.lower(): name for name in templates}
        for name, notices in templates.items():
            for notice in _listed(notices):
                words, required = [], []
                for marked, plain in MARKED.findall(notice.lower()):
                    for word in WORD.findall(marked or plain):
                        if marked:
                            required.append(len(words))
                        words.append(self.vocabulary.setdefault(word, len(self.vocabulary) + 1))
                if words:
                    self.templates.append((name, words, required))
        self.naming = {words[k] for _, words, required in self.templates for k in required}
        self.naming |= {self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in QUALIFIERS}
        # How often each template holds each word, and whether the word is required there.
        shape = (len(self.vocabulary) + 1, len(self.templates))
        self.counts, self.required = np.zeros(shape, dtype=np.int32), np.zeros(shape, dtype=np.int32)
        for n, (_, words, required) in enumerate(self.templates):
            np.add.at(self.counts[:, n], words, 1)
            self.required[[words[k] for k in required], n] = 1
        self.needs = np.array([np.ceil(coverage * len(words)) for _, words, _ in self.templates], dtype=np.int64)

    def _named(self, words: list[int], matches: list[tuple[int, int]], required: list[int]) -> bool:
        """Whether all required words matched, with no other license's between them."""
        place = {k: at for at, k in matches}
        if not all(k in place for k in required):
            return False
        if not required:
            return True
        matched = set(place.values())
        return not any(words[at] in self.naming and at not in matched
                       for at in range(place[required[0]], place[required[-1]]))

    def _align(self, words: np.ndarray, start: int, width: int, template: list[int],
               required: list[int], need: int) -> tuple[list[tuple[int, int]], int]:
        """Matches from ``start`` on if they make a notice, and how many matched at all."""
        part = words[start:start + width].tolist()
        matches = patience_matches(part, template)
        dense = _densest(matches)
        kept = dense if len(dense) >= need and self._named(part, dense, required) else matches
        good = len(kept) >= need and self._named(part, kept, required)
        return [(start + at, k) for at, k in kept] if good else [], len(matches)

    def _search(self, words: np.ndarray, number: int) -> Iterator[tuple[str, int, int, int, float]]:
        """The notices of one template, which don't overlap."""
        name, template, required = self.templates[number]
        need, width = int(self.needs[number]), len(template) + len(template) // 5 + 1
        member = self.counts[words, number] > 0
        sums = np.concatenate([[0], np.cumsum(member)])
        ends = np.minimum(np.arange(len(words)) + width, len(words))
        bag, after, done = Counter(template), 0, 0
        for start in np.flatnonzero((sums[ends] - sums[:-1] >= need) & member).tolist():
            if start < after:
                continue
            # One word further on, a window shares at most one more word with the template.
            common = sum((Counter(words[start:start + width].tolist()) & bag).values())
            if common < need:
                after = start + need - common
                continue
            matches, count = self._align(words, start, width, template, required, need)
            if not matches:
                after = start + max(1, (need - count) // 2)
                continue
            # The window may have begun before the notice and cut off its end.
            shift = sorted(at - k for at, k in matches)[len(matches) // 2]
            again, _ = self._align(words, max(done, shift - len(template) // 10), width, template, required, need)
            matches = max(matches, again, key=len)
            after = done = matches[-1][0] + 1
            yield name, matches[0][0], after - 1, len(matches), len(matches) / len(template)

    def _tags(self, text: str) -> Iterator[tuple[str, int, int, int, float]]:
        """The licenses of SPDX tags; the first of a tag includes the tag's own words."""
        at = count = 0
        for tag in TAG.finditer(text):
            count, at = count + len(WORD.findall(text, at, tag.start())), tag.start()
            first = count
            for part in TAG_ID.finditer(text, tag.start(1), tag.end(1)):
                count, at = count + len(WORD.findall(text, at, part.end())), part.end()
                size = len(WORD.findall(part[0]))
                if part[0].upper() in ("AND", "OR") or part[0].upper().startswith("WITH") or not size:
                    continue
                name = re.sub(r"(-only|-or-later|\+)$", "", part[0].rstrip(".-"), flags=re.I)
                low = count - size if first is None else first
                yield self.names.get(name.lower(), name), low, count - 1, count - low, 1.0
                first = None

    def find(self, text: str | None) -> list[tuple[str, int, int, int, float]]:
        """``(license, first_word, last_word, matched, coverage)`` of each notice, in order.

        Where notices overlap, the one with most matched words counts.
        """
        text = text or ""
        words = np.fromiter((self.vocabulary.get(w, 0) for w in WORD.findall(text.lower())), dtype=np.int64)
        seen = np.unique(words)
        possible = ((self.counts[seen] > 0).any(axis=0)
                    & (self.required[seen].sum(axis=0) == self.required.sum(axis=0))
                    & (self.counts[seen].sum(axis=0) >= self.needs))
        found = list(self._tags(text))
        for number in np.flatnonzero(possible).tolist():
            found += self._search(words, number)
        kept: list[tuple] = []
        for row in sorted(found, key=lambda r: (-r[3], -r[4], r[1], r[0])):
            if all(row[2] < k[1] or row[1] > k[2] for k in kept):
                kept.append(row)
        return sorted(kept, key=lambda r: r[1])


def license_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                    coverage: float = 0.8) -> DataFrame:
    """One row for each license notice in ``docs`` (``doc_id, text``).

    A notice counts if patience alignment matches at least ``coverage`` of its
    template's words; case and punctuation don't count.  ``first_word`` and
    ``last_word`` are its place among the text's words.  Null and empty texts
    hold none, and other columns are ignored.  A window that holds too few of a
    template's words to reach ``coverage`` in any order is not aligned.  By default
    the templates are short notices, file headers and whole texts of common
    licenses; SPDX tags count for every license they name.
    """
    finder = docs.sparkSession.sparkContext.broadcast(NoticeFinder(templates or license_templates(), coverage))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *notice) for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist())
                    for notice in finder.value.find(text)]
            if rows:
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SCHEMA)
