"""Benchmark passages, license notices and personal data."""

import itertools
import random
import re

import pytest

from covisit.llm.decontaminate import PassageIndex, benchmark_overlaps
from covisit.llm.licenses import NOTICES, NoticeFinder, license_notices, license_templates, patience_matches
from covisit.llm.personal_data import PersonalDataFinder, passes_luhn, personal_data, plain_spans, wide_spans

ITEM = "every morning nine quiet herons crossed that narrow river before anyone else woke up today"


def test_any_two_replaced_words_are_tolerated():
    words = ITEM.split()
    index = PassageIndex([(7, ITEM)])
    for pair in itertools.combinations(range(13), 2):
        text = ["before"] + ["changed" if n in pair else w for n, w in enumerate(words[:13])] + ["after"]
        assert [hit[0] for hit in index.search(" ".join(text))] == [7]
    assert index.search(" ".join(words[:7])) == [] == index.search(" ".join(reversed(words)))


def test_overlaps_of_odd_rows(spark, odd_docs, no_docs):
    # 11 is a benchmark item with other case and punctuation, inside a long text.
    planted = spark.createDataFrame([(11, "pad " * 40_000 + ITEM.upper().replace(" ", ", ")), (12, ITEM)],
                                    "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(planted)
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "two words"), (5, ITEM)],
                                  "item_id long, text string")
    for block in (8 << 20, 1):
        got = benchmark_overlaps(docs, items, block_chars=block).collect()
        assert {(r.doc_id, r.item_id, r.words, r.matched) for r in got} == {
            (d, i, 15, 15) for d in (11, 12) for i in (1, 5)}
    assert benchmark_overlaps(no_docs, items).count() == benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_license_notices(spark, odd_docs):
    finder = NoticeFinder(NOTICES)
    text = ("x y. Licensed under the Apache License, Version 2.0. Released under our MIT License!\n"
            "Licensed under CC BY-NC 4.0. all RIGHTS reserved; all rights reserved. The license is under version 3")
    assert [hit[0] for hit in finder.find(text)] == ["Apache-2.0", "MIT", "CC-BY-NC-4.0", "reserved", "reserved"]
    assert finder.find("licensed " * 50_000) == finder.find(None) == finder.find("") == []
    assert license_notices(odd_docs).count() == license_notices(odd_docs.limit(0)).count() == 0


def test_whole_license_texts_are_found():
    templates = license_templates()
    finder = NoticeFinder(templates)
    draw = random.Random(5)
    texts = {name: notices[-1] for name, notices in templates.items() if len(notices[-1].split()) > 100}
    assert len(texts) > 25 and {"MIT", "Apache-2.0", "GPL-3.0", "AGPL-3.0", "CC-BY-NC-4.0", "ISC"} <= set(texts)
    for name, text in texts.items():
        # Made-up owners and years; other line breaks, and some words changed.
        words = [w if draw.random() > 0.02 else "Examplia" for w in text.split()]
        made = "".join(w + draw.choice([" ", "\n", "\n# "]) for w in words)
        found = finder.find(f"It was the end of the day and all of this. Copyright 1987 Jo Doe Ltd.\n{made}\nThe end of it.")
        longest = max(found, key=lambda hit: hit[3])
        assert longest[0] == name and longest[4] > 0.9, (name, found)


def test_file_headers_and_tags_are_found():
    finder = NoticeFinder(license_templates())
    names = lambda text: [hit[0] for hit in finder.find(text)]
    assert names("// SPDX-License-Identifier: (MIT OR apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 x") == [
        "MIT", "Apache-2.0", "GPL-2.0"]
    assert names("SPDX-License-Identifier: MPL-2.0 this is all\nx") == ["MPL-2.0"]
    assert names("""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
        (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY.""") == ["LGPL-2.1"]


@pytest.mark.parametrize("text, names", [
    ("Released under the BSD License", ["BSD"]),
    ("Released under the Foo License", []),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 7", []),
    ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("This work is licensed under the GNU Free Documentation License, version 3", []),
    ("This work is licensed under the GNU GENERAL Public License v3", ["GPL-3.0"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY-NC-ND 3.0", ["CC-BY-NC-ND-3.0"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 1.1", []),
])
def test_names_and_versions_are_not_optional(text, names):
    assert [hit[0] for hit in NoticeFinder(license_templates()).find(f"x. {text}. y")] == names


def test_patience_matches_are_common_subsequences():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.randint(0, 9) for _ in range(draw.randint(0, 14))] for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(p < q and r < s for (p, r), (q, s) in zip(found, found[1:]))
    assert len(patience_matches([1, 2, 9, 3, 4], [1, 2, 3, 8, 4])) == 4


def _by_pattern(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_plain_spans_equal_the_patterns():
    draw = random.Random(2)
    # Made-up data: a test card number and addresses nobody has.
    parts = ["a", "é", "@", ".", "-", " ", "+1 (202) 555-0143", "4111111111111111", "12.3.4.255", "1.2.3.4.5.6.7.8", "9",
             "x@y.z", "+", "a.b@c-d.e.f", "(", "0", "256", "\n"]
    for _ in range(4_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert plain_spans(text) == _by_pattern(text)


@pytest.fixture(scope="module")
def finder():
    # Made-up personal data to learn from.
    draw = random.Random(4)
    texts = []
    for _ in range(150):
        card = "4" + "".join(draw.choices("0123456789", k=14))
        card += next(c for c in "0123456789" if passes_luhn(card + c))
        n = lambda low, high: draw.randint(low, high)
        texts.append(f"some words {card} then user{n(1, 99)}@mail{n(1, 9)}.example.com and +1 ({n(200, 999)}) 555-"
                     f"{n(1000, 9999)} from {n(1, 255)}.{n(1, 255)}.{n(1, 255)}.{n(1, 255)} or so")
    return PersonalDataFinder().fit(texts)


def test_other_spellings_are_added(finder):
    for text, kind in [("call (415) 555-2671 now", "phone"), ("pay 4111.1111.1111.1111 ok", "card"),
                       ("write jane.roe at example dot com please", "email")]:
        assert [span[0] for span in finder.added(text, [])] == [kind]
    for text in ["", "we met at home. The end", "key 0641917ea4e9feb9cda83477b57ac2654884f485", "in 2021-03-12 10:20"]:
        assert finder.added(text, []) == []


def test_neighbouring_numbers_are_told_apart(finder):
    # Made-up data: test card numbers, phone numbers and addresses nobody has.
    for text, wanted in [("call 415-555-2671 415-555-2672", [("phone", "415-555-2671"), ("phone", "415-555-2672")]),
                         ("12 (415) 555-2671", [("phone", "(415) 555-2671")]), ("8 . 8 . 8 . 8", [("ip", "8 . 8 . 8 . 8")]),
                         ("1" * 30 + " 4111 1111 1111 1111 7", [("card", "4111 1111 1111 1111")])]:
        assert set(wanted) <= {(kind, text[a:b]) for kind, a, b in wide_spans(text)}
    for text, wanted in [("pay 4111111111111111 5500000000000004 ok", ["4111111111111111", "5500000000000004"]),
                         ("from +1 (202) 555-0143 192.168.100.204 on", ["+1 (202) 555-0143"])]:
        plain = plain_spans(text)
        assert sorted(text[a:b] for _, a, b in finder.added(text, plain)) == sorted(wanted)
    assert len(list(wide_spans("12 " * 20_000))) < 20_000 * 20


def test_personal_data_of_odd_rows(odd_docs, finder):
    for some in (finder, PersonalDataFinder().fit([])):
        rows = personal_data(odd_docs, some).collect()
        assert len(rows) == odd_docs.count() and all(r.plain == r.added == [] for r in rows)
    assert personal_data(odd_docs.limit(0), finder).count() == 0
