"""Personal data in texts: fixed formats, and other spellings chosen by boosted trees.

The plain formats of an email address, IP address, card number and phone number
always count.  Beyond them, generous generators propose overlapping spans that
may be such data in another spelling, and boosted trees judge each by its format
and its surroundings.  The trees learn from the plain spans of a sample of the
documents: rewritten in other spellings or side by side they are examples to find,
and altered until they break their format's rules they are examples to leave.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts at its first digit, so that a long run of digits is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_RUN = re.compile(r"[0-9](?:[ ().\-/]{0,3}[0-9]){3,}+")
_GROUP = re.compile(r"[0-9]+")
_LEFT = re.compile(r"([0-9]{1,20})[ ().\-/+]{1,4}$")
_RIGHT = re.compile(r"[ ().\-/+]{1,4}([0-9]{1,20})")
_WIDE_AT = re.compile(r" ?(?:[\[(]at[\])]|＠)| at (?=[\w-]{1,64} ?(?:dot|[\[(]dot))| ?@ ?", re.I)
_WIDE_DOMAIN = re.compile(r" ?[\w-]+(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]+)+", re.I)
_CUES = re.compile(r"(?:tel|phone|call|fax|mobile|card|visa|credit|mail|contact|write|host|ip|"
                   r"address|server)\W*$", re.I)

# Proposed spans that are judged at once.
CANDIDATES = 20_000
SPANS = "array<struct<kind:string,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Spans in the plain formats, by kind and then by place."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def wide_spans(text: str) -> Iterator[Span]:
    """Spans that may be personal data in any spelling; they may overlap."""
    for m in _WIDE_AT.finditer(text):
        start = m.start()
        while start > max(0, m.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        domain = _WIDE_DOMAIN.match(text, m.end())
        if start < m.start() and domain:
            yield "email", start, domain.end()
    for run in _RUN.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, run.start(), run.end())]
        for first, (start, _) in enumerate(groups):
            lead = 2 if text[max(0, start - 2):start] == "+ " else text[max(0, start - 1):start] in ("+", "(")
            count = 0
            # A card number, the longest kind, has 19 digits at most.
            for last in range(first, len(groups)):
                low, end = groups[last]
                count += end - low
                if count > 19:
                    break
                if last - first == 3 and 4 <= count <= 12:
                    yield "ip", start, end
                if 13 <= count:
                    yield "card", start, end
                if 7 <= count <= 15:
                    yield "phone", start - lead, end


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span."""
    kind, start, end = span
    inside, digits = text[start:end], _digits(text[start:end])
    groups = re.findall(r"[0-9]+", inside)
    before, after = text[max(0, start - 24):start], text[end:end + 1]
    marks = [sum(map(inside.count, some)) for some in (".", "-", " ", "()", "/", "+", "@")]
    return [
        *(kind == k for k in KINDS), len(inside), len(digits), len(set(digits)), len(groups),
        max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        max((min(int(g[:9]), 1_000) for g in groups), default=0), passes_luhn(digits), *marks,
        bool(re.search(r"\bat\b", inside, re.I)), bool(re.search(r"\bdot\b", inside, re.I)),
        len(re.split(r"\W+", inside)[-1]), before[-1:].isalnum(), before[-1:] in tuple("=\"'#$-./:"),
        after.isalnum(), bool(_CUES.search(before)),
        # Numbers next to the span, which may be other data or the rest of this.
        len(left[1]) if (left := _LEFT.search(before)) else 0,
        len(right[1]) if (right := _RIGHT.match(text, end)) else 0,
    ]


def _respelled(kind: str, value: str, draw: random.Random) -> tuple[str, str]:
    """A plain value in another spelling, and one like it that breaks the kind's rules."""
    digits = _digits(value)
    if kind == "email":
        bare = re.sub(r"\.?[0-9]+", "", value)
        if draw.random() < 0.5 and _DOMAIN.search(bare) and bare[0] != "@":
            value = bare
        local, domain = value.split("@")
        at, dot = draw.choice([(" at ", " dot "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", "."),
                               ("@", " dot "), (" @ ", ".")])
        words = re.findall(r"[A-Za-z]+", value)
        return local + at + domain.replace(".", dot), f"{words[0] if words else 'x'} at {domain.split('.')[0]}"
    if kind == "ip":
        parts = value.split(".")
        return draw.choice([" . ", ". ", " ."]).join(parts), ".".join(
            [*parts[:3], str(draw.randint(256, 999))])
    if kind == "card":
        mark = draw.choice([".", " - ", "/", "  "])
        wrong = digits[:-1] + str((int(digits[-1]) + draw.randint(1, 9)) % 10)
        return mark.join(digits[k:k + 4] for k in range(0, len(digits), 4)), draw.choice([wrong, " ".join(
            wrong[k:k + 4] for k in range(0, len(wrong), 4))])
    local = digits[-10:]
    mark = draw.choice(["-", ".", " "])
    shapes = [f"({local[:-7]}) {local[-7:-4]}-{local[-4:]}", f"{local[:-7]}{mark}{local[-7:-4]}{mark}{local[-4:]}",
              f"00{digits[:-10]} {local[:-7]} {local[-7:-4]} {local[-4:]}"]
    cut = draw.randint(7, len(digits))
    return draw.choice(shapes), draw.choice([
        digits[:cut], f"{draw.choice('abcdef')}{digits[:cut]}{draw.choice('abcdef')}",
        f"{digits[:cut]}{draw.choice('abcdef')}4", f"{digits[:4]}-{digits[4:6]}-{digits[6:8]} {digits[8:]}",
        f"{digits[:3]}.{digits[3:]}"])


class PersonalDataFinder:
    """Boosted trees over proposed spans, with a threshold for each kind."""

    def __init__(self, precision: float = 0.98):
        self.precision, self.trees, self.thresholds = precision, None, {}

    def fit(self, texts: list[str], seed: int = 0) -> PersonalDataFinder:
        """Learn from respelled and broken versions of the plain spans in ``texts``.

        A third of the examples set each kind's threshold: the lowest from which
        ``precision`` of the spans found are right.  A kind that can't reach it,
        or of which the texts hold none, adds no spans.
        """
        draw, rows, labels, kinds = random.Random(seed), [], [], []
        earlier: tuple[str, str] | None = None
        for text in texts:
            for kind, start, end in plain_spans(text):
                right, wrong = _respelled(kind, text[start:end], draw)
                made = [([(kind, right)], ""), ([("", wrong)], "")]
                if kind != "email":
                    # Two numbers side by side, as written or respelled.
                    number = (kind, draw.choice([text[start:end], right]))
                    if earlier:
                        made.append(([earlier, number], draw.choice([" ", " ", ", ", " / ", " - "])))
                    earlier = number
                for values, between in made:
                    self._learn(text[max(0, start - 40):start], values, between, text[end:end + 40],
                                rows, labels, kinds)
        if len(set(labels)) < 2:
            return self
        table, wanted, of = np.array(rows, dtype=float), np.array(labels), np.array(kinds)
        held = np.random.default_rng(seed).random(len(table)) < 1 / 3
        if len(set(wanted[~held])) < 2:
            return self
        self.trees = BoostedTrees().fit(table[~held], wanted[~held])
        chance = self.trees.probabilities(table)
        for kind in KINDS:
            some = held & (of == kind)
            order = np.argsort(-chance[some], kind="stable")
            right = np.cumsum(wanted[some][order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero(right >= self.precision)
            if len(good):
                self.thresholds[kind] = max(0.5, chance[some][order][good[-1]])
        return self

    @staticmethod
    def _learn(before: str, values: list[tuple[str, str]], between: str, after: str,
               rows: list[list[float]], labels: list[int], kinds: list[str]) -> None:
        """Add the spans proposed for ``values`` (kind and text), written one after the other, as examples."""
        text, wanted = before, set()
        for kind, value in values:
            text += between if wanted else ""
            wanted.add((kind, len(text), len(text) + len(value)))
            text += value
        low, high = len(before), len(text)
        text += after
        for span in wide_spans(text):
            if span[1] < high and span[2] > low:
                rows.append(features(text, span))
                labels.append(int(span in wanted))
                kinds.append(span[0])

    def added(self, text: str, plain: list[Span]) -> list[Span]:
        """Proposed spans that the trees accept and that touch no plain or better one."""
        if not self.trees:
            return []
        starts, ends = sorted(s[1] for s in plain), sorted(s[2] for s in plain)
        free = (s for s in wide_spans(text) if bisect_left(starts, s[2]) == bisect_right(ends, s[1]))
        good: list[tuple[float, int, Span]] = []
        while some := list(islice(free, CANDIDATES)):
            chance = self.trees.probabilities(np.array([features(text, s) for s in some], dtype=float))
            good += [(-c, len(good) + k, s) for k, (c, s) in enumerate(zip(chance, some))
                     if c >= self.thresholds.get(s[0], 2)]
        taken: list[Span] = []
        for _, _, span in sorted(good):
            # Accepted spans lie apart, so only the neighbours can touch this one.
            at = bisect_left(taken, span[1], key=lambda s: s[1])
            if (at == 0 or taken[at - 1][2] <= span[1]) and (at == len(taken) or taken[at][1] >= span[2]):
                taken.insert(at, span)
        return taken


def fitted_finder(docs: DataFrame, sample: int = 3_000, max_chars: int = 20_000) -> PersonalDataFinder:
    """A finder that learned from at most ``sample`` documents with an @ or a long number."""
    some = (docs.where((F.length("text") <= max_chars) & F.col("text").rlike(r"@|[0-9][0-9 .()-]{6}"))
            .select("doc_id", F.xxhash64("doc_id").alias("order")).orderBy("order", "doc_id").limit(sample))
    rows = docs.join(F.broadcast(some), "doc_id").select("order", "doc_id", "text").collect()
    return PersonalDataFinder().fit([r["text"] for r in sorted(rows)])


def personal_data(docs: DataFrame, finder: PersonalDataFinder) -> DataFrame:
    """Rows ``doc_id, plain, added``: one for each document of ``docs`` (``doc_id, text``).

    Both lists hold ``kind, start, end`` in characters, end exclusive, ordered by
    kind and start.  Null counts as empty; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(finder)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    order = lambda span: (KINDS.index(span[0]), span[1], span[2])
    listed = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=order)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, added = [], []
            for text in batch[1].to_pylist():
                spans = plain_spans(text or "")
                plain.append(listed(spans))
                added.append(listed(shared.value.added(text or "", spans)))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(plain, kind), pa.array(added, kind)], ["doc_id", "plain", "added"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, plain {SPANS}, added {SPANS}")
