"""Finding personal data with a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms. The field learns from them what such numbers look like as a
whole (digits, grouping, separators, checksum) and finds further ones that the
patterns miss, such as a phone number without its country code.

It works on runs of digit groups. Every segment of a few groups is scored as a
whole for each type; dynamic programming over the run picks boundaries and
types together. The length of an entity is bounded, so the work is linear in
the length of the text.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import per_text

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<kind:int,start:long,end:long,base:boolean>>"
MAX_GROUPS = 6
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
RUN = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])++")
GROUP = re.compile("[0-9]++")
SIGN = re.compile("[0-9@]")


def luhn(digits: str) -> bool:
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each ``@``: all allowed characters before it, and a host with a dot."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            found.append((start, free))
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and start."""
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of digit groups with seven digits or more."""
    found = ([g.span() for g in GROUP.finditer(text, *m.span())] for m in RUN.finditer(text) if m.end() - m.start() >= 7)
    return [groups for groups in found if sum(b - a for a, b in groups) >= 7]


def describe(text: str, groups: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """Features of the segment from group ``i`` to ``j`` as a whole."""
    own = groups[i:j + 1]
    digits = "".join(text[a:b] for a, b in own)
    between = "".join(sorted({text[b:c] for (_, b), (c, _) in zip(own, own[1:])}))
    before = text[max(own[0][0] - 1, 0):own[0][0]]
    out = ["any", f"digits {min(len(digits), 20)}", "groups " + "-".join(str(min(b - a, 20)) for a, b in own[-3:]),
           f"number of groups {len(own)}", f"between {between}"]
    if before in ("+", "("):
        out.append(f"before {before}")
    if 13 <= len(digits) <= 19:
        out.append(f"checksum {luhn(digits)}")
    if len(own) == 4 and between == ".":
        out.append(f"octets {all(b - a <= 3 and int(text[a:b]) <= 255 for a, b in own)}")
    return out


class SpanField:
    """Weights of (type, feature); type -1 stands for a group outside any entity."""

    def __init__(self, weights: dict[tuple[int, str], float] | None = None):
        self.weights = weights or {}

    def segments(self, text: str, groups: list):
        """For each end: (start, type, features, score) of all segments that end there."""
        for j in range(len(groups)):
            out = []
            for i in range(max(0, j - MAX_GROUPS + 1), j + 1):
                features = describe(text, groups, i, j)
                for kind in (-1, 1, 2, 3) if i == j else (1, 2, 3):
                    out.append((i, kind, features, sum(self.weights.get((kind, f), 0.0) for f in features)))
            yield out

    def decode(self, text: str, groups: list) -> list[tuple[int, int, int]]:
        """The best division of a run, as (type, first group, last group) of its entities."""
        best, back = [0.0], []
        for options in self.segments(text, groups):
            i, kind, _, value = max(((i, k, f, s + best[i]) for i, k, f, s in options), key=lambda x: x[3])
            best.append(value)
            back.append((i, kind))
        out, j = [], len(groups)
        while j:
            i, kind = back[j - 1]
            if kind >= 0:
                out.append((kind, i, j - 1))
            j = i
        return out[::-1]

    def learn(self, text: str, groups: list, truth: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log-likelihood of ``truth`` ((first, last group) to type)."""
        options = list(self.segments(text, groups))
        add = lambda xs: (top := max(xs)) + math.log(sum(math.exp(x - top) for x in xs))
        ahead = [0.0]
        for segments in options:
            ahead.append(add([ahead[i] + s for i, _, _, s in segments]))
        behind = [[] for _ in groups] + [[0.0]]
        for j in range(len(groups), 0, -1):
            behind[j] = add(behind[j])
            for i, _, _, s in options[j - 1]:
                behind[i].append(behind[j] + s)
        inside = {k for a, b in truth for k in range(a, b + 1)}
        step = defaultdict(float)
        for j, segments in enumerate(options):
            for i, kind, features, s in segments:
                right = truth.get((i, j)) == kind or (kind == -1 and j not in inside)
                change = right - math.exp(ahead[i] + s + behind[j + 1] - ahead[-1])
                if abs(change) > 1e-4:
                    for f in features:
                        step[kind, f] += change
        for key, value in step.items():
            self.weights[key] = self.weights.get(key, 0.0) * (1 - rate * 0.01) + rate * value

    def search(self, texts: list[bytes | None]) -> list[list[dict]]:
        """Base and further spans of each text, by kind and start."""
        out = []
        for data in texts:
            text = (data or b"").decode("utf-8", "replace")
            if not SIGN.search(text):
                out.append([])
                continue
            base = base_spans(text)
            taken = sorted((a, b) for _, a, b in base)
            found = [(k, a, b, True) for k, a, b in base]
            at = 0
            for groups in runs(text) if self.weights else ():
                while at < len(taken) and taken[at][1] <= groups[0][0]:
                    at += 1
                near = [t for t in taken[at:at + len(groups) + 1] if t[0] < groups[-1][1]]
                for kind, i, j in self.decode(text, groups):
                    a, b = groups[i][0], groups[j][1]
                    if not any(x < b and a < y for x, y in near):
                        found.append((kind, a - (text[a - 1:a] in ("+", "(")), b, False))
            out.append([{"kind": k, "start": a, "end": b, "base": x} for k, a, b, x in sorted(found)])
        return out


def train(docs: DataFrame, text_col: str = "text", max_texts: int = 1_000, seed: int = 0) -> SpanField:
    """Fit the field to the fixed patterns in at most ``max_texts`` distinct passages of numbers.

    They are chosen by their hash from all texts, so reruns learn the same.

    Phone numbers are shown a second time without sign and country code, which
    teaches the field to know them by the rest. Without any numbers no further
    spans are found.
    """
    def passages(texts: list[bytes | None]) -> list[list[str]]:
        out = []
        for data in texts:
            text = (data or b"").decode("utf-8", "replace")
            out.append([text[max(r[0][0] - 2, 0):r[-1][1] + 2] for r in runs(text)[:5] if len(r) <= 40])
        return out

    rows = docs.where(F.col(text_col).rlike("[0-9]")).select(
        F.explode(per_text(passages, "array<string>")(F.col(text_col))).alias("t")).distinct().orderBy(
        F.xxhash64("t"), "t").limit(max_texts).collect()
    field, rng, samples = SpanField(), random.Random(seed), []
    for (text,) in rows:
        for groups in runs(text):
            truth, last = {}, -1
            for kind, a, b in sorted(base_spans(text), key=lambda s: (s[1], -s[2])):
                inside = [k for k, g in enumerate(groups) if a <= g[0] and g[1] <= b]
                if kind and inside and inside[0] > last and len(inside) <= MAX_GROUPS:
                    truth[inside[0], inside[-1]], last = kind, inside[-1]
            samples.append((text, groups, truth))
            first = next((b for (a, b), kind in truth.items() if a == 0 and kind == 3), 0)
            if first > 1:
                local = {(max(a - 1, 0), b - 1): kind for (a, b), kind in truth.items()}
                samples.append((text, groups[1:], local))
    for rate in (0.3, 0.1, 0.05):
        rng.shuffle(samples)
        for text, groups, truth in samples:
            field.learn(text, groups, truth, rate)
    return field


def find_personal_data(text: Column, field: SpanField) -> Column:
    """All personal data of a text as ``kind, start, end, base`` in code points; ``kind`` indexes ``KINDS``.

    ``base`` tells the fixed patterns from what the field adds. Null and empty texts have none.
    """
    return per_text(lambda texts: field.search(texts), FOUND)(text)
