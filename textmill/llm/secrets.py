"""Finding secrets such as passwords, access keys and tokens in texts.

One pass of an Aho-Corasick automaton over the lower-cased text finds the
keywords that secrets come with; regular expressions run only there, anchored
at the keyword. Tokens that carry a checksum count only if it is right. Long
hexadecimal strings have no keyword and are found by their length.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick

from pyspark.sql import Column

from textmill.llm.batches import per_text

KINDS = ("assign", "access", "hex", "checked")
# Names that a value is assigned to, in lower case.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Prefixes of tokens that end in a checksum of six base-62 digits.
CHECKED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
ASSIGNED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
FOUND = "array<struct<start:long,kind:int,end:long>>"


def checksum(body: str) -> str:
    """CRC-32 in six base-62 digits."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


class SecretScanner:
    """The automaton and the expressions behind it."""

    def __init__(self):
        self.keywords = {k: 0 for k in NAMES} | {"akia": 1} | {k: 3 for k in CHECKED}

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for word, kind in self.keywords.items():
            self.automaton.add_word(word, (kind, len(word)))
        self.automaton.make_automaton()
        self.assigned, self.access = re.compile(ASSIGNED), re.compile("AKIA[A-Z0-9]+")
        self.hex, self.token = re.compile("[0-9a-f]{32,}"), re.compile("[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

    def spans(self, data: bytes | None) -> list[tuple[int, int, int]]:
        """(start, kind, end) in code points, ordered; matches of one kind do not overlap."""
        if not data:
            return []
        text, lower = data.decode("utf-8", "replace"), data.lower().decode("utf-8", "replace")
        found, free = [(m.start(), 2, m.end()) for m in self.hex.finditer(text)], [0] * len(KINDS)
        for last, (kind, length) in self.automaton.iter(lower):
            start = last - length + 1
            if start < free[kind]:
                continue
            if kind == 0:
                m = self.assigned.match(lower, start)
                good = m and m.end(1) - m.start(1) >= 8
            elif kind == 1:
                m = self.access.match(text, start)
                good = m and m.end() - start >= 16
            else:
                m = self.token.match(text, start)
                good = m and checksum(m[1]) == m[2]
            if m:
                free[kind] = m.end()
            if good:
                found.append((start, kind, m.end()))
        return sorted(found)

    def search(self, texts: list[bytes | None]) -> list[list[dict]]:
        if not hasattr(self, "automaton"):
            self._prepare()
        return [[{"start": a, "kind": k, "end": b} for a, k, b in self.spans(t)] for t in texts]


def find_secrets(text: Column) -> Column:
    """All secrets of a text as ``start, kind, end`` in code points; ``kind`` indexes ``KINDS``.

    Ordered by start, then kind. Null and empty texts have none.
    """
    scanner = SecretScanner()
    return per_text(lambda texts: scanner.search(texts), FOUND)(text)
