"""Removing benchmark passages from training documents.

The benchmark's word n-grams (windows) are normalised and hashed into sorted
arrays, which every task gets. A task turns the words of its documents into
the benchmark's word numbers, looks the hash of each window up, and compares
the words themselves at every hit, so a hash collision never counts. A
document word inside any found window is contaminated.

A benchmark is small against the corpus, but nothing is taken for granted: it
is read in blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import free_name, per_text
from textmill.session import cut_lineage

# Benchmark text sent to every task at once, in bytes.
MAX_BLOCK_BYTES = 16 << 20
# Letters a-z (capitals lowered), digits and all non-ASCII bytes make words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
# Spans give their place both in words and in code points of the text.
FOUND = ("struct<n_words:long,n_hit:long,items:array<string>,"
         "spans:array<struct<first_word:long,end_word:long,start:long,end:long>>>")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    n = len(numbers) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        total = (total ^ numbers[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class WindowIndex:
    """Windows of a block of benchmark items, by length, as sorted hash arrays."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        parts, by_length, offset = [], defaultdict(list), 0
        for owner, (_, text) in enumerate(items):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if numbers:
                length = min(window, len(numbers))
                by_length[length] += [(offset + k, owner) for k in range(len(numbers) - length + 1)]
                parts += numbers
                offset += len(numbers)
        self.words = np.array(parts, np.uint64)
        self.tables = []
        for length, places in sorted(by_length.items()):
            at, owner = np.array(places, np.int64).T
            keys = _hashes(self.words, length)[at]
            order = np.argsort(keys, kind="stable")
            self.tables.append((length, keys[order], at[order], owner[order]))

    def scan(self, numbers: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Which of the words are hit, and (place, item) of every window found.

        ``numbers`` holds the texts of a block one after another; a zero is a
        word that the benchmark does not have, and stands between two texts.
        """
        change = np.zeros(len(numbers) + 1, np.int64)
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        found = []
        for length, keys, at, owner in self.tables:
            if len(numbers) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:len(unknown) - length])
            if not len(starts):
                continue
            wanted = np.zeros(len(starts), np.uint64)
            for k in range(length):
                wanted = (wanted ^ numbers[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
                wanted ^= wanted >> np.uint64(29)
            low = np.searchsorted(keys, wanted, "left")
            count = np.searchsorted(keys, wanted, "right") - low
            hit = np.repeat(np.arange(len(starts)), count)
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(hit))
            same = np.ones(len(hit), bool)
            for k in range(length):
                same &= numbers[starts[hit] + k] == self.words[at[entry] + k]
            places = starts[hit[same]]
            np.add.at(change, places, 1)
            np.add.at(change, places + length, -1)
            found += zip(places.tolist(), owner[entry[same]].tolist())
        return np.cumsum(change[:-1]) > 0, found

    def search(self, texts: list[bytes | None]) -> list[dict]:
        """The contamination of each text, as ``FOUND`` describes it."""
        split = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) + 1 for w in split])
        known = self.vocabulary.get
        numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
        for words, end in zip(split, ends):
            numbers[end - len(words) - 1:end - 1] = np.fromiter(map(known, words, repeat(0)), np.uint64, len(words))
        hit, found = self.scan(numbers)
        owners = defaultdict(set)
        for place, owner in found:
            owners[int(np.searchsorted(ends, place, "right"))].add(self.names[owner])
        out = []
        for k, (text, words) in enumerate(zip(texts, split)):
            start = ends[k] - len(words) - 1
            mine = hit[start:ends[k] - 1] if k in owners else np.zeros(0, bool)
            out.append({"n_words": len(words), "n_hit": int(mine.sum()),
                        "items": sorted(x for x in owners.get(k, ()) if x is not None),
                        "spans": _spans(text, mine) if k in owners else []})
        return out


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Code-point spans from the first to the last word of each run of hit words."""
    bounds = np.array([m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))])
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"first_word": int(a), "end_word": int(b),
             "start": int(points[bounds[a, 0]]), "end": int(points[bounds[b - 1, 1]])}
            for a, b in zip(edges[::2], edges[1::2])]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    """The benchmark's items, read in blocks of about ``MAX_BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // MAX_BLOCK_BYTES) or 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == k) if n > 1 else items
        yield [(r["name"], bytes(r["text"]) if r["text"] is not None else None) for r in part.collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", name: str = "contamination") -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words, n_hit, items, spans`` (see ``FOUND``).

    A window is ``window`` consecutive words of an item, or a whole item that
    has fewer. ``items`` lists the ids, sorted as strings, of items with a
    window in the document (an item without id marks words but is not listed);
    ``spans`` are the contaminated passages in code points. Null and empty
    texts have no words. A column called ``name`` is replaced.
    """
    blocks = benchmark_blocks(benchmark, item_col, item_text_col)
    docs = docs.withColumn(name, per_text(WindowIndex(next(blocks), window).search, FOUND)(F.col(text_col)))
    for items in blocks:
        extra = free_name(docs, "_more")
        docs = cut_lineage(docs).withColumn(
            extra, per_text(WindowIndex(items, window).search, FOUND)(F.col(text_col)))
        docs = docs.withColumn(name, _joined(F.col(name), F.col(extra))).drop(extra)
    return docs


def _joined(a: Column, b: Column) -> Column:
    """The findings of two blocks of items as one; a word hit by both counts once."""
    def add(spans: Column, s: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], s["end_word"]).alias("end_word"),
                          last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(spans) > 0) & (last["end_word"] >= s["first_word"]), F.concat(
            F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(F.concat(spans, F.array(s)))

    spans = F.aggregate(F.array_sort(F.concat(a["spans"], b["spans"])), F.slice(a["spans"], 1, 0), add)
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return F.struct(a["n_words"].alias("n_words"), hit.alias("n_hit"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"), spans.alias("spans"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    name = free_name(docs, "_contamination")
    return find_contamination(docs, benchmark, name=name, **options).where(F.col(name)["n_hit"] == 0).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """All documents, with the contaminated passages cut out of their texts."""
    name = free_name(docs, "_contamination")
    found = find_contamination(docs, benchmark, text_col=text_col, name=name, **options)
    text, spans = F.col(text_col), F.col(name)["spans"]
    kept = F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), lambda acc, s: F.struct(
        F.concat(acc["text"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))).alias("text"),
        s["end"].alias("at")), lambda acc: F.concat(acc["text"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, kept).otherwise(text)).drop(name)
