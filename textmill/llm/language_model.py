"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Word pairs are counted by hash. Every task folds a few million words at a time
into sorted arrays and deals them into buckets; a bucket is merged in one task
and written as a file of sorted hashes with their counts. Word statistics (how
often a word occurs, after how many different words, and how many words follow
it once, twice or more often) go the same way in a second, smaller step.

The files lie in the session's shared folder. Workers that score texts map them
into memory and look the hashes of a block of texts up in sorted order, so they
hold no copy of the model, however large it gets.

Unknown words share the probability that the lowest level leaves for one more
word; the probabilities after any context add up to one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import per_text, text_blocks
from textmill.session import new_run_dir

START, END = np.uint64(1), np.uint64(2)
PAIR_WORDS = 2_000_000  # words that a task folds at once
BUCKET_BYTES = 12 << 20  # corpus text for each bucket of pairs
SCORES = "struct<n_tokens:long,n_known:long,base:double,score:double>"


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-cased words, then an end) and the number of tokens of each text."""
    split = [(t or b"").lower().split() for t in texts]
    counts = np.array([len(w) + 1 for w in split], np.int64)
    out = np.full(int(counts.sum()), END, np.uint64)
    for words, end in zip(split, np.cumsum(counts)):
        out[end - len(words) - 1:end - 1] = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    return out, counts


def contexts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word before each token; ``START`` before the first of a text."""
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(counts)[:-1]] = START
    return before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = (before ^ (word << np.uint64(31)) ^ (word >> np.uint64(33))) * np.uint64(0xD6E8FEB86659FD93)
    key ^= key >> np.uint64(32)
    return (key + before) * np.uint64(0x9E3779B97F4A7C15)


def bucket_of(route: np.ndarray, n: int) -> np.ndarray:
    """Buckets of equal hash ranges, in the order of the hashes."""
    return ((route >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def pair_route(before: np.ndarray, keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What deals pairs out: their context, or the whole pair where the context is frequent."""
    spread = before * np.uint64(0x9E3779B97F4A7C15)
    return np.where(np.isin(before, frequent), keys, spread)


def totals(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each column over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns), order[first]


def _dealt(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Rows ordered by bucket, as one blob of columns for each bucket."""
    edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])) if len(buckets) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(buckets[a]), b"".join(c[a:b].tobytes() for c in columns)


def _columns(blobs, *kinds) -> list[np.ndarray]:
    """The columns of several blobs, one after another."""
    width, parts = sum(np.dtype(k).itemsize for k in kinds), [[] for _ in kinds]
    for blob in blobs:
        n, at = len(blob) // width, 0
        for part, kind in zip(parts, kinds):
            part.append(np.frombuffer(blob, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(p) if p else np.zeros(0, k) for p, k in zip(parts, kinds)]


def _save(path: str, *columns: np.ndarray) -> None:
    """Write columns as one file; a task that is run again replaces it whole."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        for c in columns:
            out.write(c.tobytes())
    os.replace(part, path)


class Table:
    """Sorted hash arrays in bucket files, mapped into memory when first used."""

    def __init__(self, folder: str, buckets: int, kinds: tuple[str, ...]):
        self.folder, self.buckets, self.kinds, self.open = folder, buckets, kinds, {}

    def _file(self, bucket: int) -> list[np.ndarray]:
        if bucket not in self.open:
            path = f"{self.folder}/{bucket}"
            data = np.memmap(path, np.uint8, "r") if os.path.exists(path) else np.zeros(0, np.uint8)
            n, at, found = len(data) // sum(np.dtype(k).itemsize for k in self.kinds), 0, []
            for kind in self.kinds:
                found.append(data[at:at + n * np.dtype(kind).itemsize].view(kind))
                at += n * np.dtype(kind).itemsize
            self.open[bucket] = found
        return self.open[bucket]

    def find(self, keys: np.ndarray, route: np.ndarray) -> list[np.ndarray]:
        """The columns at each key, zero where the table does not have it."""
        out = [np.zeros(len(keys), k) for k in self.kinds[1:]]
        buckets = bucket_of(route, self.buckets)
        order = np.lexsort((keys, buckets))
        edges = np.flatnonzero(np.diff(np.concatenate([[-1], buckets[order], [-1]])))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = order[a:b]
            held, *columns = self._file(int(buckets[rows[0]]))
            if len(held):
                at = np.minimum(np.searchsorted(held, keys[rows]), len(held) - 1)
                there = held[at] == keys[rows]
                for target, column in zip(out, columns):
                    target[rows[there]] = column[at[there]]
        return out


def discounts(seen: list[int]) -> np.ndarray:
    """Discounts for counts of one, two and three or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(max(n, 0)) for n in seen)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [k - (k + 1) * y * b / a if a else k * 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in zip((1, 2, 3), raw))])


@dataclass
class LanguageModel:
    """A trained model: two tables in a shared folder, and a few totals."""

    folder: str
    buckets: int
    frequent: np.ndarray
    tokens: int = 0
    words: int = 0
    types: int = 0
    texts: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_left: float = 1.0

    def score(self, texts: list[bytes | None]) -> list[dict]:
        """Tokens, known tokens, smoothed unigram score and model score (log10) of each text."""
        if not hasattr(self, "tables"):
            self.tables = (Table(f"{self.folder}/words", self.buckets, ("u8", "i8", "i8", "u4", "u4", "u4")),
                           Table(f"{self.folder}/pairs", self.buckets, ("u8", "u4")))
        of_words, of_pairs = self.tables
        tokens, counts = word_hashes(texts)
        before = contexts(tokens, counts)
        distinct, place = np.unique(np.concatenate([tokens, [START]]), return_inverse=True)
        count, kinds, one, two, more = of_words.find(distinct, distinct)
        word_p = np.maximum(kinds - self.word_discounts[np.minimum(kinds, 3)], 0) / max(self.types, 1) + self.word_left / (self.words + 1)
        total = np.where(distinct == START, self.texts, count)
        left = (self.pair_discounts[1] * one + self.pair_discounts[2] * two + self.pair_discounts[3] * more) / np.maximum(total, 1)
        left[total == 0] = 1.0

        word, context = place[:-1], np.searchsorted(distinct, before)
        keys, where = np.unique(pair_keys(before, tokens), return_index=True)
        again = np.searchsorted(keys, pair_keys(before, tokens))
        seen = of_pairs.find(keys, pair_route(before[where], keys, self.frequent))[0].astype(np.int64)[again]
        p = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3)], 0) / np.maximum(total[context], 1) + left[context] * word_p[word]
        base = np.log10((count[word] + 1) / (self.tokens + self.words + 1))
        starts = np.cumsum(counts) - counts
        return [{"n_tokens": int(n), "n_known": int(k), "base": float(b), "score": float(s)} for n, k, b, s in zip(
            counts, np.add.reduceat((count[word] > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
            np.add.reduceat(np.log10(p), starts))]


def frequent_words(docs: DataFrame, text_col: str, sample: int = 500) -> np.ndarray:
    """Words with a thousandth of all words or more, by a sample of texts. They only steer how pairs are dealt out."""
    start = F.substring(F.col(text_col), 1, 100_000)
    texts = [r[0].encode() for r in docs.where(F.col(text_col).isNotNull()).select(start).limit(sample).collect()]
    words, n = np.unique(word_hashes(texts)[0], return_counts=True)
    return np.concatenate([words[n * 1000 >= n.sum()], [START]]).astype(np.uint64)


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all texts of ``docs`` into a model below the shared folder.

    The folder must be one that workers can open as a path. Without any text
    the model knows no word. Null texts count as empty: an end and no word.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    buckets = max(12, -(-size // BUCKET_BYTES))
    folder, frequent = urlparse(new_run_dir(spark, "language-model")).path, frequent_words(docs, text_col)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def fold() -> pa.RecordBatch:
            before, word = (np.concatenate(c) for c in zip(*held))
            keys, count, first = totals(pair_keys(before, word), np.ones(len(word), np.uint32))
            before, word = before[first], word[first]
            route = pair_route(before, keys, frequent)
            order = np.argsort(route)
            rows = list(_dealt(bucket_of(route[order], buckets), before[order], word[order], count[order].astype(np.uint32)))
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())], ["bucket", "data"])

        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                tokens, counts = word_hashes(texts)
                held.append((contexts(tokens, counts), tokens))
                n += len(tokens)
                if n >= PAIR_WORDS:
                    yield fold()
                    held, n = [], 0
        if held:
            yield fold()

    def merge_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        before, word, count = _columns(rows["data"], "u8", "u8", "u4")
        keys, count, first = totals(pair_keys(before, word), count)
        before, word = before[first], word[first]
        _save(f"{folder}/pairs/{key[0]}", keys, count.astype(np.uint32))
        out = []
        words, tokens, kinds, _ = totals(word, count.astype(np.int64), np.ones(len(word), np.int64))
        out += [(b, 0, x) for b, x in _dealt(bucket_of(words, buckets), words, tokens, kinds)]
        firsts, *follow, _ = totals(before, *((count == k).astype(np.uint32) for k in (1, 2)), (count > 2).astype(np.uint32))
        out += [(b, 1, x) for b, x in _dealt(bucket_of(firsts, buckets), firsts, *(f.astype(np.uint32) for f in follow))]
        out.append((-1, 2, np.bincount(np.minimum(count, 5), minlength=6)[1:5].astype(np.int64).tobytes()))
        return pd.DataFrame(out, columns=["bucket", "kind", "data"])

    def merge_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return pd.DataFrame([(-1, [int(x) for x in sum(np.frombuffer(d, np.int64) for d in rows["data"])])], columns=["bucket", "sums"])
        words, tokens, kinds = _columns(rows["data"][rows["kind"] == 0], "u8", "i8", "i8")
        firsts, *follow = _columns(rows["data"][rows["kind"] == 1], "u8", "u4", "u4", "u4")
        none, also = np.zeros(len(firsts), np.int64), np.zeros(len(words), np.uint32)
        keys, tokens, kinds, *follow, _ = totals(np.concatenate([words, firsts]), np.concatenate([tokens, none]), np.concatenate([kinds, none]),
                                                 *(np.concatenate([also, f]) for f in follow))
        _save(f"{folder}/words/{key[0]}", keys, tokens, kinds, *(f.astype(np.uint32) for f in follow))
        seen = np.bincount(np.minimum(kinds, 5), minlength=6)[1:5]
        return pd.DataFrame([(key[0], [int(x) for x in (tokens.sum(), (tokens > 0).sum(), kinds.sum(), tokens[keys == END].sum(), (kinds > 2).sum(), *seen)])],
                            columns=["bucket", "sums"])

    pairs = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count_pairs, "bucket long, data binary")
    parts = pairs.groupBy("bucket").applyInPandas(merge_pairs, "bucket long, kind int, data binary")
    rows = parts.groupBy("bucket").applyInPandas(merge_words, "bucket long, sums array<long>").collect()
    model = LanguageModel(folder, buckets, frequent)
    found = [np.array(r["sums"]) for r in rows if r["bucket"] >= 0]
    if found and not os.path.isdir(folder):
        raise ValueError(f"{folder} is not shared: the files that workers wrote there cannot be seen from here")
    if found:
        model.tokens, model.words, model.types, model.texts, many, *seen = (int(x) for x in sum(found))
        model.pair_discounts = discounts(next(r["sums"] for r in rows if r["bucket"] < 0))
        model.word_discounts = discounts(seen)
        model.word_left = float(model.word_discounts @ np.array([0, seen[0], seen[1], many])) / model.types
    return model


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "lm") -> DataFrame:
    """``docs`` with a struct ``name``: ``n_tokens, n_known, base, score``; perplexity is ``10 ** (-score / n_tokens)``.

    An empty or null text is its end alone. A column called ``name`` is replaced.
    """
    return docs.withColumn(name, per_text(model.score, SCORES)(F.col(text_col)))
