"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens of bytes. Wherever a token of each ends
at the same byte, both sequences can be cut: the ends of either are the keys of
a dictionary, the common keys are found by intersecting the two, and between
two common ends lies a group of tokens that cover the same bytes. Within a
group, every two tokens that overlap are linked.

No token of the two vocabularies goes on beyond a single space between two words, so
each word is encoded and aligned once for each task that meets it, and texts are
put together from their words.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import text_blocks
from textmill.session import broadcast_if_small, cut_lineage

# Words that a task remembers; when there are more it starts anew.
REMEMBERED = 400_000
SPACE_MARK = "▁"
WORD_BREAK = re.compile(rf"(?<=[^\s{SPACE_MARK}]) (?=[^\s{SPACE_MARK}])")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, for the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Tokenizers:
    """The files of a byte-level BPE (A) and a SentencePiece model (B); they travel with the tasks."""

    a: str
    b: bytes


def read_tokenizers(byte_bpe: str, pieces: str) -> Tokenizers:
    """Read a ``tokenizers`` JSON file of a byte-level BPE and a SentencePiece model file."""
    with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
        return Tokenizers(a.read(), b.read())


def align(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[str], np.ndarray, np.ndarray]:
    """Groups and links of two token sequences over the same bytes.

    ``ends_a`` and ``ends_b`` are the bytes at which tokens end. Returns where groups
    end, the groups as ``a1,a2|b1``, where links end, and the links as ``a << 32 | b``.
    """
    at_a, at_b = dict(zip(ends_a.tolist(), range(1, len(a) + 1))), dict(zip(ends_b.tolist(), range(1, len(b) + 1)))
    cuts = sorted(at_a.keys() & at_b.keys())
    names_a, names_b, groups, i, j = list(map(str, a.tolist())), list(map(str, b.tolist())), [], 0, 0
    for stop_i, stop_j in zip(map(at_a.__getitem__, cuts), map(at_b.__getitem__, cuts)):
        if stop_i - i == 1 == stop_j - j:
            groups.append(names_a[i] + "|" + names_b[j])
        else:
            groups.append(",".join(names_a[i:stop_i]) + "|" + ",".join(names_b[j:stop_j]))
        i, j = stop_i, stop_j
    # Inside a group no two tokens end together, so each end begins one more overlap.
    ends = np.union1d(ends_a, ends_b)
    return cuts, groups, ends, a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]


class Aligner:
    """Encodes and aligns texts, one word at a time; a word's result is kept for the next text."""

    def __init__(self, files: Tokenizers):
        # One thread: Spark deals texts over the cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(files.a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        alphabet = byte_alphabet()
        vocab = json.loads(files.a)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, k in vocab.items():
            if all(c in alphabet for c in token):
                self.bytes_a[k] = bytes(map(alphabet.__getitem__, token))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE_MARK, " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        inner = re.compile(r"[^\s] ")
        if any(inner.search(t.decode("utf-8", "ignore")) for t in [*self.bytes_a, *self.bytes_b]):
            raise ValueError("a token of these vocabularies reaches over the end of a word")
        self.known: dict[str, tuple] = {}

    def _gives_back(self, ids_a: list[list[int]], ids_b: list[list[int]], texts: list[str]) -> bool:
        """Whether the bytes of both token sequences are those of the texts."""
        return b"".join(map(self.bytes_a.__getitem__, chain(*ids_a))) == b"".join(
            map(self.bytes_b.__getitem__, chain(*ids_b))) == "".join(texts).encode()

    def _learn(self, words: list[str]) -> None:
        """Encode and align new words, all in one sequence of bytes."""
        spaced = [" " + w for w in words]
        ids_a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1)
        if not self._gives_back(ids_a, ids_b, spaced):
            whole = [self._gives_back([a], [b], [w]) for a, b, w in zip(ids_a, ids_b, spaced)]
            self.known.update((w, None) for w, ok in zip(words, whole) if not ok)
            words, ids_a, ids_b = (list(compress(x, whole)) for x in (words, ids_a, ids_b))
        if not words:
            return
        n_a, n_b = list(map(len, ids_a)), list(map(len, ids_b))
        a, b = (np.fromiter(chain(*ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts, groups, ends, links = align(a, b, ends_a, ends_b)
        stops = ends_a[np.cumsum(n_a) - 1]
        to_group, to_link = (np.searchsorted(x, stops, "right").tolist() for x in (cuts, ends))
        links, group, link = links.tobytes(), 0, 0
        for word, size_a, size_b, next_group, next_link in zip(words, n_a, n_b, to_group, to_link):
            self.known[word] = size_a, size_b, next_group - group, ";".join(groups[group:next_group]), links[8 * link:8 * next_link]
            group, link = next_group, next_link

    def texts(self, block: list[bytes | None]) -> Iterator[list[tuple] | None]:
        """The results of all words of each text, or none if it has no tokens or its tokens don't give it back."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [WORD_BREAK.split(t.decode("utf-8", "replace")) if t else [] for t in block]
        self._learn(list({w for words in split for w in words if w not in self.known}))
        for words in split:
            found = list(map(self.known.__getitem__, words))
            yield found if found and None not in found else None


def _summary(found: list[tuple] | None) -> dict:
    """One row for a text: its numbers, the digest of its groups, and its different links with their counts."""
    if found is None:
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": [], "times": []}
    n_a, n_b, n_groups, groups, links = zip(*found)
    pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
    return {"n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "n_links": int(times.sum()),
            "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest(), "links": pairs, "times": times}


def align_texts(docs: DataFrame, files: Tokenizers, text_col: str = "text", name: str = "aligned") -> DataFrame:
    """``docs`` with a struct ``name``: numbers of tokens, groups and links, a digest of the groups, and the links.

    ``links`` holds each different pair of token ids once, as ``a << 32 | b``, and
    ``times`` how often it is linked. Texts that are null or empty, or that either
    tokenizer doesn't give back byte for byte, have no tokens. A column
    called ``name`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    schema = "struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,links:array<long>,times:array<long>>"
    kind = to_arrow_type(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(files)
        # Remembered words hold no reference cycles, and looking for some would take a tenth of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            for texts in batches:
                found = [pa.array(map(_summary, aligner.texts(block)), kind) for block in text_blocks(texts)]
                yield pa.concat_arrays(found) if found else pa.array([], kind)
        finally:
            if collecting:
                gc.enable()

    aligned = F.arrow_udf(run, schema).asNondeterministic()
    return docs.withColumn(name, aligned(F.col(text_col).cast("string").cast("binary")))


def link_counts(aligned: DataFrame, name: str = "aligned") -> DataFrame:
    """``link, count, best``: how often each pair of ids is linked, and whether no pair with the same B id is more often."""
    links = aligned.select(F.explode(F.arrays_zip(f"{name}.links", f"{name}.times")).alias("l")).groupBy(
        F.col("l.links").alias("link")).agg(F.sum("l.times").alias("count"))
    b = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    counted = cut_lineage(links.withColumn("b", b))
    highest = counted.groupBy(F.col("b").alias("k")).agg(F.max("count").alias("highest"))
    return counted.join(highest, F.col("b") == F.col("k")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def rate_links(docs: DataFrame, files: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, numbers of tokens, groups and links, and how usual the links are.

    ``count_sum`` adds up how often each link of the text is found in all texts;
    ``n_best`` counts the links that are the usual ones of their B token.
    """
    aligned = cut_lineage(align_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")), files, "t").select(
        F.monotonically_increasing_id().alias("row"), "id", "aligned"))
    counts = broadcast_if_small(cut_lineage(link_counts(aligned)))
    links = aligned.select("row", F.explode(F.arrays_zip("aligned.links", "aligned.times")).alias("l")).select(
        "row", F.col("l.links").alias("k"), F.col("l.times").alias("times"))
    rated = links.join(counts, F.col("k") == F.col("link")).groupBy(F.col("row").alias("r")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    known = aligned.select("row", "id", *[f"aligned.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")])
    return known.join(rated, F.col("row") == F.col("r"), "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
