"""Splitting text into runs and Han runs into their most probable words.

Segmentation follows the maximum-probability rule of dictionary segmenters:
each unspaced Han run is split into lexicon words or single characters so
that the sum of ``ln(freq / total)`` over the pieces is largest; among equal
sums the longer first piece wins, then the same rule on the rest.

The lexicon goes to every task as a trie. From each place of a run the trie is
followed for as long as a lexicon word can go on, so no piece is built that is
not the start of a word, and one long word costs only the texts that hold its
beginning. The step is narrow: each text is split where it lies. A lexicon too
large to send is matched by a join instead, one row for each possible piece.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import Broadcast

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import IS_HAN, RUN_PATTERN, runs
from textmill.operators import characters
from textmill.session import broadcast_if_small, ship_by_value

# A lexicon whose words take up to this many bytes is sent to every task.
MAX_TRIE_BYTES = 4 << 20
# Tables of the beginnings of words, by length.
Trie = list[tuple[np.ndarray, np.ndarray]]
# Texts that a Python worker takes apart at once, and bytes of their runs (one run at least).
TEXTS_AT_ONCE = 1000
RUN_BYTES_AT_ONCE = 1 << 18


def tokenize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  pattern: str = RUN_PATTERN) -> DataFrame:
    """One row per document and run: ``(id, pos, run, is_han)``, pos from 0."""
    return (docs
            .select(id_col, F.posexplode(runs(F.col(text_col), pattern)).alias("pos", "run"))
            .withColumn("is_han", F.col("run").rlike(IS_HAN)))


@dataclass
class SegmentLexicon:
    """Han lexicon words with log probabilities, ready for matching."""

    words: DataFrame  # word, logp
    ln_total: float
    max_len: int
    sent: Broadcast | None  # {word: logp}, unless the lexicon is too large
    places: Broadcast | None = None  # character model for words that the lexicon lacks


def prepare_lexicon(lexicon: DataFrame, max_bytes: int = MAX_TRIE_BYTES) -> SegmentLexicon:
    """Build the matching table from a cleaned lexicon (``read_lexicon``).

    ``total`` is the sum of all entries' frequencies; only all-Han words can
    match inside a Han run. Words of up to ``max_bytes`` in all are read back and
    sent to the tasks; beyond that, the longest word bounds the candidate
    pieces per position of the join.
    """
    han = F.col("word").rlike(IS_HAN)
    stats = lexicon.agg(
        F.sum("freq").alias("total"),
        F.max(F.when(han, F.length("word"))).alias("max_len"),
        F.sum(F.when(han, F.octet_length("word"))).alias("bytes")).first()
    total = float(stats["total"] or 1.0)
    ln_total = math.log(total)
    words = lexicon.where(han).select(
        "word", (F.log(F.col("freq").cast("double")) - F.lit(ln_total)).alias("logp"))
    max_len = int(stats["max_len"] or 1)
    if (stats["bytes"] or 0) > max_bytes:
        return SegmentLexicon(broadcast_if_small(words), ln_total, max_len, None)
    sent = lexicon.sparkSession.sparkContext.broadcast({r["word"]: r["logp"] for r in words.collect()})
    return SegmentLexicon(words, ln_total, max_len, sent)


def build_trie(words: dict[str, float]) -> Trie:
    """One table for each depth: the steps that lead on, sorted, and the log probability of the word that ends there.

    A step is the place of the earlier one in its own table and a character. Where no word ends, the value is -inf.
    """
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts, logps = np.cumsum(lengths) - lengths, np.fromiter(words.values(), np.float64, len(words))
    node, alive, trie = np.zeros(len(words), np.int64), np.flatnonzero(lengths), []
    while len(alive):
        steps, node[alive] = np.unique(node[alive] << 21 | chars[starts[alive] + len(trie)], return_inverse=True)
        ending = alive[lengths[alive] == len(trie) + 1]
        logp = np.full(len(steps), -np.inf)
        logp[node[ending]] = logps[ending]
        trie.append((steps, logp))
        alive = alive[lengths[alive] > len(trie)]
    return trie


def find_words(chars: np.ndarray, trie: Trie) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, places, logps`` of the words in ``chars``, by length. The trie is followed from all places at once."""
    at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
    for depth, (steps, logp) in enumerate(trie):
        if depth and len(at) and at[-1] + depth >= len(chars):
            inside = at + depth < len(chars)
            at, node = at[inside], node[inside]
        step = node << 21 | chars[at + depth]
        node = np.minimum(np.searchsorted(steps, step), len(steps) - 1)
        known = steps[node] == step
        at, node = at[known], node[known]
        if not len(at):
            return
        ends = logp[node] > -np.inf
        if ends.any():
            yield depth + 1, at[ends], logp[node[ends]]


def split_runs(chars: np.ndarray, lengths: np.ndarray, trie: Trie, single_logp: float) -> np.ndarray:
    """Which of ``chars`` begin a piece in the most probable splits of runs into words of the trie and single characters.

    The runs lie one after another in ``chars``. All are worked on together from their ends to the
    left: the best value of a suffix is the largest ``logp + best(rest)``, equal values going to the longer piece. A
    character that is no word counts with ``single_logp``, the log probability of frequency 1.
    """
    # Places are kept by their distance to the end of the run, and the longest runs come first at each distance.
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    longest = int(lengths.max(initial=0))
    first = np.concatenate([[0], np.cumsum(len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest + 1)))])
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(chars))
    slot = first[left] + np.repeat(rank, lengths)
    found = {1: np.full(first[-1], single_logp)}
    for length, at, logp in find_words(chars, trie):
        inside = left[at] >= length
        if length > 1 and inside.any():
            found[length] = np.full(first[-1], -np.inf)
        if length in found:
            found[length][slot[at[inside]]] = logp[inside]
    value, choice = np.zeros(first[-1]), np.ones(first[-1], np.int64)
    for distance in range(1, longest + 1):
        here = slice(first[distance], first[distance + 1])
        n, best, chosen = here.stop - here.start, value[here], choice[here]
        for length, logp in found.items():
            if length > distance:
                break
            rest = first[distance - length]
            total = logp[here] + value[rest:rest + n]
            if length == 1:
                best[:] = total
                continue
            better = (total >= best) & (total > -np.inf)
            best[better], chosen[better] = total[better], length
    begins, at = np.zeros(len(chars) + 1, bool), (ends - lengths)[lengths > 0]
    stops = ends[lengths > 0]
    while len(at):
        begins[at] = True
        at = at + choice[slot[at]]
        inside = at < stops
        at, stops = at[inside], stops[inside]
    return begins[:-1]


def split_run(run: str, trie: Trie, single_logp: float) -> list[str]:
    """The pieces of one run."""
    chars = np.frombuffer(run.encode("utf-32-le"), np.uint32).astype(np.int64)
    cuts = [*np.flatnonzero(split_runs(chars, np.array([len(run)]), trie, single_logp)).tolist(), len(run)]
    return [run[a:b] for a, b in zip(cuts, cuts[1:])]


def in_slices(work: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """``work`` over some texts at a time, so that its memory doesn't grow with the batch."""
    return pa.concat_arrays([work(*(c.slice(i, TEXTS_AT_ONCE) for c in columns))
                             for i in range(0, max(len(columns[0]), 1), TEXTS_AT_ONCE)])


def join_singles(chars: np.ndarray, lengths: np.ndarray, begins: np.ndarray, places: tuple, table: tuple) -> None:
    """Split the rows of single characters that are left in the runs anew, by the character model; ``begins`` is changed.

    ``table`` is the model ``places`` for many rows at once.
    """
    first = np.zeros(len(chars) + 1, bool)
    first[np.cumsum(lengths) - lengths] = True
    single = begins & np.append(begins[1:], True)
    edge = np.diff(np.concatenate([[False], single, [False]]).astype(np.int8))
    starts = np.flatnonzero((edge[:-1] == 1) | (single & first[:-1]))
    stops = np.flatnonzero((edge[1:] == -1) | (single & first[1:])) + 1
    size = stops - starts
    some = (size > 1) & (size <= characters.LONGEST_TOGETHER)
    begins[single] = characters.mark_words(chars, starts[some], stops[some], table)[single]
    begins[starts] = True
    for start, stop in zip(starts[size > characters.LONGEST_TOGETHER].tolist(), stops[size > characters.LONGEST_TOGETHER].tolist()):
        begins[start:stop] = False
        text = chars[start:stop].astype(np.uint32).tobytes().decode("utf-32-le")
        for word in characters.split_by_places(text, places):
            begins[start] = True
            start += len(word)


def split_texts(texts: pa.ListArray, marks: pa.ListArray, trie: Trie, single_logp: float,
                places: tuple | None = None) -> pa.ListArray:
    """The tokens of each text from its runs; ``marks`` tells which of them are Han runs.

    Tokens have the same bytes as the runs, so only the places where they begin are worked out.
    """
    runs, han = texts.flatten().cast(pa.string()), marks.flatten().to_numpy(zero_copy_only=False).astype(bool)
    sizes = pc.binary_length(runs).to_numpy(zero_copy_only=False).astype(np.int64)
    per_run, offsets, data, at, done = np.zeros(len(runs), np.int64), [], [], 0, 0
    ends = np.cumsum(sizes)
    table = characters.place_table(places) if places is not None else None
    while at < len(runs):
        stop = max(at + 1, int(np.searchsorted(ends, done + RUN_BYTES_AT_ONCE, "right")))
        text = "".join(runs.slice(at, stop - at).to_pylist())
        raw = np.frombuffer(text.encode(), np.uint8)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        byte = np.flatnonzero((raw & 0xC0) != 0x80)
        run_starts = np.searchsorted(byte, ends[at:stop] - sizes[at:stop] - done)
        lengths = np.diff(run_starts, append=len(chars))
        in_han = np.repeat(han[at:stop], lengths)
        begins = np.zeros(len(chars), bool)
        begins[run_starts[lengths > 0]] = True
        own, own_lengths = chars[in_han], lengths[han[at:stop]]
        cuts = split_runs(own, own_lengths, trie, single_logp)
        if places is not None:
            join_singles(own, own_lengths, cuts, places, table)
        begins[in_han] = cuts
        total = np.concatenate([[0], np.cumsum(begins)])
        per_run[at:stop] = total[run_starts + lengths] - total[run_starts]
        offsets.append(byte[begins] + done)
        data.append(raw)
        at, done = stop, int(ends[stop - 1])
    joined = np.concatenate([*offsets, [done]]).astype(np.int32)
    tokens = pa.StringArray.from_buffers(len(joined) - 1, pa.py_buffer(joined), pa.py_buffer(np.concatenate([*data, np.zeros(0, np.uint8)])))
    n_runs = pc.fill_null(texts.value_lengths(), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(per_run)])[np.concatenate([[0], np.cumsum(n_runs)])]
    return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), tokens)


def _split_by_trie(found, han, lex: SegmentLexicon):
    """Column of tokens from a column of runs and one that marks the Han runs among them."""
    ship_by_value(__name__)
    ship_by_value(characters.__name__)
    sent, places, single_logp = lex.sent, lex.places, -lex.ln_total

    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = build_trie(sent.value)
        for texts, marks in batches:
            yield in_slices(lambda t, m: split_texts(t, m, trie, single_logp, places and places.value), texts, marks)

    # Marked non-deterministic, or the optimiser copies it into later filters and runs it twice.
    return F.arrow_udf(split, "array<string>").asNondeterministic()(found, han)


def best_split(run: str, starts, lengths, logps, single_logp: float | None = None) -> list[str]:
    """Most probable split of ``run`` given its candidate pieces.

    Candidates are parallel sequences of start offset, length and log
    probability of the lexicon words found in the run. A position without a
    one-character candidate gets its character with ``single_logp`` (the log
    probability of frequency 1), or 0 when that is not given. The
    programme runs right to left: the best value of a suffix is the largest
    ``logp + best(rest)``, equal values going to the longer piece, and the
    chosen pieces are then read from position 0. This is the per-run helper
    of ``segment_run_rows``; matching pieces against the lexicon is done by
    Spark beforehand.
    """
    if run is None:
        return []
    n = len(run)
    if single_logp is None and (starts is None or len(starts) == 0):
        return [run] if n else []
    fallback = [(1, 0.0 if single_logp is None else float(single_logp))]
    by_start: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for i, length, lp in zip(starts if starts is not None else [], lengths, logps):
        by_start[int(i)].append((int(length), float(lp)))
    for i in range(n):
        if not any(length == 1 for length, _ in by_start[i]):
            by_start[i].extend(fallback)
    value = [0.0] * (n + 1)
    choice = [1] * (n + 1)
    for i in range(n - 1, -1, -1):
        best_v, best_l = None, 1
        for length, lp in by_start[i]:
            v = lp + value[i + length]
            if best_v is None or v > best_v or (v == best_v and length > best_l):
                best_v, best_l = v, length
        value[i], choice[i] = best_v, best_l
    pieces, i = [], 0
    while i < n:
        pieces.append(run[i:i + choice[i]])
        i += choice[i]
    return pieces


def _segment_udf(lex: SegmentLexicon, *cols):
    # Built on first use: worker processes import this module without a session.
    ship_by_value(__name__)
    ship_by_value(characters.__name__)
    places, single_logp = lex.places, -lex.ln_total

    def segment(runs: pd.Series, han: pd.Series, starts: pd.Series, lengths: pd.Series, logps: pd.Series) -> pd.Series:
        out = []
        for rs, hs, ss, ls, ps in zip(runs, han, starts, lengths, logps):
            tokens: list[str] = []
            for run, is_han, s, ln, lp in zip(rs, hs, ss, ls, ps):
                if run is None:
                    continue
                pieces = best_split(run, s, ln, lp, single_logp) if is_han else [run]
                tokens.extend(characters.join_unknown(pieces, places.value) if is_han and places else pieces)
            out.append(tokens)
        return pd.Series(out)

    # Marked non-deterministic, or the optimiser copies it into later filters and runs it twice.
    return F.pandas_udf(segment, "array<string>").asNondeterministic()(*cols)


def run_candidates(run_rows: DataFrame, lex: SegmentLexicon, keys: list[str]) -> DataFrame:
    """``keys + [run, is_han, c]``: the matched pieces of every run.

    ``ci``, ``cl`` and ``cp`` are parallel arrays of the start offset,
    length and log probability of each piece that is a lexicon word; single
    characters missing from the lexicon are implied (frequency 1) and not
    materialised; one placeholder row per run keeps runs without any match.
    Non-Han and null runs get empty arrays. Primitive arrays
    keep the per-text rows compact. Grouping is by ``keys`` only, so when the
    first key is the partitioning key no shuffle is needed. A position carries
    only the characters that a lexicon word can take up from there, and the
    first one the run itself, so the work grows with the length of the run.
    """
    ahead = F.transform(F.array(F.split("run", "")), lambda chars: F.transform(
        chars, lambda c, i: F.struct(
            i.alias("i"), F.array_join(F.slice(chars, i + 1, lex.max_len), "").alias("ahead"),
            F.when(i == 0, F.col("run")).alias("run"))))[0]
    whole = F.array(F.struct(F.lit(None).cast("int").alias("i"), F.lit(None).cast("string").alias("ahead"), F.col("run")))
    starts = run_rows.select(*keys, "is_han", F.explode(
        F.when(F.col("is_han") & (F.length("run") > 0), ahead).otherwise(whole)).alias("s"))
    cands = starts.select(*keys, "is_han", "s", F.explode_outer(
        F.when(F.col("s.i").isNotNull(), F.sequence(F.lit(1), F.length("s.ahead")))).alias("L"))
    cands = cands.select(*keys, "is_han", "s.i", "L", F.when(F.coalesce("L", F.lit(1)) == 1, F.col("s.run")).alias("run"),
                         F.substring(F.col("s.ahead"), F.lit(1), F.col("L")).alias("piece"))
    matched = (cands.join(lex.words, cands["piece"] == lex.words["word"], "left")
               .where(F.col("word").isNotNull() | F.col("run").isNotNull() | F.col("i").isNull())
               .select(*keys, "run", "is_han", "i", "L", "logp"))
    return (matched.groupBy(*keys)
            .agg(F.max("run").alias("run"), F.first("is_han").alias("is_han"),
                 *[F.collect_list(F.when(F.col("logp").isNotNull(), F.col(c))).alias(name)
                   for c, name in (("i", "ci"), ("L", "cl"), ("logp", "cp"))]))


def segment_runs(docs: DataFrame, lex: SegmentLexicon, id_col: str | list[str] = "doc_id",
                 text_col: str = "text", pattern: str = RUN_PATTERN) -> DataFrame:
    """``(id..., tokens)`` for every row: segmented Han runs and whole non-Han
    runs, in text order. Rows without runs get an empty array. ``id_col`` may
    name several key columns. ``pattern`` may add further kinds of runs
    (kept whole), such as sentence breaks. With ``lex.places``, characters that
    the lexicon leaves single are joined to unknown words.
    """
    keys = [id_col] if isinstance(id_col, str) else list(id_col)
    if lex.sent is not None:
        found = docs.select(*keys, runs(F.col(text_col), pattern).alias("_runs"))
        han = F.transform("_runs", lambda run: run.rlike(IS_HAN))
        return found.select(*keys, _split_by_trie(F.col("_runs"), han, lex).alias("tokens"))
    return _segment_by_join(docs, lex, keys, text_col, pattern)


def _segment_by_join(docs: DataFrame, lex: SegmentLexicon, keys: list[str], text_col: str, pattern: str) -> DataFrame:
    """``segment_runs`` with a lexicon too large to send.

    The runs of a text are gathered back into its row before the dynamic
    programme runs, so the Python step is the last one and no regrouping
    (and no shuffle) follows it.
    """
    run_rows = (docs.select(*keys, F.posexplode_outer(runs(F.col(text_col), pattern))
                            .alias("pos", "run"))
                .withColumn("is_han", F.col("run").rlike(IS_HAN)))
    per_run = run_candidates(run_rows, lex, [*keys, "pos"])
    per_doc = (per_run.groupBy(*keys)
               .agg(F.sort_array(F.collect_list(
                   F.struct("pos", "run", "is_han", "ci", "cl", "cp"))).alias("r")))
    tokens = _segment_udf(lex, F.col("r.run"), F.col("r.is_han"), F.col("r.ci"), F.col("r.cl"), F.col("r.cp"))
    return per_doc.select(*keys, tokens.alias("tokens"))
