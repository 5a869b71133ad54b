"""Keyword extraction over any table of token sequences.

Input rows are ``(id, tokens)``, one per text, partitioned by ``id``. All
steps group by ``id`` (plus finer keys), so they add no shuffle:

* ``tfidf_keywords``: term frequency in the text times an IDF table.
* ``cooccurrence_graph``: undirected edges between candidate words fewer
  than ``span`` positions apart, by looking at the next candidates in order,
  not from a self-join.
* ``textrank``: 100 synchronous PageRank rounds per text graph (Mihalcea and
  Tarau, 2004). Each text's edges are collected into one row; a small numpy
  helper ranks many texts at once.
* ``adjacency_graph``: unweighted edges between neighbouring words of each
  sentence, ranked the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.operators.clean import remove_stopwords
from textmill.session import broadcast_if_small, ship_by_value

DAMPING = 0.85
ROUNDS = 100
EDGES_AT_ONCE = 20_000
TEXTRANK_TAGS = ("n", "ns", "vn", "v")


# Scores are ordered after rounding to this many decimals, so that vertices
# with mathematically equal scores tie and are settled by term, whatever the
# floating-point summation order.
RANK_PLACES = 12


def top_k(scored: DataFrame, id_col: str, score: str, k: int) -> DataFrame:
    """Rows ``rank 0..k-1`` per id: highest score first, ties to term."""
    w = Window.partitionBy(id_col).orderBy(F.round(F.col(score), RANK_PLACES).desc(),
                                           F.col("term").asc())
    return (scored.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("rank") < k))


def tfidf_keywords(texts: DataFrame, idf: DataFrame, default_idf: DataFrame,
                   stopwords: list[str], k: int = 3, id_col: str = "id",
                   min_len: int = 2) -> DataFrame:
    """``id, rank, term, weight``: top ``k`` terms by ``tf / count * idf``.

    Candidates are tokens of at least ``min_len`` characters not in the stop
    set; ``count`` is their number in the text, repeats included. ``idf`` is
    ``term, idf``; terms missing there take the one-row ``default_idf``
    (column ``median_idf``).
    """
    kept = remove_stopwords(texts.select(id_col, "tokens"), stopwords)
    per_text = (kept.select(id_col, F.filter("tokens", lambda t: F.length(t) >= min_len).alias("c"))
                .where(F.size("c") > 0))
    counts = (per_text.select(id_col, F.size("c").alias("n"), F.explode("c").alias("term"))
              .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"), F.first("n").alias("n")))
    table = broadcast_if_small(idf.select("term", F.col("idf").alias("_idf")))
    scored = (counts.crossJoin(F.broadcast(default_idf.select("median_idf")))
              .join(table, "term", "left")
              .select(id_col, "term",
                      (F.col("tf") / F.col("n") * F.coalesce("_idf", "median_idf")).alias("weight")))
    return top_k(scored, id_col, "weight", k).select(id_col, "rank", "term", "weight")


def cooccurrence_graph(texts: DataFrame, stopwords: list[str], tags: DataFrame | None,
                       span: int = 5, id_col: str = "id", allowed=TEXTRANK_TAGS,
                       min_len: int = 2) -> DataFrame:
    """``id, src, dst, weight``: candidate pairs fewer than ``span`` apart.

    Positions count all tokens. Candidates have at least ``min_len``
    characters, are not stop words and, when ``tags`` (``word, tag``) is
    given, carry one of the ``allowed`` tags; unknown words are tagged ``x``.
    """
    occ = texts.select(id_col, F.posexplode("tokens").alias("pos", "term"))
    cand = occ.where(F.length("term") >= min_len)
    if stopwords:
        stop_df = texts.sparkSession.createDataFrame([(w,) for w in stopwords], "term string")
        cand = cand.join(F.broadcast(stop_df), "term", "left_anti")
    if tags is not None:
        ok = tags.where(F.col("tag").isin(list(allowed))).select(F.col("word").alias("term"))
        cand = cand.join(broadcast_if_small(ok), "term", "left_semi")
    # Among the next span-1 candidates are all those fewer than span positions away.
    after = Window.partitionBy(id_col).orderBy("pos")
    following = F.array(*[F.struct(F.lead("term", d).over(after).alias("b"), F.lead("pos", d).over(after).alias("j"))
                          for d in range(1, max(span, 2))])
    pairs = (cand.select(id_col, "pos", F.col("term").alias("a"), following.alias("f"))
             .select(id_col, "pos", "a", F.explode("f").alias("n"))
             .where(F.col("n.j") - F.col("pos") < span).select(id_col, "a", "n.b"))
    return (pairs.select(id_col, F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .groupBy(id_col, "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def rank_graphs(graph: np.ndarray, ends: pa.Array, weight: np.ndarray, rounds: int = ROUNDS,
                damping: float = DAMPING, degree_out: bool = False):
    """TextRank scores of separate undirected graphs, ranked together.

    ``graph`` numbers the graph of each edge, ``ends`` has the first ends of all
    edges and then the second ones. Each edge ``{u, v}`` of weight ``w`` adds
    ``u -> v`` and ``v -> u`` (a self-loop adds ``u -> u`` twice). ``out(u)`` is the
    sum of outgoing weights, or with ``degree_out`` the number of distinct neighbours and
    every edge counting 1. Returns the graph, term and score of each vertex, by graph.
    """
    words = ends.dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    n_words = max(len(words.dictionary), 1)
    vertices, at = np.unique(np.concatenate([graph, graph]) * n_words + codes, return_inverse=True)
    owner, n = vertices // n_words, len(vertices)
    s, d = at[:len(graph)], at[len(graph):]
    if degree_out:
        loop = s == d
        a, b = np.concatenate([s, d[~loop]]), np.concatenate([d, s[~loop]])
        w = np.ones(len(a))
    else:
        a, b, w = np.concatenate([s, d]), np.concatenate([d, s]), np.concatenate([weight, weight])
    share = w / np.bincount(a, weights=w, minlength=n)[a]
    size = np.bincount(owner)[owner] if n else np.ones(0)
    r, base = 1.0 / size, (1.0 - damping) / size
    for _ in range(rounds):
        r = base + damping * np.bincount(b, weights=r[a] * share, minlength=n)
    return owner, words.dictionary.take(pa.array(vertices % n_words)), r


def _rank_lists(src: pa.ListArray, dst: pa.ListArray, weight: pa.ListArray, degree_out: bool) -> pa.StructArray:
    lengths = src.value_lengths().to_numpy()
    graph = np.repeat(np.arange(len(src)), lengths)
    owner, terms, scores = rank_graphs(graph, pa.concat_arrays([src.flatten(), dst.flatten()]),
                                       weight.flatten().to_numpy(), degree_out=degree_out)
    ends = pa.array(np.searchsorted(owner, np.arange(len(src) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, pa.array(scores))], ["terms", "scores"])


def _rank_udf(degree_out: bool, *cols):
    # Built on first use: worker processes import this module without a session.
    ship_by_value(__name__)

    def rank(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for src, dst, weight in batches:
            # Graphs are ranked together up to a size that fits the processor's cache.
            group = np.cumsum(src.value_lengths().to_numpy()) // EDGES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(src)]
            yield pa.concat_arrays([_rank_lists(*(x.slice(i, j - i) for x in (src, dst, weight)), degree_out)
                                    for i, j in zip(cuts, cuts[1:])])

    return F.arrow_udf(rank, "terms array<string>, scores array<double>").asNondeterministic()(*cols)


def textrank(edges: DataFrame, id_col: str = "id", k: int | None = 3,
             degree_out: bool = False) -> DataFrame:
    """``id, rank, term, score`` from per-text edges ``id, src, dst, weight``."""
    graphs = (edges.groupBy(id_col)
              .agg(F.collect_list("src").alias("s"), F.collect_list("dst").alias("d"),
                   F.collect_list("weight").alias("w")))
    ranked = graphs.select(id_col, _rank_udf(degree_out, "s", "d", "w").alias("r"))
    both = F.arrays_zip("r.terms", "r.scores")
    if k is None:
        return ranked.select(id_col, F.explode(both).alias("x")).select(
            id_col, F.col("x.terms").alias("term"), F.col("x.scores").alias("score"))
    # The order of ``top_k``, inside the row that has all terms of the text.
    best = F.slice(F.array_sort(F.transform(both, lambda x: F.struct(
        (-F.round(x["scores"], RANK_PLACES)).alias("order"), x["terms"].alias("term"), x["scores"].alias("score")))), 1, k)
    return ranked.select(id_col, F.posexplode(best).alias("rank", "x")).select(id_col, "rank", "x.term", "x.score")


def textrank_keywords(texts: DataFrame, stopwords: list[str], tags: DataFrame | None,
                      k: int = 3, span: int = 5, id_col: str = "id",
                      allowed=TEXTRANK_TAGS) -> DataFrame:
    return textrank(cooccurrence_graph(texts, stopwords, tags, span, id_col, allowed),
                    id_col, k)


def adjacency_graph(sentences: DataFrame, stopwords: list[str], id_col: str = "id") -> DataFrame:
    """Edges between consecutive kept words of each sentence, weight 1.

    ``sentences`` is ``id, sent, tokens``; tokens are lower-cased, stop words
    dropped and single characters kept.
    """
    low = sentences.select(id_col, "sent", F.transform("tokens", lambda t: F.lower(t)).alias("tokens"))
    low = remove_stopwords(low, stopwords)
    after = Window.partitionBy(id_col, "sent").orderBy("i")
    pairs = (low.select(id_col, "sent", F.posexplode("tokens").alias("i", "a"))
             .select(id_col, "a", F.lead("a").over(after).alias("b"))
             .where(F.col("b").isNotNull()))
    return (pairs.select(id_col, F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct().withColumn("weight", F.lit(1.0)))


def adjacency_keywords(sentences: DataFrame, stopwords: list[str], k: int = 20,
                       id_col: str = "id") -> DataFrame:
    return textrank(adjacency_graph(sentences, stopwords, id_col), id_col, k, degree_out=True)


def merge_keywords(*ranked: DataFrame, id_col: str = "id") -> DataFrame:
    """Ordered union of ranked lists ``id, rank, term``: the first list's
    terms, then the second's new ones, and so on. ``id, keywords``.

    A row without a term adds no keyword but keeps its id in the result.
    """
    parts = None
    for priority, df in enumerate(ranked):
        part = df.select(id_col, "term", F.lit(priority).alias("p"), "rank")
        parts = part if parts is None else parts.unionByName(part)
    listed = F.collect_list(F.when(F.col("term").isNotNull(), F.struct("p", "rank", "term")))
    return parts.groupBy(id_col).agg(
        F.array_distinct(F.transform(F.array_sort(listed), lambda x: x["term"])).alias("keywords"))


def prune_keywords(keywords: Column) -> Column:
    """Drop a one-character keyword contained in the keywords kept before it."""
    return F.aggregate(
        keywords, F.array().cast("array<string>"),
        lambda kept, kw: F.when(
            (F.length(kw) >= 2) | ~F.array_join(kept, "").contains(kw),
            F.concat(kept, F.array(kw))).otherwise(kept))
