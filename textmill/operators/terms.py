"""Corpus-level term statistics, tagging, scoring and ranking.

Input is a clean corpus ``(doc_id, tokens)`` partitioned by ``doc_id``. Term
frequency per document is aggregated without a shuffle; occurrence count
(``cf``) and document frequency (``df``) then come from one shuffle by term
with map-side partial aggregation, so a term present in a third of all
documents costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import broadcast_if_small, cut_lineage

NOUN_TAGS = ("n", "ni", "nz")
FORMULAS = ("documented", "smoothed", "squared")
# Scores are compared after rounding to this many decimals, so that ties
# are settled by term and not by floating-point noise.
SCORE_PLACES = 9


def corpus_totals(clean: DataFrame) -> DataFrame:
    """One row: ``n_docs`` (N) and ``n_tokens`` (W), all that the scores need."""
    return clean.agg(F.count(F.lit(1)).alias("n_docs"),
                     F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("long").alias("n_tokens"))


def corpus_stats(clean: DataFrame) -> DataFrame:
    """One row: ``n_docs`` (N), ``vocab_size`` and ``n_tokens`` (W)."""
    vocab = vocabulary(clean).agg(F.count(F.lit(1)).alias("vocab_size"))
    return corpus_totals(clean).crossJoin(vocab).select("n_docs", "vocab_size", "n_tokens")


def vocabulary(clean: DataFrame) -> DataFrame:
    """Distinct tokens over all documents, exact and case-sensitive."""
    return clean.select(F.explode("tokens").alias("term")).distinct()


def document_term_frequency(clean: DataFrame, drop_last_token: bool = False) -> DataFrame:
    """``(doc_id, term, tf)``; grouped by ``doc_id`` first, so no shuffle."""
    tokens = F.col("tokens")
    if drop_last_token:
        tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return (clean.select("doc_id", F.explode(tokens).alias("term"))
            .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def term_stats(clean: DataFrame, drop_last_token: bool = False) -> DataFrame:
    """``(term, cf, df)`` for every term of the corpus."""
    return (document_term_frequency(clean, drop_last_token)
            .groupBy("term")
            .agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df")))


def term_counts(clean: DataFrame, terms: DataFrame, drop_last_token: bool = False) -> DataFrame:
    """``(term, cf)`` for each candidate; candidates never seen get 0."""
    return document_frequency(clean, terms, drop_last_token).select("term", "cf")


def document_frequency(clean: DataFrame, terms: DataFrame,
                       drop_last_token: bool = False) -> DataFrame:
    """``(term, cf, df)`` for each candidate, zeros for unseen candidates."""
    stats = term_stats(clean, drop_last_token)
    return (terms.select("term").distinct()
            .join(stats, "term", "left")
            .select("term", F.coalesce("cf", F.lit(0)).cast("long").alias("cf"),
                    F.coalesce("df", F.lit(0)).cast("long").alias("df")))


def tag_vocabulary(vocab: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tag each term out of context with its lexicon tag, else ``x``."""
    tags = broadcast_if_small(lexicon.select("word", "tag"))
    return (vocab.join(tags, vocab["term"] == tags["word"], "left")
            .select("term", F.coalesce("tag", F.lit("x")).alias("tag")))


def filter_tags(tagged: DataFrame, tags=NOUN_TAGS) -> DataFrame:
    """Terms whose tag is exactly one of ``tags`` (nouns by default)."""
    return tagged.where(F.col("tag").isin(list(tags))).select("term", "tag").distinct()


def noun_stats(clean: DataFrame, lexicon: DataFrame, tags=NOUN_TAGS) -> DataFrame:
    """``(term, cf, df)`` of all corpus terms that ``lexicon`` tags as nouns.

    Other terms are left out before the shuffle, and one pass over the tokens
    gives candidates and counts together.
    """
    nouns = lexicon.where(F.col("tag").isin(list(tags))).select(F.col("word").alias("term"))
    return term_stats(clean).join(broadcast_if_small(nouns), "term", "left_semi")


def score_column(formula: str) -> Column:
    """The corpus score of a term from ``cf``, ``df``, ``N`` and ``W`` columns."""
    cf = F.col("cf").cast("double")
    df = F.col("df").cast("double")
    n = F.col("N").cast("double")
    if formula == "documented":
        value = cf / F.col("W").cast("double") * F.log(n / df)
    elif formula == "smoothed":
        value = cf * F.log((n + 1.0) / (df + 1.0))
    elif formula == "squared":
        value = cf * F.log((n + 1.0) / (df * df + 1.0))
    else:
        raise ValueError(f"unknown formula {formula!r}; expected one of {FORMULAS}")
    return F.when(F.col("cf") == 0, F.lit(0.0)).otherwise(value)


def score_terms(counts: DataFrame, stats: DataFrame, formula: str = "documented") -> DataFrame:
    """``(term, cf, df, score)``: one corpus-level score per candidate.

    ``counts`` has ``term, cf, df``; ``stats`` is the one-row corpus totals
    with ``n_docs`` and ``n_tokens``, joined to every candidate by broadcast.
    """
    totals = stats.select(F.col("n_docs").alias("N"), F.col("n_tokens").alias("W"))
    return (counts.crossJoin(F.broadcast(totals))
            .select("term", "cf", "df", score_column(formula).alias("score")))


def score_order(score: str = "score") -> list[Column]:
    return [F.round(F.col(score), SCORE_PLACES).desc(), F.col("term").asc()]


def count_order() -> list[Column]:
    return [F.col("cf").desc(), F.col("term").asc()]


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     kind: str = "long") -> DataFrame:
    """Add a zero-based rank over a total order without a single-task window.

    The sort is range-partitioned; each task numbers its own rows, and a
    small table of per-partition counts (one row per partition) gives every
    partition its offset.
    """
    # Row ids are materialised once, so the per-partition counts and the
    # numbered rows see the same partitions even if the sort is re-planned.
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = (F.col("_mid") / F.lit(1 << 33)).cast("long")
    counts = (sorted_df.groupBy(part.alias("_pid"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = sorted_df.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    return ranked.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast(kind).alias(name),
        *[c for c in df.columns])


def rank_terms(scored: DataFrame, order: list[Column], k: int | None = None,
               name: str = "rank") -> DataFrame:
    """Rank rows by ``order``; with ``k`` only ranks ``0..k-1`` are kept."""
    if k is None:
        return with_global_rank(scored, order, name, "int")
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("_rn"), "*").select(
        (F.col("_rn") - 1).cast("int").alias(name), *scored.columns)


def select_dictionary(scored: DataFrame, start: int = 0, stop: int = 100) -> DataFrame:
    """Zero-based, half-open rank slice ``[start, stop)`` of the score order.

    ``term_id`` restarts at 0 at ``start``. Only ``stop`` rows are kept per
    task before the final merge, so the cut stays cheap at any corpus size.
    """
    if start < 0 or stop < 0:
        raise ValueError("rank bounds must not be negative")
    cols = ["term", "cf", "df", "score"]
    if stop <= start:
        return scored.sparkSession.createDataFrame(
            [], "term_id int, term string, cf bigint, df bigint, score double")
    order = score_order()
    top = scored.select(*cols).orderBy(*order).limit(stop)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("_rn"), *cols)
    return (ranked.where(F.col("_rn") > start)
            .select((F.col("_rn") - 1 - start).cast("int").alias("term_id"), *cols))
