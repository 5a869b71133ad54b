"""Keywords of every document of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import keywords as K
from textmill.operators import terms as T
from textmill.operators.segment import segment_runs
from textmill.plans.corpus import HanProfile, clean_corpus, load_corpus
from textmill.session import deal_tokens, save_rows


# A task counts, weighs and sorts the terms of its documents in one go, so it gets fewer tokens than others.
TOKENS_PER_TASK = 125_000


def document_keywords_tfidf(clean: DataFrame, k: int = 3) -> DataFrame:
    """``doc_id, rank, term, weight``: top terms by ``tf / len * ln(N / df)``
    with IDF from the corpus itself.

    ``clean`` is saved. Its token lists are dealt out by document, so that the terms of a
    document are counted and ranked where they lie. IDF is saved, since its size is
    looked at before it is used.
    """
    dealt = deal_tokens(clean, "doc_id", TOKENS_PER_TASK)
    stats = T.term_stats(dealt)
    n = clean.agg(F.count(F.lit(1)).alias("N"))
    idf = save_rows(stats.crossJoin(F.broadcast(n)).select(
        "term", F.log(F.col("N") / F.col("df")).alias("idf")))
    # Every corpus term has an IDF, so the fallback value is never used.
    no_fallback = clean.sparkSession.createDataFrame([(0.0,)], "median_idf double")
    return K.tfidf_keywords(dealt, idf, no_fallback, [], k, "doc_id")


def corpus_keywords_tfidf(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    profile = HanProfile.load(spark, base)
    clean = save_rows(clean_corpus(load_corpus(spark, base), profile))
    return document_keywords_tfidf(clean, k)


def corpus_keywords_textrank(spark: SparkSession, base: str, k: int = 3,
                             span: int = 5) -> DataFrame:
    """TextRank keywords of every document, applied to its full text as to a
    question: all tokens give positions, candidate nouns and verbs the graph.

    Token lists are dealt out by document, so that a task unfolds and sorts a
    limited number of tokens however large the corpus is."""
    profile = HanProfile.load(spark, base)
    docs = load_corpus(spark, base).select("doc_id", "text")
    tokens = deal_tokens(save_rows(segment_runs(docs, profile.segmenter)), "doc_id")
    return K.textrank_keywords(tokens, profile.stopwords, profile.lexicon.select("word", "tag"),
                               k, span, "doc_id")
