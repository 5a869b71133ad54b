"""Topic dictionary and question answering for Latin-script texts.

``documents`` and ``conversations`` carry no part-of-speech tags, stop list or
knowledge base. These jobs use a fixed stop list, tags by word ending, and
pairs of user and assistant turns instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.plans import qa
from textmill.plans.corpus import latin_clean_corpus
from textmill.plans.topics import dictionary_from_tokens
from textmill.sources.tables import read_table

# Stop list of the Latin profile: English, German, French and Spanish words.
LATIN_STOPWORDS = """
the of and to in is that it for was on with be by as this are at from
der die und den von zu das mit sich auf des für ist nicht dem im ein als eine
de la le et les en un du une que pour est qui par dans sur au pas avec
el los se del las por no con su una es para al lo
""".split()

# Stand-in noun tags by word ending: tion, ción, ung, ment are n; heit is ni; keit is nz.
SUFFIX_TAGS = [("tion", "n"), ("ción", "n"), ("ung", "n"), ("ment", "n"),
               ("heit", "ni"), ("keit", "nz")]


def suffix_tags(vocab: DataFrame) -> DataFrame:
    """``word, tag`` for every term of ``vocab`` (``term``) by its ending, else ``x``."""
    tag = F.lit("x")
    for suffix, value in reversed(SUFFIX_TAGS):
        tag = F.when(F.col("term").endswith(suffix), F.lit(value)).otherwise(tag)
    return vocab.select(F.col("term").alias("word"), tag.alias("tag"))


def latin_topic_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    clean = latin_clean_corpus(docs, LATIN_STOPWORDS)
    vocab = clean.select(F.explode("tokens").alias("term")).distinct()
    return dictionary_from_tokens(clean, suffix_tags(vocab))


def conversation_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Knowledge-base entries and questions made from conversation turns.

    Of several rows for one turn, the one with the smallest role and text counts.
    """
    turns = (read_table(spark, sf_dir, "conversations")
             .groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias("first"))
             .select("conv_id", "turn", "first.role", "first.text"))
    user = turns.where(F.col("role") == "user")
    reply = turns.where(F.col("role") == "assistant").select(
        "conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("reply"))
    key = (F.col("conv_id") * 10000 + F.col("turn")).cast("long")
    entries = user.join(reply, ["conv_id", "turn"]).select(
        key.alias("entry_id"), F.concat(F.lit("line"), key.cast("string")).alias("title"),
        F.lit("/a").alias("path"),
        F.concat(F.coalesce("text", F.lit("")), F.lit(":"), F.coalesce("reply", F.lit("")))
        .alias("content"))
    questions = user.select(key.alias("question_id"),
                            F.lit(None).cast("timestamp").alias("asked_at"),
                            F.col("text").alias("question"))
    return entries, questions


def conversation_kb_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries, questions = conversation_tables(spark, sf_dir)
    # IDF over all user turns, repeated texts and empty turns included.
    tokens = qa.latin_tokenize(questions, ["question_id"], "question")
    idf = qa.corpus_idf(tokens, "question_id")
    from textmill.sources.wordlists import median_idf
    profile = qa.TextProfile(tokenize=qa.latin_tokenize, stopwords=LATIN_STOPWORDS,
                             idf=idf, default_idf=median_idf(idf))
    index = qa.index_entries(entries, profile)
    return qa.answer(questions, index, profile).select(
        "question_id", "entry_id", "score", "answer", "answered")


_STOP_VALUES = ", ".join("('" + w + "')" for w in LATIN_STOPWORDS)

# Reference SQL (DuckDB) of latin_topic_dictionary.
LATIN_TOPIC_DICTIONARY_SQL = f"""
WITH stop(term) AS (VALUES {_STOP_VALUES}),
raw AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'))) AS term
  FROM documents),
tok AS (
  SELECT doc_id, term FROM raw
  WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop)),
totals AS (SELECT count(DISTINCT doc_id) AS n, count(*) AS w FROM tok),
stats AS (SELECT term, count(*) AS cf, count(DISTINCT doc_id) AS df FROM tok GROUP BY term),
cand AS (
  SELECT * FROM stats
  WHERE suffix(term, 'tion') OR suffix(term, 'ción') OR suffix(term, 'ung')
     OR suffix(term, 'ment') OR suffix(term, 'heit') OR suffix(term, 'keit')),
scored AS (
  SELECT term, cf, df, (cf::DOUBLE / w) * ln(n::DOUBLE / df) AS score FROM cand, totals)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, term) - 1)::INTEGER AS term_id,
       term, cf, df, score
FROM scored
ORDER BY round(score, 9) DESC, term
LIMIT 300
"""
