"""Readers for keyed record tables delivered at least once.

Crawled documents and questions can be redelivered: the same key arrives
again with identical values. Readers keep one row per key and fail loudly if
two rows of one key disagree, since that would be a real conflict rather
than a redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_fingerprint(cols: list[str]) -> Column:
    # Null flags keep (null, "") and ("", null) apart in the hash.
    parts = []
    for c in cols:
        parts.extend([F.col(c), F.col(c).isNull()])
    return F.xxhash64(*parts)


def dedupe_copies(df: DataFrame, key: str, entity: str) -> DataFrame:
    """One row per ``key``; raise naming the key if its rows differ.

    A single aggregation does both: map-side partial aggregation removes
    copies delivered close together before the shuffle, and the conflict
    test is evaluated lazily inside the same job via ``raise_error``.
    """
    value_cols = [c for c in df.columns if c != key]
    fp = _row_fingerprint(value_cols)
    grouped = df.groupBy(key).agg(
        F.any_value(F.struct(*[F.col(c) for c in value_cols])).alias("_row"),
        F.min(fp).alias("_fp_min"),
        F.max(fp).alias("_fp_max"),
    )
    conflict = F.col("_fp_min") != F.col("_fp_max")
    message = F.concat(F.lit(f"conflicting rows for {entity} {key} "),
                       F.col(key).cast("string"))
    checked = []
    for c in value_cols:
        value = F.col("_row")[c]
        checked.append(F.when(conflict, F.raise_error(message)).otherwise(value).alias(c))
    return grouped.select(F.col(key), *checked)


def read_corpus(corpus_docs: DataFrame) -> DataFrame:
    """One row per distinct ``doc_id``; null text becomes the empty string.

    Text is otherwise unchanged: no trimming, no case change, newlines kept.
    """
    docs = dedupe_copies(corpus_docs.select("doc_id", "board", "fetched_at", "text"),
                         "doc_id", "document")
    return docs.select("doc_id", "board", "fetched_at",
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def read_questions(questions: DataFrame) -> DataFrame:
    """One row per distinct ``question_id``, all columns copied unchanged."""
    cols = ["question_id", "session_id", "asked_at", "received_at", "question"]
    return dedupe_copies(questions.select(*cols), "question_id", "question").select(*cols)


# Reference SQL (DuckDB, tables as views under their names) of the readers.
READ_CORPUS_SQL = """
SELECT DISTINCT doc_id, board, fetched_at, coalesce(text, '') AS text
FROM corpus_docs
"""

READ_QUESTIONS_SQL = """
SELECT DISTINCT question_id, session_id, asked_at, received_at, question
FROM questions
"""
