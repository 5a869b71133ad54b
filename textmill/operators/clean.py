"""Token filters of the topic job and the clean-corpus step.

All filters work on each document's token array in place (order and repeats
of the kept tokens stay), so they are narrow and commute.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import drop_ascii_alnum, keep_min_length

# Largest stop set accepted for shipping to every task.
MAX_STOPWORDS = 1_000_000


def stopword_list(stopwords: DataFrame) -> list[str]:
    """The stop set as a list, checked against ``MAX_STOPWORDS``."""
    rows = stopwords.select("term").limit(MAX_STOPWORDS + 1).collect()
    if len(rows) > MAX_STOPWORDS:
        raise ValueError(f"stop set larger than {MAX_STOPWORDS} entries")
    return [r["term"] for r in rows]


def remove_stopwords(docs: DataFrame, stopwords: list[str] | DataFrame,
                     col: str = "tokens") -> DataFrame:
    """Drop tokens equal to a stop entry: exact, case-sensitive, no normalising.

    Uses Spark ML's ``StopWordsRemover``, a hash-set lookup per token that
    runs in the JVM next to the other array filters.
    """
    words = stopword_list(stopwords) if isinstance(stopwords, DataFrame) else list(stopwords)
    remover = StopWordsRemover(inputCol=col, outputCol="_kept", stopWords=words,
                               caseSensitive=True)
    out = remover.transform(docs.withColumn(col, F.coalesce(F.col(col),
                                                            F.array().cast("array<string>"))))
    return out.drop(col).withColumnRenamed("_kept", col).select(*docs.columns)


def drop_short_tokens(docs: DataFrame, min_len: int = 2, col: str = "tokens") -> DataFrame:
    """Keep tokens of at least ``min_len`` code points; white space never is a token."""
    return docs.withColumn(col, keep_min_length(
        F.filter(col, lambda t: ~t.rlike(r"^(?U)\s*$")), min_len))


def drop_ascii_tokens(docs: DataFrame, col: str = "tokens") -> DataFrame:
    """Drop tokens made only of ASCII letters and digits (``café`` stays)."""
    return docs.withColumn(col, drop_ascii_alnum(F.col(col)))


def drop_empty_documents(docs: DataFrame, col: str = "tokens") -> DataFrame:
    """Remove documents with no token left; they do not count as documents."""
    return docs.where(F.size(col) > 0)
