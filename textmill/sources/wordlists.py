"""Readers for the small word lists the jobs take as arguments.

Stop lists and the user lexicon are fixed-size tables, read as lines or
entries and cleaned of stray white space; background IDF is already clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.text import strip_unicode_ws


def clean_stop_entries(stopword_lines: DataFrame) -> DataFrame:
    """``(list_name, term)`` with edge white space removed and blanks dropped."""
    return (stopword_lines
            .select("list_name", strip_unicode_ws(F.col("entry")).alias("term"))
            .where(F.length("term") > 0))


def read_stopwords(stopword_lines: DataFrame) -> DataFrame:
    """The stop set: one row per distinct cleaned entry over all lists.

    Matching against it is exact and case-sensitive.
    """
    return clean_stop_entries(stopword_lines).select("term").distinct()


def merge_stopwords(stopword_lines: DataFrame) -> DataFrame:
    """Union of all stop lists, with the sorted names of the lists holding each term."""
    return (clean_stop_entries(stopword_lines)
            .groupBy("term")
            .agg(F.array_sort(F.collect_set("list_name")).alias("lists")))


def read_stopword_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read stop lists from text files, one entry per line, as ``stopword_lines``.

    ``paths`` maps a list name to its file. Line numbers are exact even when
    a file is split across several tasks.
    """
    from textmill.sources.text_files import read_numbered_lines

    frames = [read_numbered_lines(spark, path)
              .select(F.lit(name).alias("list_name"),
                      (F.col("line_no") + 1).alias("line_no"),
                      F.col("line").alias("entry"))
              for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_lexicon(lexicon: DataFrame) -> DataFrame:
    """One entry per trimmed word: largest known frequency (else 1) and the
    smallest tag by code point (else ``x``). Case is kept."""
    return (lexicon
            .select(strip_unicode_ws(F.col("word")).alias("word"), "freq", "tag")
            .where(F.length("word") > 0)
            .groupBy("word")
            .agg(F.coalesce(F.max("freq"), F.lit(1)).cast("long").alias("freq"),
                 F.coalesce(F.min("tag"), F.lit("x")).alias("tag")))


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A user lexicon from a text file of ``word freq tag`` lines, as ``read_lexicon`` gives it.

    Fields are separated by spaces; ``freq`` and ``tag`` may be missing. A last
    field of letters a-z is the tag, a number before it the frequency, and the
    rest the word, which may hold spaces. Blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(strip_unicode_ws(F.col("value")).alias("line"))
    last = lambda column, kind: F.regexp_extract(column, rf"(?s)^.* ({kind}+)$", 1)
    tagged = lines.where("line <> ''").withColumn("tag", F.nullif(last("line", "[a-z]"), F.lit("")))
    rest = F.when(F.col("tag").isNull(), F.col("line")).otherwise(F.regexp_replace("line", " [a-z]+$", ""))
    counted = tagged.withColumn("rest", rest).withColumn("freq", last("rest", "[0-9]").try_cast("long"))
    word = F.when(F.col("freq").isNull(), F.col("rest")).otherwise(F.regexp_replace("rest", " [0-9]+$", ""))
    return read_lexicon(counted.select(word.alias("word"), "freq", "tag"))


def median_idf(background_idf: DataFrame) -> DataFrame:
    """One row: the median IDF, the upper middle value for an even count.

    The IDF table has a fixed size, so ranking it in one ordered window is
    bounded work.
    """
    ranked = background_idf.select(
        "idf",
        F.row_number().over(Window.orderBy("idf")).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    return ranked.where(F.col("rn") == F.floor(F.col("n") / 2) + 1).select(
        F.col("idf").alias("median_idf"))


# Reference SQL (DuckDB, tables as views under their names). Unicode white
# space is tab, LF, VT, FF, CR, U+0085 and the separator categories.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

READ_STOPWORDS_SQL = f"""
SELECT DISTINCT term FROM (
  SELECT regexp_replace(entry, '^{_WS}+|{_WS}+$', '', 'g') AS term FROM stopword_lines)
WHERE term <> ''
"""

MERGE_STOPWORDS_SQL = f"""
SELECT term, list(DISTINCT list_name ORDER BY list_name) AS lists FROM (
  SELECT list_name, regexp_replace(entry, '^{_WS}+|{_WS}+$', '', 'g') AS term
  FROM stopword_lines)
WHERE term <> ''
GROUP BY term
"""

READ_LEXICON_SQL = f"""
SELECT word, coalesce(max(freq), 1) AS freq, coalesce(min(tag), 'x') AS tag FROM (
  SELECT regexp_replace(word, '^{_WS}+|{_WS}+$', '', 'g') AS word, freq, tag FROM lexicon)
WHERE word <> ''
GROUP BY word
"""
