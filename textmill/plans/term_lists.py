"""Bringing term lists made elsewhere in line with the user lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.segment import prepare_lexicon, segment_runs
from textmill.session import broadcast_if_small
from textmill.sources.tables import read_table
from textmill.sources.wordlists import read_lexicon


def resplit(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``term, pos, piece, tag`` for ``terms`` (``term``, distinct) under a lexicon (``word, freq, tag``).

    A lexicon word stays whole; any other term is split like running text. A
    piece that the lexicon lacks is tagged ``x``.
    """
    tags = broadcast_if_small(lexicon.select(F.col("word").alias("piece"), "tag"))
    known = terms.join(tags, F.col("term") == F.col("piece"), "left_semi").select(
        "term", F.lit(0).alias("pos"), F.col("term").alias("piece"))
    unknown = terms.join(tags, F.col("term") == F.col("piece"), "left_anti")
    split = segment_runs(unknown.select("term", F.col("term").alias("text")), prepare_lexicon(lexicon), "term").select(
        "term", F.posexplode("tokens").alias("pos", "piece"))
    return known.unionAll(split).join(tags, "piece", "left").select(
        "term", "pos", "piece", F.coalesce("tag", F.lit("x")).alias("tag"))


def resplit_unknown_terms(spark: SparkSession, base: str) -> DataFrame:
    """The terms of the background IDF table, split where the lexicon does not know them, and tagged."""
    return resplit(read_table(spark, base, "background_idf").select("term"), read_lexicon(read_table(spark, base, "lexicon")))
