"""Reading the line-per-entry knowledge base as searchable entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import decode_utf8_lenient


def read_knowledge_base(kb_lines: DataFrame) -> DataFrame:
    """One entry per line: ``entry_id``, stored ``title``/``path`` and ``content``.

    ``content`` is the raw line decoded as UTF-8 with invalid byte sequences
    dropped and nothing else changed (trailing CR, leading spaces and inner
    colons stay). Empty lines are entries with empty content.
    """
    return kb_lines.select(
        F.col("line_id").alias("entry_id"),
        F.concat(F.lit("line"), F.col("line_id").cast("string")).alias("title"),
        F.lit("/a").alias("path"),
        decode_utf8_lenient(F.col("raw")).alias("content"),
    )


def extract_answer(entries: DataFrame, sep: str = ":") -> DataFrame:
    """Every field after the first ``sep`` of each entry's content.

    Fields are kept untrimmed and empty ones included; content without the
    separator gives an empty array.
    """
    return entries.select("entry_id", answer_fields(F.col("content"), sep).alias("answer"))


def answer_fields(content, sep: str = ":"):
    import re
    parts = F.split(content, re.escape(sep), -1)
    return F.when(F.size(parts) <= 1, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 2, F.size(parts) - 1))
