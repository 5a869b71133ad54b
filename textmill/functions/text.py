"""Column expressions for text handling, all built from Spark SQL functions.

Every helper returns a ``Column`` so that it runs inside whole-stage code
generation next to the scan; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Han characters, or of Unicode letters and digits that are
# not Han. Everything else (punctuation, symbols, any white space) separates.
HAN_RUN = r"\p{IsHan}+"
OTHER_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
RUN_PATTERN = f"({HAN_RUN}|{OTHER_RUN})"
# Letters and digits of any script, used by the Latin profile.
WORD_PATTERN = r"([\p{L}\p{N}]+)"
IS_HAN = r"^\p{IsHan}+$"
ASCII_ALNUM_ONLY = r"^[A-Za-z0-9]+$"
# Leading or trailing Unicode white space (space, tab, CR, LF, U+3000, ...).
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
# Sentence ends for the adjacency keyword extractor, plus line breaks.
SENTENCE_BREAK = r"[?!;？！。；…\r\n]+"
# Runs plus sentence breaks as runs of their own, so one tokenisation serves
# both whole-text and per-sentence keyword extraction.
RUN_OR_BREAK_PATTERN = f"({HAN_RUN}|{OTHER_RUN}|{SENTENCE_BREAK})"
WORD_OR_BREAK_PATTERN = f"([\\p{{L}}\\p{{N}}]+|{SENTENCE_BREAK})"
IS_BREAK = f"^{SENTENCE_BREAK}$"


def drop_breaks(tokens: Column) -> Column:
    """Tokens without the sentence-break runs."""
    return F.filter(tokens, lambda t: ~t.rlike(IS_BREAK))


def split_at_breaks(tokens: Column) -> Column:
    """Array of per-sentence token arrays; breaks separate sentences."""
    joined = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(IS_BREAK), F.lit("\u0002"))
                                      .otherwise(t)), "\u0001")
    sentences = F.split(joined, "\u0001?\u0002(\u0001\u0002)*\u0001?", -1)
    return F.transform(sentences, lambda s: F.filter(F.split(s, "\u0001", -1),
                                                     lambda t: F.length(t) > 0))


def strip_unicode_ws(col: Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def drop_unicode_ws(col: Column) -> Column:
    """Remove all Unicode white space."""
    return F.regexp_replace(col, r"(?U)\s+", "")


def runs(text: Column, pattern: str = RUN_PATTERN) -> Column:
    """Array of the runs matched by ``pattern`` in text order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)


def keep_min_length(tokens: Column, min_len: int = 2) -> Column:
    """Tokens of at least ``min_len`` code points, order and repeats kept."""
    return F.filter(tokens, lambda t: F.length(t) >= min_len)


def drop_ascii_alnum(tokens: Column) -> Column:
    """Drop tokens made only of ASCII letters and digits."""
    return F.filter(tokens, lambda t: ~t.rlike(ASCII_ALNUM_ONLY))


# Two code points that no valid text has, standing for a real U+FFFD while bytes are repaired.
KEPT_REPLACEMENT = "\ufdd0\ufdd1"


def decode_utf8_lenient(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping every invalid byte sequence; a valid U+FFFD stays."""
    marked = F.replace(raw.cast("string"), F.lit("\ufffd"), F.lit(KEPT_REPLACEMENT))
    repaired = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    return F.replace(repaired, F.lit(KEPT_REPLACEMENT), F.lit("\ufffd"))
