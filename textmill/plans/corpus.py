"""Building blocks shared by the corpus jobs: loading and cleaning.

``HanProfile`` bundles the rules of the Han-text topic job: runs are split
out of the text, Han runs are segmented with the user lexicon, then stop
words, one-character tokens and pure ASCII tokens are dropped. Case is
never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import clean as C
from textmill.operators.segment import SegmentLexicon, prepare_lexicon, segment_runs
from textmill.sources.records import read_corpus
from textmill.sources.tables import read_table
from textmill.sources.wordlists import read_lexicon, read_stopwords


@dataclass
class HanProfile:
    """Lexicon, stop set and filter settings of the Han topic job."""

    lexicon: DataFrame  # cleaned: word, freq, tag
    segmenter: SegmentLexicon
    stopwords: list[str]
    min_len: int = 2
    drop_ascii: bool = True

    @classmethod
    def from_tables(cls, lexicon: DataFrame, stopword_lines: DataFrame, **kw) -> "HanProfile":
        lex = read_lexicon(lexicon)
        return cls(lexicon=lex, segmenter=prepare_lexicon(lex),
                   stopwords=C.stopword_list(read_stopwords(stopword_lines)), **kw)

    @classmethod
    def load(cls, spark: SparkSession, base: str, **kw) -> "HanProfile":
        return cls.from_tables(read_table(spark, base, "lexicon"),
                               read_table(spark, base, "stopword_lines"), **kw)


def load_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated documents of ``<base>/corpus_docs.parquet``."""
    return read_corpus(read_table(spark, base, "corpus_docs"))


def segmented(docs: DataFrame, profile: HanProfile) -> DataFrame:
    """Full token sequence ``(doc_id, tokens)`` of every document."""
    return segment_runs(docs.select("doc_id", "text"), profile.segmenter)


def clean_tokens(seg: DataFrame, profile: HanProfile) -> DataFrame:
    """Apply the token filters; documents may end with an empty array."""
    out = C.remove_stopwords(seg, profile.stopwords)
    out = C.drop_short_tokens(out, profile.min_len)
    if profile.drop_ascii:
        out = C.drop_ascii_tokens(out)
    return out


def clean_corpus(docs: DataFrame, profile: HanProfile) -> DataFrame:
    """``(doc_id, tokens)`` for documents that keep at least one clean token."""
    return C.drop_empty_documents(clean_tokens(segmented(docs, profile), profile))


def latin_clean_corpus(docs: DataFrame, stopwords: list[str], min_len: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean tokens of Latin-script text: letter-and-digit runs, lower-cased,
    stop words and short tokens dropped, no ASCII filter, empty documents out."""
    from textmill.functions.text import WORD_PATTERN, runs

    tokens = docs.select(F.col(id_col).alias("doc_id"),
                         F.transform(runs(F.col(text_col), WORD_PATTERN),
                                     lambda t: F.lower(t)).alias("tokens"))
    out = C.drop_short_tokens(C.remove_stopwords(tokens, stopwords), min_len)
    return C.drop_empty_documents(out)
