"""Readers against their reference SQL on the sf0.01 tables."""

import os

import duckdb
import pytest

from textmill.plans import topics
from textmill.plans.qa import read_questions_job
from textmill.sources import records, wordlists

CASES = {
    "read_corpus": (topics.read_corpus, records.READ_CORPUS_SQL),
    "read_questions": (read_questions_job, records.READ_QUESTIONS_SQL),
    "read_stopwords": (topics.read_stopwords, wordlists.READ_STOPWORDS_SQL),
    "merge_stopwords": (topics.merge_stopwords, wordlists.MERGE_STOPWORDS_SQL),
    "read_lexicon": (topics.read_lexicon, wordlists.READ_LEXICON_SQL),
}


def _rows(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    query, sql = CASES[name]
    got = query(spark, base)
    con = duckdb.connect()
    for table in ("corpus_docs", "questions", "stopword_lines", "lexicon"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    cols = ", ".join(got.columns)
    expected = con.sql(f"SELECT {cols} FROM ({sql})").fetchall()
    assert _rows(got.collect()) == _rows(expected)
