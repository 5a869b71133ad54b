"""Readers on hand-made rows, including redelivered and conflicting copies."""

import pytest
from pyspark.errors import PySparkException

from textmill.sources.knowledge_base import read_knowledge_base
from textmill.sources.records import read_corpus
from textmill.sources.wordlists import median_idf, merge_stopwords, read_lexicon, read_stopwords

CORPUS_SCHEMA = "doc_id long, board string, fetched_at timestamp, text string"


def test_corpus_copies_collapse_and_null_text_is_empty(spark):
    rows = [(1, "b", None, "  a\r\n"), (1, "b", None, "  a\r\n"), (2, None, None, None)]
    got = {r["doc_id"]: r["text"] for r in read_corpus(spark.createDataFrame(rows, CORPUS_SCHEMA))
           .collect()}
    assert got == {1: "  a\r\n", 2: ""}


def test_conflicting_copies_are_rejected_by_key(spark):
    rows = [(7, "b", None, "one"), (7, "b", None, "two")]
    with pytest.raises(PySparkException, match="doc_id 7"):
        read_corpus(spark.createDataFrame(rows, CORPUS_SCHEMA)).collect()


def test_stop_entries_are_stripped_of_unicode_space(spark):
    lines = spark.createDataFrame(
        [("zh", 1, "  甲\r"), ("zh", 2, "乙　"), ("zh", 3, "\r"), ("zh", 4, ""),
         ("en", 1, "ABC"), ("en", 2, "abc "), ("zh", 5, "甲"), ("zh", 6, ","), ("en", 3, "甲\t")],
        "list_name string, line_no long, entry string")
    assert sorted(r["term"] for r in read_stopwords(lines).collect()) == [",", "ABC", "abc", "乙", "甲"]
    merged = {r["term"]: r["lists"] for r in merge_stopwords(lines).collect()}
    assert merged["甲"] == ["en", "zh"] and merged["ABC"] == ["en"]


def test_lexicon_entries(spark):
    rows = [("甲乙", 5, "n"), (" 甲乙　", 9, "v"), ("丙", None, None), ("丁", None, "nz"),
            ("\t", 3, "n")]
    lex = spark.createDataFrame(rows, "word string, freq long, tag string")
    got = {r["word"]: (r["freq"], r["tag"]) for r in read_lexicon(lex).collect()}
    assert got == {"甲乙": (9, "n"), "丙": (1, "x"), "丁": (1, "nz")}


def test_median_idf_takes_upper_middle(spark):
    idf = spark.createDataFrame([("a", 1.0), ("b", 4.0), ("c", 2.0), ("d", 3.0)], "term string, idf double")
    assert median_idf(idf).first()["median_idf"] == 3.0


def test_knowledge_base_decoding(spark):
    # Made-up lines for the test: one has invalid UTF-8 bytes, one ends in CR.
    raw = [(1, bytearray("问:答".encode()) + bytearray(b"\xff")), (2, bytearray(b" a:b\r")),
           (3, bytearray(b""))]
    kb = spark.createDataFrame(raw, "line_id long, raw binary")
    got = {r["entry_id"]: (r["title"], r["path"], r["content"])
           for r in read_knowledge_base(kb).collect()}
    assert got == {1: ("line1", "/a", "问:答"), 2: ("line2", "/a", " a:b\r"), 3: ("line3", "/a", "")}
