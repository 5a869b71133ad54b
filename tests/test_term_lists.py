from textmill.operators.search import stem_terms
from textmill.plans.term_lists import resplit


def test_unknown_terms_are_split_and_tagged(spark):
    lexicon = spark.createDataFrame([("北京", 50, "ns"), ("大学", 50, "n"), ("x1", 1, "eng")], "word string, freq long, tag string")
    terms = spark.createDataFrame([("北京",), ("北京大学x1",), ("大学大学好",), ("!!",)], "term string")
    got = sorted(tuple(r) for r in resplit(terms, lexicon).collect())
    assert got == [("北京", 0, "北京", "ns"),
                   ("北京大学x1", 0, "北京", "ns"), ("北京大学x1", 1, "大学", "n"), ("北京大学x1", 2, "x1", "eng"),
                   ("大学大学好", 0, "大学", "n"), ("大学大学好", 1, "大学", "n"), ("大学大学好", 2, "好", "x")]


def test_stems_are_looked_up_once(spark):
    terms = spark.createDataFrame([(1, 0, "walks"), (1, 1, "walk"), (2, 0, "北京"), (2, 1, "walks")], "entry_id long, pos int, term string")
    stems = spark.createDataFrame([("walks", "walk"), ("walk", "wal"), ("none", None)], "term string, stem string")
    got = sorted((r["entry_id"], r["pos"], r["stem"]) for r in stem_terms(terms, stems).collect())
    assert got == [(1, 0, "walk"), (1, 1, "wal"), (2, 0, "北京"), (2, 1, "walk")]
    assert all(r["stem"] == r["term"] for r in stem_terms(terms, stems.where("false")).collect())
