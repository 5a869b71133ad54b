"""Index, conjunctive matching, BM25 and answers on four worked entries."""

import pytest
from pyspark.sql import functions as F

from textmill.operators import search as S
from textmill.plans import qa
from textmill.plans.qa import TEXT, latin_tokenize, question_texts
from textmill.sources.knowledge_base import answer_fields

ENTRIES = [(1, "panda food:bamboo shoots"), (2, "panda home:sichuan forest:china"),
           (3, "tiger food:deer"), (4, "panda facts")]


@pytest.fixture(scope="module")
def index(spark):
    entries = spark.createDataFrame(ENTRIES, "entry_id long, content string")
    terms = S.search_terms(latin_tokenize(entries, ["entry_id"], "content"), ["entry_id"], [])
    return entries, *S.build_index(terms, entries)


def ask(spark, index, questions):
    entries, postings, stats = index
    rows = [(q, t) for q, ts in questions.items() for t in ts]
    query = spark.createDataFrame(rows, "question_id long, term string")
    return S.bm25(S.match_all_terms(query, postings), stats)


def test_postings_law(index):
    _, postings, stats = index
    per_entry = postings.groupBy("entry_id").agg(F.sum("tf").alias("s"), F.first("dl").alias("dl"))
    assert all(r["s"] == r["dl"] for r in per_entry.collect())
    row = stats.first()
    assert (row["n_entries"], row["avgdl"]) == (4, 3.5)


def test_bm25_and_best_hit(spark, index):
    got = {(r["question_id"], r["entry_id"]): r["score"] for r in
           ask(spark, index, {1: ["panda", "food"], 2: ["panda", "home"], 3: ["panda"],
                              4: ["panda", "deer"]}).collect()}
    assert got == pytest.approx({(1, 1): 2.161368, (2, 2): 2.291407, (3, 4): 1.212598,
                                 (3, 1): 0.944785, (3, 2): 0.850829}, abs=1e-6)
    entries = index[0].withColumn("title", F.lit("t")).withColumn("path", F.lit("/a"))
    scores = ask(spark, index, {3: ["panda"]})
    best = S.top_hits(scores, entries, 1).first()
    assert (best["entry_id"], best["rank"]) == (4, 0)


def test_answer_fields(spark):
    df = spark.createDataFrame([("ab cd:ef gh:ij",), ("ab::c",), ("none",), ("x：y",), ("a:b\r",)],
                               "content string")
    got = [r[0] for r in df.select(answer_fields(F.col("content"))).collect()]
    assert got == [["ef gh", "ij"], ["", "c"], [], [], ["b\r"]]


def test_han_sub_words_follow_their_word(spark):
    tokens = spark.createDataFrame([(1, ["研究生命", "研究生", "AB", "x", "的"])],
                                   "entry_id long, tokens array<string>")
    lexicon = spark.createDataFrame([("研究",), ("研究生",), ("生命",), ("究生",)], "word string")
    got = [r["term"] for r in S.search_terms(tokens, ["entry_id"], ["的"], lexicon)
           .orderBy("pos").collect()]
    assert got == ["研究生命", "研究", "究生", "生命", "研究生",
                   "研究生", "研究", "究生", "ab"]


def test_matches_leave_the_tasks_as_lists(spark):
    """Questions and entries that share common terms: a few lists for each set of terms, not a row for each pair."""
    entries = spark.range(400).selectExpr("id entry_id")
    terms = entries.selectExpr("entry_id", "explode(array('common', 'usual', concat('t', entry_id % 4))) term")
    postings, stats = S.build_index(terms, entries)
    asked = spark.range(300).selectExpr("id question_id", "explode(array('common', concat('t', id % 5))) term")
    lists = S.match_lists(asked, postings, stats).select("question_id", "n_terms", "found").collect()
    pairs = {(r["question_id"], f["entry_id"]) for r in lists for f in r["found"]}
    assert pairs == {(q, e) for q in range(300) for e in range(400) if q % 5 == e % 4}
    assert len(lists) < len(pairs) / 10 and {r["n_terms"] for r in lists} == {2}
    best = S.best_matches(asked, postings, stats, 2).collect()
    assert {(r["question_id"], r["entry_id"]) for r in best} == {(q, q % 5 + d) for q in range(300) for d in (0, 4) if q % 5 < 4}


def test_keys_of_texts_are_short(spark):
    """Every shuffle of keyword work carries them."""
    questions = spark.createDataFrame([("panda",), ("Panda",), ("panda",), ("",), (None,)], "question string")
    keys = [bytes(r[TEXT]) for r in question_texts(questions).collect()]
    assert len(keys) == len(set(keys)) == 3 and {len(k) for k in keys} == {16}


def test_sets_with_a_term_of_no_entry_are_left_out(spark):
    sets = spark.createDataFrame([(b"a", ["x", "y"]), (b"a", ["x", "y"]), (b"b", ["x", "z"])], "set_key binary, held array<string>")
    numbers = spark.createDataFrame([("x", 5), ("y", 7)], "term string, number long")
    found = {every: sorted((bytes(r[0]), sorted(r[1])) for r in S.number_terms(sets, numbers, every).collect()) for every in (True, False)}
    assert found == {True: [(b"a", [5, 7])], False: [(b"a", [5, 7]), (b"b", [-1, 5])]}


def test_repeated_entries_count_each_time(spark):
    terms = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "entry_id long, term string")
    _, stats = S.build_index(terms, spark.createDataFrame([(1,), (1,), (2,), (3,)], "entry_id long"))
    assert tuple(stats.first()) == (4, 5 / 4)


def test_copies_of_questions_are_looked_for_once(spark, data_root, scratch):
    _, _, questions = qa._index_and_questions(spark, f"{data_root}/odd", scratch)
    assert "Exchange" not in questions._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, questions.collect())) == sorted(map(str, qa.load_questions(spark, f"{data_root}/odd").collect()))
