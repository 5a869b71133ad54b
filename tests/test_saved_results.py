"""Jobs that build on what earlier jobs saved, and logs that only grow."""

import os
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from textmill.operators import search
from textmill.plans import qa, topics


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dictionary_is_cut_again_without_the_corpus(spark, scratch, base):
    whole = topics.topic_dictionary(spark, base, 0, 300, scratch).collect()
    again = topics.rescore_dictionary(spark, "/no/such/folder", 10, 30, scratch).collect()
    want = {r["term"]: (r["term_id"] - 10, r["cf"], r["df"]) for r in whole if 10 <= r["term_id"] < 30}
    assert {r["term"]: (r["term_id"], r["cf"], r["df"]) for r in again} == want


def test_miss_log_keeps_the_lines_of_earlier_runs(spark, scratch, base):
    misses = qa.log_unanswered(spark, base, scratch).count()
    first = spark.read.text(f"{scratch}/miss_log").count()
    qa.log_unanswered(spark, base, scratch)
    assert 0 < first == misses and spark.read.text(f"{scratch}/miss_log").count() == 2 * first


def test_saved_index_reads_only_the_buckets_of_the_terms(spark, scratch):
    """The same matches as without saving; the scan is limited to the asked buckets."""
    rows = [(k % 200, f"t{k % 37}") for k in range(900)] + [(k, "common") for k in range(200)]
    terms = spark.createDataFrame(rows, "entry_id long, term string")
    entries = spark.range(201).selectExpr("id entry_id", "'t' title", "'/a' path", "'c' content")
    index = qa.KnowledgeIndex(entries, *search.build_index(terms, entries))
    saved = qa.save_index(index, scratch)
    asked = spark.createDataFrame([(1, "t3"), (1, "common"), (2, "t5"), (2, "t6"), (3, "none"), (4, "common")], "question_id long, term string")
    matches = lambda i: sorted(tuple(r) for r in search.match_all_terms(asked, i.postings, dfs=i.dfs).select(
        "question_id", "entry_id", "term", "tf", "dl", "df", "n_terms").collect())
    assert matches(saved) == matches(index) and matches(saved)
    found, _ = search.look_up(asked.where("question_id = 2"), saved.postings, saved.dfs)
    assert found.select("term").distinct().count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ (IN|=|INSET)", plan) and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    empty = qa.save_index(qa.KnowledgeIndex(entries, *search.build_index(terms.where("false"), entries)), f"{scratch}/empty")
    assert matches(empty) == []


def test_a_long_answer_is_not_saved_for_every_question(spark, scratch):
    """Questions made up for the test that one long entry answers: its text is added when the answers are read."""
    profile = qa.TextProfile(
        tokenize=qa.latin_tokenize, stopwords=[], idf=spark.createDataFrame([("apple", 2.0)], "term string, idf double"),
        default_idf=spark.createDataFrame([(2.0,)], "median_idf double"))
    entries = spark.createDataFrame([(1, "", "", "apple:" + "bake " * 5000), (2, "", "", "pear:cut")],
                                    "entry_id long, title string, path string, content string")
    questions = spark.range(60).selectExpr("id question_id", "timestamp'2026-01-01' asked_at", "if(id < 50, 'apple', 'plum') question")
    index = qa.index_entries(entries, profile)
    found = qa.best_entries(questions, index, profile)
    assert max(len(str(r)) for r in found.collect()) < 200
    answers = qa.with_answers(found, entries).collect()
    assert {(r["question_id"], r["entry_id"], r["answer"] and len(r["answer"][0])) for r in answers} == {
        (k, 1, 25000) if k < 50 else (k, None, None) for k in range(60)} and len(answers) == 60


def test_unanswered_questions_are_the_misses(spark, base):
    answers = qa.answer_questions(spark, base)
    assert {r[0] for r in qa.unanswered_questions(spark, base).select("question_id").collect()} == {
        r[0] for r in answers.where("not answered").select("question_id").collect()}


def test_separate_vocabularies_become_separate_topics(spark):
    rows = [(k, Vectors.dense([5.0, 4.0, 3.0, 0, 0, 0] if k % 2 else [0, 0, 0, 4.0, 5.0, 3.0])) for k in range(40)]
    vectors = spark.createDataFrame(rows + [(99, Vectors.dense([0.0] * 6))], ["doc_id", "features"])
    model = topics.fit_topics(vectors, k=2, max_iter=60)
    terms = spark.createDataFrame([(k, f"t{k}") for k in range(6)], "term_id int, term string")
    top = {}
    for r in topics.describe_topics(model, terms, 3).collect():
        top.setdefault(r["topic"], set()).add(r["term"])
    assert sorted(map(sorted, top.values())) == [["t0", "t1", "t2"], ["t3", "t4", "t5"]]
    mixtures = {r["doc_id"]: r["mixture"] for r in topics.topic_mixtures(model, vectors).collect()}
    assert len(mixtures) == 40 and np.argmax(mixtures[0]) != np.argmax(mixtures[1])
    assert all(np.allclose(mixtures[k], mixtures[k % 2], atol=0.02) for k in mixtures)


def test_matrix_uses_the_dictionary_saved_before(spark, scratch, base):
    terms = [r["term"] for r in topics.topic_dictionary(spark, base, 5, 12, scratch).orderBy("term_id").collect()]
    rows = topics.export_matrix(spark, base, scratch).collect()
    cf = {r["term"]: r["cf"] for r in topics.noun_term_counts(spark, base).collect()}
    assert len(terms) == 7 and np.sum([r["counts"] for r in rows], axis=0).tolist() == [cf[t] for t in terms]
