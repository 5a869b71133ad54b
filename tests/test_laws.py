"""Laws of the whole jobs on the small tables with nulls and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from textmill.operators import terms as T
from textmill.plans import qa, topics


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_topic_laws(spark, odd, scratch):
    clean, profile = topics.load_clean(spark, odd)
    stats = T.corpus_stats(clean).first()
    n, w = stats["n_docs"], stats["n_tokens"]
    counts = topics.noun_counts(clean, profile)
    dfs = T.document_frequency(clean, topics.noun_candidates(clean, profile))
    rows = dfs.collect()
    assert all(1 <= r["df"] <= min(r["cf"], n) for r in rows)
    assert sum(r["cf"] for r in rows) <= w
    assert counts.count() == len(rows)
    dictionary = topics.topic_dictionary(spark, odd, out_dir=scratch)
    sparse = topics.prepare_topics(spark, odd, out_dir=f"{scratch}/prep")
    per_term = {r["term_id"]: (r["s"], r["n"]) for r in
                sparse.groupBy("term_id").agg(F.sum("tf").alias("s"), F.count("*").alias("n")).collect()}
    for r in dictionary.collect():
        assert per_term.get(r["term_id"], (0, 0)) == (r["cf"], r["df"])
    dense = spark.read.text(f"{scratch}/prep/matrix")
    assert dense.count() == n
    assert dense.select(F.size(F.split("value", " "))).distinct().collect()[0][0] == dictionary.count()


def test_adjacent_slices_concatenate(spark, odd):
    clean, profile = topics.load_clean(spark, odd)
    scored = topics.scored_candidates(clean, profile)
    whole = [r["term"] for r in T.select_dictionary(scored, 0, 40).orderBy("term_id").collect()]
    left = [r["term"] for r in T.select_dictionary(scored, 0, 15).orderBy("term_id").collect()]
    right = [r["term"] for r in T.select_dictionary(scored, 15, 40).orderBy("term_id").collect()]
    assert left + right == whole


def test_answers_partition_questions(spark, odd, scratch):
    answers = qa.answer_questions(spark, odd, out_dir=scratch)
    rows = answers.collect()
    ids = [r["question_id"] for r in rows]
    assert len(ids) == len(set(ids)) == qa.load_questions(spark, odd).count()
    for r in rows:
        assert r["answered"] == (r["entry_id"] is not None) == (r["score"] is not None)
    misses = spark.read.text(f"{scratch}/miss_log").count()
    assert misses == sum(1 for r in rows if not r["answered"])
