"""Results stay whole under a hot key and do not depend on partitioning."""

import datetime as dt
import os

from textmill.plans import qa
from textmill.plans.topics import load_clean, scored_candidates
from textmill.operators import terms as T

ENTRIES = [(1, "l1", "/a", "panda food:bamboo"), (2, "l2", "/a", "tiger food:deer")]


def test_hot_question_answers_every_id(spark):
    entries = spark.createDataFrame(ENTRIES, "entry_id long, title string, path string, content string")
    idf = spark.createDataFrame([("panda", 1.0), ("food", 2.0)], "term string, idf double")
    profile = qa.TextProfile(tokenize=qa.latin_tokenize, stopwords=[], idf=idf,
                             default_idf=spark.createDataFrame([(1.0,)], "median_idf double"))
    index = qa.index_entries(entries, profile)
    t0 = dt.datetime(2026, 1, 1)
    # Made-up questions: one text asked by a third of all ids.
    texts = ["panda food", "tiger deer", "deer tiger food?"]
    rows = [(i, t0, texts[i % 3]) for i in range(3000)]
    questions = spark.createDataFrame(rows, "question_id long, asked_at timestamp, question string")
    answers = qa.answer(questions.repartition(7), index, profile)
    got = {r["question_id"]: r["entry_id"] for r in answers.collect()}
    assert len(got) == 3000
    assert all(got[i] == 1 for i in range(0, 3000, 3))
    assert all(got[i] == 2 for i in range(3000) if i % 3)


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    clean, profile = load_clean(spark, base)
    one = sorted(tuple(r) for r in scored_candidates(clean.repartition(1), profile).collect())
    many = sorted(tuple(r) for r in scored_candidates(clean.repartition(13), profile).collect())
    assert one == many
    ranked = T.with_global_rank(scored_candidates(clean.repartition(5), profile), T.score_order())
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(len(one)))
