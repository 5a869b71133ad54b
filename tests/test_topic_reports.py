import datetime
import math

import pytest

from pyspark.ml.linalg import Vectors

from textmill.plans import topic_reports


def test_coherence_by_hand(spark):
    docs = [[2, 1, 0], [1, 0, 0], [0, 4, 1], [0, 0, 0]]
    vectors = spark.createDataFrame([(k, Vectors.dense(d)) for k, d in enumerate(docs)], ["doc_id", "features"])
    topics = [(2, 0, ["a", "b"], [0, 1]), (2, 1, ["a", "c"], [0, 2]), (3, 0, ["b"], [1])]
    rows = topic_reports.coherence(spark.createDataFrame(topics, "k int, topic int, terms array<string>, ids array<int>"), vectors)
    got = {(r["k"], r["topic"]): r for r in rows.collect()}
    # Two documents hold a; one of them also holds b, none c.
    assert got[2, 0]["coherence"] == pytest.approx(0.0)
    assert got[2, 1]["coherence"] == pytest.approx(math.log(1 / 2))
    assert got[2, 0]["model_coherence"] == got[2, 1]["model_coherence"] == pytest.approx(math.log(1 / 2) / 2)
    assert got[3, 0]["coherence"] is None


def test_monthly_shares(spark):
    mixtures = spark.createDataFrame([(1, [0.9, 0.1]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "doc_id long, mixture array<double>")
    times = [datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 31, 23, 59), datetime.datetime(2024, 2, 1), datetime.datetime(2024, 3, 1)]
    fetched = spark.createDataFrame([(k + 1, t) for k, t in enumerate(times)], "doc_id long, fetched_at timestamp_ntz")
    got = {(r["month"].month, r["topic"]): (r["n_docs"], round(r["share"], 9)) for r in topic_reports.monthly_shares(mixtures, fetched).collect()}
    assert got == {(1, 0): (2, 0.7), (1, 1): (2, 0.3), (2, 0): (1, 0.0), (2, 1): (1, 1.0)}
