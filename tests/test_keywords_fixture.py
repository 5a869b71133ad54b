"""Keyword extractors on the worked token sequence ``aa bb cc bb dd ee``."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textmill.operators import keywords as K
from textmill.session import deal_tokens

TOKENS = ["aa", "bb", "cc", "bb", "dd", "ee"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(1, TOKENS)], "id long, tokens array<string>")


def scores(df, col):
    return {r["term"]: r[col] for r in df.collect()}


def test_tfidf(spark, texts):
    idf = spark.createDataFrame([("aa", 1.0), ("bb", 2.0), ("cc", 5.0)], "term string, idf double")
    median = spark.createDataFrame([(2.0,)], "median_idf double")
    got = K.tfidf_keywords(texts, idf, median, [], k=5)
    expected = {"aa": 1 / 6, "bb": 4 / 6, "cc": 5 / 6, "dd": 2 / 6, "ee": 2 / 6}
    assert scores(got, "weight") == pytest.approx(expected)
    top = [r["term"] for r in K.tfidf_keywords(texts, idf, median, [], k=3).orderBy("rank").collect()]
    assert top == ["cc", "bb", "dd"]


def test_textrank(texts):
    got = K.textrank(K.cooccurrence_graph(texts, [], None, span=5), k=None)
    expected = {"aa": 0.149254, "bb": 0.337926, "cc": 0.181783, "dd": 0.181783, "ee": 0.149254}
    assert scores(got, "score") == pytest.approx(expected, abs=1e-6)
    assert sum(scores(got, "score").values()) == pytest.approx(1.0)
    top = [r["term"] for r in K.textrank(K.cooccurrence_graph(texts, [], None), k=3)
           .orderBy("rank").collect()]
    assert top == ["bb", "cc", "dd"]


def test_adjacency(spark):
    sentences = spark.createDataFrame([(1, 0, ["AA", "bb", "cc", "bb", "dd", "ee"])],
                                      "id long, sent int, tokens array<string>")
    got = K.adjacency_keywords(sentences, [], k=20)
    expected = {"aa": 0.131308, "bb": 0.357558, "cc": 0.131308, "dd": 0.245492, "ee": 0.134334}
    assert scores(got, "score") == pytest.approx(expected, abs=1e-6)
    assert [r["term"] for r in got.orderBy("rank").collect()] == ["bb", "dd", "ee", "aa", "cc"]


def test_graph_edges_and_self_loops(spark):
    texts = spark.createDataFrame([(1, ["xx", "a", "xx", "yy"])], "id long, tokens array<string>")
    edges = {(r["src"], r["dst"]): r["weight"]
             for r in K.cooccurrence_graph(texts, [], None, span=4).collect()}
    # Positions count the one-character token, which is no candidate itself.
    assert edges == {("xx", "xx"): 1.0, ("xx", "yy"): 2.0}


def test_merge_and_prune(spark):
    lists = [["cc", "bb", "dd"], ["bb", "cc", "dd"], ["bb", "dd", "ee", "aa", "cc"]]
    frames = [spark.createDataFrame([(1, r, t) for r, t in enumerate(terms)],
                                    "id long, rank int, term string") for terms in lists]
    merged = K.merge_keywords(*frames).first()["keywords"]
    assert merged == ["cc", "bb", "dd", "ee", "aa"]
    df = spark.createDataFrame([(["熊猫", "猫", "吃", "竹", "竹子"],), ([],)], "k array<string>")
    got = [r[0] for r in df.select(K.prune_keywords(F.col("k"))).collect()]
    assert got == [["熊猫", "吃", "竹", "竹子"], []]


def test_graphs_ranked_together_equal_single_ones():
    graphs = [[("aa", "bb", 2.0), ("bb", "cc", 1.0), ("cc", "cc", 1.0)], [("bb", "dd", 1.0)], [("aa", "cc", 3.0), ("aa", "bb", 1.0)]]

    def rank(some):
        rows = [(i, *edge) for i, edges in enumerate(some) for edge in edges]
        graph, src, dst, weight = zip(*rows)
        owner, terms, scores = K.rank_graphs(np.array(graph), pa.array(src + dst), np.array(weight))
        return {(int(i), t): s for i, t, s in zip(owner, terms.to_pylist(), scores)}

    assert rank(graphs) == {(i, t): s for i, g in enumerate(graphs) for (_, t), s in rank([g]).items()}


def test_only_whole_texts_are_shuffled(spark, texts):
    ranked = K.textrank_keywords(deal_tokens(texts, "id"), [], None)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r)[1:3] for r in ranked.orderBy("rank").collect()] == [(0, "bb"), (1, "cc"), (2, "dd")]


def test_merging_keeps_texts_without_keywords(spark):
    rows = spark.createDataFrame([(1, 0, "aa"), (1, 1, None), (2, 0, None)], "id long, rank int, term string")
    assert dict(map(tuple, K.merge_keywords(rows).collect())) == {1: ["aa"], 2: []}
