"""Keywords of the documents of a corpus. All texts are made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from textmill import session
from textmill.plans.corpus_keywords import corpus_keywords_textrank, document_keywords_tfidf


def test_tasks_get_a_limited_number_of_tokens(spark, scratch, monkeypatch):
    day = dt.datetime(2026, 1, 1)
    tables = {
        "corpus_docs": ([(k, "b", day, "天地天地玄黄，宇宙玄黄") for k in range(200)], "doc_id long, board string, fetched_at timestamp, text string"),
        "lexicon": ([(w, 10, "n") for w in ("天地", "玄黄", "宇宙")], "word string, freq long, tag string"),
        "stopword_lines": ([("zh", 0, "的")], "list_name string, line_no long, entry string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(session, "TOKENS_PER_TASK", 50)
    found = corpus_keywords_textrank(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    # 1,000 tokens in all.
    assert len({r["task"] for r in found}) > 10
    assert sorted(r["term"] for r in found if r["doc_id"] == 7) == sorted(["天地", "玄黄", "宇宙"]) and len(found) == 600


def test_terms_are_weighed_where_their_document_lies(spark):
    rows = [(1, ["天地", "玄黄", "天地"]), (2, ["玄黄", "宇宙"]), (3, []), (4, None), (5, ["玄黄"]), (5, ["玄黄"]), (None, ["宇宙"])]
    clean = session.save_rows(spark.createDataFrame(rows, "doc_id long, tokens array<string>"))
    found = document_keywords_tfidf(clean, 2)
    # Token lists are dealt out by document; single terms aren't.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    n = len(rows)
    want = {(1, 0): ("天地", 2 / 3 * math.log(n)), (1, 1): ("玄黄", 1 / 3 * math.log(n / 3)), (2, 0): ("宇宙", 1 / 2 * math.log(n / 2)),
            (2, 1): ("玄黄", 1 / 2 * math.log(n / 3)), (5, 0): ("玄黄", 2 * math.log(n / 3)), (None, 0): ("宇宙", math.log(n / 2))}
    got = {(r["doc_id"], r["rank"]): (r["term"], r["weight"]) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == term and math.isclose(got[k][1], weight) for k, (term, weight) in want.items())


def test_dealt_tokens_are_the_same(spark):
    rows = [(1, ["天地", "a", "？\r\n", "a"]), (2, []), (3, None), (3, ["𠀀"]), (None, ["x"])]
    texts = spark.createDataFrame(rows, "id long, tokens array<string>")
    dealt = session.deal_tokens(texts, "id", per_task=1)
    assert sorted(map(str, map(tuple, dealt.collect()))) == sorted(map(str, rows))
    assert dealt.rdd.getNumPartitions() >= 6
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert "array_join" in plan[plan.index("RepartitionByExpression"):]
