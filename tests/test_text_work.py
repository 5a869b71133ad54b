"""Repairing bytes, long runs, and keyword graphs against plain counts."""

from collections import Counter

from pyspark.sql import functions as F

from textmill.functions.text import decode_utf8_lenient
from textmill.operators import keywords
from textmill.operators.segment import prepare_lexicon, segment_runs


def test_only_invalid_bytes_are_dropped(spark):
    rows = [(b"a\xffb",), ("a�b".encode(),), (b"\xe4\xb8",), ("中\xe9".encode() + b"\xe9",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "raw binary").select(decode_utf8_lenient(F.col("raw"))).collect()]
    assert got == ["ab", "a�b", "", "中é", None]


def test_one_long_run_is_split_whole(spark):
    lexicon = spark.createDataFrame([("中国", 50.0, "n"), ("国家" * 40, 5.0, "n"), ("家", 3.0, "n")], "word string, freq double, tag string")
    text = "中国" * 8000 + "国家" * 40 + "𠀀"
    row = segment_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"), prepare_lexicon(lexicon)).first()
    assert row["tokens"][:8000] == ["中国"] * 8000 and row["tokens"][8000] == "国家" * 40 and "".join(row["tokens"]) == text


def test_graphs_match_plain_counts(spark):
    texts = {1: "aa bb x aa cc bb dd aa".split(), 2: [], 3: ["aa"], 4: ["aa", "aa", "x", "y", "z", "bb"]}
    rows = spark.createDataFrame(list(texts.items()), "id long, tokens array<string>")
    want = Counter()
    for k, tokens in texts.items():
        for i, a in enumerate(tokens):
            for b in tokens[i + 1:i + 4]:
                if len(a) > 1 and len(b) > 1:
                    want[k, min(a, b), max(a, b)] += 1
    got = {(r["id"], r["src"], r["dst"]): r["weight"] for r in keywords.cooccurrence_graph(rows, ["dd"], None, 4).collect()}
    assert got == {k: n for k, n in want.items() if "dd" not in k}
    near = keywords.adjacency_graph(rows.withColumn("sent", F.lit(0)), ["x"]).where("id = 4").collect()
    assert {(r["src"], r["dst"]) for r in near} == {("aa", "aa"), ("y", "z"), ("aa", "y"), ("bb", "z")}
