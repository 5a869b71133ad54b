"""Text exports keep their order and read back exactly, across part files."""

from pyspark.sql import functions as F

from textmill.plans.topics import read_dictionary, write_dictionary
from textmill.sources import text_files as io


def test_numbered_lines_across_parts(spark, scratch):
    df = spark.range(0, 5000).select(F.col("id"), F.concat(F.lit("w"), F.col("id")).alias("term"))
    io.write_lines(df.repartition(7), "term", f"{scratch}/lines", order_by=[F.col("id")])
    back = io.read_numbered_lines(spark, f"{scratch}/lines")
    got = {r["line_no"]: r["line"] for r in back.collect()}
    assert got == {i: f"w{i}" for i in range(5000)}


def test_numbered_lines_with_small_splits(spark, scratch):
    df = spark.range(0, 3000).select(F.format_string("line %05d", "id").alias("v"), "id")
    io.write_lines(df, "v", f"{scratch}/split", order_by=[F.col("id")])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = io.read_numbered_lines(spark, f"{scratch}/split")
        assert back.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in back.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, f"line {i:05d}") for i in range(3000)]


def test_dictionary_file_has_no_final_newline(spark, scratch):
    terms = [(i, f"t{i}") for i in range(5)]
    dictionary = spark.createDataFrame(terms, "term_id int, term string")
    write_dictionary(dictionary, f"{scratch}/dict")
    with open(f"{scratch}/dict/part-00000.txt", "rb") as fh:
        assert fh.read() == b"t0\nt1\nt2\nt3\nt4"
    assert sorted(tuple(r) for r in read_dictionary(spark, f"{scratch}/dict").collect()) == terms


def test_term_value_lines(spark, scratch):
    df = spark.createDataFrame([("a b", 3), ("c", 10)], "term string, cf long")
    io.write_term_values(df, "cf", f"{scratch}/tv", [F.col("cf").desc()])
    back = io.read_numbered_lines(spark, f"{scratch}/tv")
    term, value = io.split_term_value(F.col("line"))
    got = sorted(tuple(r) for r in back.select("line_no", term, value.cast("long")).collect())
    assert got == [(0, "c", 10), (1, "a b", 3)]


def test_tokens_round_trip(spark, scratch):
    docs = spark.createDataFrame([(1, ["甲乙", "丙丁"]), (2, ["x"])], "doc_id long, tokens array<string>")
    io.write_tokens(docs, f"{scratch}/tokens")
    got = sorted(r["tokens"] for r in io.read_tokens(spark, f"{scratch}/tokens").collect())
    assert got == [["x"], ["甲乙", "丙丁"]]


def test_corpus_and_knowledge_base_text_import(spark, scratch):
    import os
    os.makedirs(f"{scratch}/raw", exist_ok=True)
    # Made-up knowledge-base lines: one ends in CR, one has an invalid byte.
    with open(f"{scratch}/raw/kb.txt", "wb") as fh:
        fh.write("问:答\r\n".encode() + b"x:\xffy\n" + "末行".encode())
    from textmill.sources.knowledge_base import read_knowledge_base
    kb = read_knowledge_base(io.read_kb_lines(spark, f"{scratch}/raw/kb.txt"))
    got = {r["entry_id"]: r["content"] for r in kb.collect()}
    assert got == {1: "问:答\r", 2: "x:y", 3: "末行"}
    # A corpus must be valid throughout.
    with open(f"{scratch}/raw/corpus.txt", "wb") as fh:
        fh.write("问:答\r\nx:y\n末行".encode())
    docs = {r["doc_id"]: r["text"] for r in io.read_corpus_lines(spark, f"{scratch}/raw/corpus.txt").collect()}
    assert docs == {0: "问:答\r", 1: "x:y", 2: "末行"}
