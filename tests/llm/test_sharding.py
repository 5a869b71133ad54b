from collections import Counter

from pyspark.sql import functions as F

from textmill.llm import sharding


def test_shards_hold_equal_bytes_of_like_documents(spark):
    rows = [(k, "x" * (k * 7919 % 3000), "hot" if k % 3 else f"s{k % 11}") for k in range(8000)]
    rows += [(8000, None, None), (8001, "", ""), (8002, "é" * 30000, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("old"))
    dims = [sharding.category(F.col("source")), sharding.magnitude(sharding.text_bytes(F.col("text")))]
    got = sharding.assign_shards(docs, 7, dims).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(8003))
    size = Counter()
    for r in got:
        size[r["shard"]] += len((r["text"] or "").encode()) + 16
    assert set(size) == set(range(7))
    assert max(size.values()) - min(size.values()) < 0.01 * sum(size.values())
    sources = {}
    for r in got:
        sources.setdefault(r["shard"], set()).add(r["source"])
    assert min(len(s) for s in sources.values()) <= 3


def test_slots_are_gapless(spark):
    rows = spark.createDataFrame([(k // 2, k % 3) for k in range(1000)], "doc_id long, shard int")
    got = sharding.number_slots(rows, "doc_id", rows_per_group=10).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    dims = [sharding.magnitude(sharding.text_bytes(F.col("text")))]
    assert sharding.assign_shards(docs, 40, dims).count() == 3
    assert sharding.assign_shards(docs.where("false"), 40, dims).count() == 0
