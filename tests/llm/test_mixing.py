import random

import pytest

from pyspark.sql import functions as F

from textmill.llm import mixing


def shares(sizes, limit=3):
    """Targets by repeated resharing, written as the rule is told."""
    weights = {k: k % 3 + 1 for k in range(len(sizes))}
    target, open_ = {}, set(weights)
    while open_:
        rest = sum(sizes) - sum(target.values())
        share = {k: rest * weights[k] / sum(weights[j] for j in open_) for k in open_}
        over = {k for k in open_ if share[k] > limit * sizes[k]}
        if not over:
            return target | share
        target |= {k: limit * sizes[k] for k in over}
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1000, 5, 20, 3000, 1], [7], [0, 5, 0], [0], [1, 1, 1000000]])
def test_targets(spark, sizes):
    names = [None if k == len(sizes) - 1 else f"s{k}" for k in range(len(sizes))]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    want = shares(sizes)
    assert [got[n] for n in names] == pytest.approx([want[k] for k in range(len(sizes))])


def test_taken_words_meet_the_targets(spark):
    rows = [(k, ["a", "b", None, "d"][0 if k % 3 == 0 else k % 4], (k * 7919) % 500 if k % 50 else 20000 * (k % 100 > 0)) for k in range(6000)]
    units = spark.createDataFrame(rows, "id long, source string, size long")
    plan = mixing.plan_copies(units).collect()
    assert sorted(r["id"] for r in plan) == list(range(6000))
    size = {k: s for k, _, s in rows}
    for source in ("a", "b", None, "d"):
        own = [r for r in plan if r["source"] == source]
        taken = sum(r["copies"] * size[r["id"]] for r in own)
        assert taken == pytest.approx(own[0]["target"], rel=0.002)
    assert all(0 <= r["copies"] <= 3 for r in plan)
    again = mixing.plan_copies(units.repartition(7)).collect()
    assert {(r["id"], r["copies"]) for r in plan} == {(r["id"], r["copies"]) for r in again}


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(k, "w " * (k % 9), f"s{k % 3}", k) for k in range(300)] + [(5, "w w", "s2", 0), (None, None, None, None)],
                                 "doc_id long, text string, source string, copies long")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mixing.mix(docs.where("false")).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """With 60 documents a source, later ones make up for how the largest were rounded."""
    rng = random.Random(5)
    rows = [(60 * s + k, f"s{s}", int(rng.lognormvariate(5, 1)) + 1) for s in range(9) for k in range(60)]
    units = spark.createDataFrame(rows, "id long, source string, size long")
    plan = mixing.plan_copies(units).join(units.select("id", "size"), "id")
    for r in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) < 0.02 * r["target"]
