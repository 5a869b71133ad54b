import math
import random
import time
from collections import Counter

import pytest

from textmill.llm import toxicity


def test_segments_match_a_search_of_all_intervals():
    """Every maximal segment is found: the best interval, then the best on either side of it."""
    def best(scores, a, b):
        sums = [(sum(scores[i:j]), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        top = max(sums, key=lambda x: (round(x[0], 9), x[1] - x[2]), default=(0, 0, 0))
        return [] if top[0] <= 1e-9 else best(scores, a, top[1]) + [top] + best(scores, top[2], b)

    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.choice([-0.37, -0.37, rng.uniform(0.1, 2)]) for _ in range(rng.randrange(1, 14))]
        got = toxicity.maximal_segments([(k, s) for k, s in enumerate(scores) if s > 0], 0.37)
        assert [(a, b + 1) for a, b, _ in got] == [(i, j) for _, i, j in best(scores, 0, len(scores))]


def corpus(spark):
    """Made-up words; `zork...` marks the documents labelled toxic."""
    rng = random.Random(4)
    rows = []
    for k in range(600):
        words = [rng.choice(["alpha", "beta", "gamma", "delta"]) + rng.choice("abcdef") for _ in range(60)]
        if k % 6 == 0:
            words[rng.randrange(60)] = rng.choice(["Zorkel", "zorking"])
        rows.append((k, " ".join(words), int(k % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_are_told_apart(spark):
    docs = corpus(spark)
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.where("doc_id % 5 <> 0").drop("text"))
    found = toxicity.find_toxicity(docs.where("doc_id % 5 = 0"), lexicon).collect()
    assert all((r["toxicity"]["score"] >= 0.3) == bool(r["toxic"]) for r in found)
    for r in found:
        assert all(r["text"][p["start"]:p["end"]].lower().startswith("zork") for p in r["toxicity"]["passages"])
    kept = toxicity.remove_toxic(docs, lexicon)
    assert kept.columns == docs.columns and kept.where("toxic = 1").count() == 0 and kept.count() == 500


def by_hand(rows):
    """Log-odds of the features that enter the lexicon, from (text, toxic) without copies."""
    bad, good = Counter(), Counter()
    for text, toxic in rows:
        (bad if toxic else good).update(toxicity.features(text.encode()))
    n_bad = sum(t for _, t in rows)
    n_good, out = len(rows) - n_bad, {}
    for f in bad:
        prior = 0.1 * (bad[f] + good[f])
        odds = [math.log((c + prior) / (n + 0.1 * len(rows) - c - prior)) for c, n in ((bad[f], n_bad), (good[f], n_good))]
        delta = odds[0] - odds[1]
        z = delta / math.sqrt(1 / (bad[f] + prior) + 1 / (good[f] + prior))
        if delta >= 3 and z >= math.sqrt(2 * math.log(n_bad + 1)):
            out[f] = delta
    return out


@pytest.mark.parametrize("one_in", [10, 3, 2])
def test_learning_at_any_share_of_toxic_labels(spark, one_in):
    """The lexicon is that of a plain count, and holds the planted word (made up for the test)."""
    rng = random.Random(one_in)
    rows = []
    for k in range(300):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(90)}" for _ in range(40)]
        if k % one_in == 0:
            words[rng.randrange(40)] = "zorkel"
        rows.append((k, " ".join(words), int(k % one_in == 0)))
    docs = spark.createDataFrame(rows + [(1000 + k, t + " end", y) for k, t, y in rows[:9]], "doc_id long, text string, toxic int")
    got = toxicity.learn_lexicon(docs.drop("toxic"), docs.drop("text")).scores
    assert got == pytest.approx(by_hand([(t, y) for _, t, y in rows])) and "zorkel" in got


def test_clean_texts_without_words(spark):
    docs = spark.createDataFrame([(k, "zork zork" if k % 2 else " .") for k in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) toxic")
    assert toxicity.learn_lexicon(docs, labels).scores == {}


def test_scan_is_linear():
    """Falling totals once made each hit look back over all earlier ones."""
    hits = [(k * 100, 1.0) for k in range(200_000)]
    start = time.process_time()
    assert len(toxicity.maximal_segments(hits, 0.02)) == len(hits)
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "zork"), (3, "é" * 200000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 0), (None, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(odd, labels)
    assert {r["toxicity"]["score"] for r in toxicity.find_toxicity(odd, lexicon).collect()} == {0.0}
    assert toxicity.remove_toxic(odd.where("false"), lexicon).count() == 0
