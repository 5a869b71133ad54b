"""Stemming, and the best entries for any shared term against a plain ranking. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from textmill.operators import search as S
from textmill.sources.wordlists import read_lexicon


@pytest.mark.parametrize("seed", [1, 2])
def test_best_entries_equal_a_plain_ranking(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(30)]
    entries = {i: Counter(rng.choices(words, weights, k=rng.randint(1, 12))) for i in range(300)}
    entries[300] = entries[299]
    queries = {i: set(rng.choices(words, weights, k=rng.randint(1, 6))) | {"absent"} for i in range(40)}
    terms = spark.createDataFrame([(i, t) for i, c in entries.items() for t in c.elements()], "entry_id long, term string")
    postings, stats = S.build_index(terms, terms.select("entry_id").distinct())
    asked = spark.createDataFrame([(q, t) for q, ts in queries.items() for t in ts], "question_id long, term string")
    got = {(r["question_id"], r["rank"]): (r["entry_id"], r["n_shared"]) for r in S.closest_entries(asked, postings, stats, 3).collect()}

    mean = sum(sum(c.values()) for c in entries.values()) / len(entries)
    df = Counter(t for c in entries.values() for t in c)
    expected = {}
    for q, ts in queries.items():
        scored = []
        for i, c in entries.items():
            shared = [t for t in ts if t in c]
            score = sum((math.log(len(entries) / (df[t] + 1)) + 1) * c[t] * 2.2
                        / (c[t] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for t in shared)
            if shared:
                scored.append((-round(score, 9), i, len(shared)))
        expected |= {(q, rank): (i, n) for rank, (_, i, n) in enumerate(sorted(scored)[:3])}
    assert got == expected
