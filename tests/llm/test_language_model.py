import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from textmill.llm import language_model as lm

TEXTS = ["the cat sat on the mat", "The dog sat on the log", "a cat and a dog", "", None, "the the the the cat sat", "on the mat the dog sat on a cat", "the mat"]


def by_hand(train, text):
    """The same model from plain dictionaries."""
    tokens = lambda t: [w.lower() for w in (t or "").split()] + ["</s>"]
    pairs = Counter((a, b) for t in train for a, b in zip(["<s>"] + tokens(t), tokens(t)))
    count, kinds, follow, total = Counter(), Counter(), defaultdict(Counter), Counter()
    for (a, b), n in pairs.items():
        count[b] += n
        kinds[b] += 1
        follow[a][min(n, 3)] += 1
        total[a] += n
    seen = lambda c: [sum(x == k for x in c.values()) for k in (1, 2, 3, 4)]
    d2, d1 = lm.discounts(seen(pairs)), lm.discounts(seen(kinds))
    left = sum(d1[min(k, 3)] for k in kinds.values()) / len(pairs)
    lower = lambda w: max(kinds[w] - d1[min(kinds[w], 3)], 0) / len(pairs) + left / (len(count) + 1)

    def p(a, w):
        if not total[a]:
            return lower(w)
        n = pairs[a, w]
        return max(n - d2[min(n, 3)], 0) / total[a] + sum(d2[k] * x for k, x in follow[a].items()) / total[a] * lower(w)
    own = tokens(text)
    assert sum(p("the", w) for w in [*count, "unknown"]) == pytest.approx(1)
    base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in own)
    return len(own), sum(count[w] > 0 for w in own), base, sum(math.log10(p(a, w)) for a, w in zip(["<s>"] + own, own))


def test_scores_match_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(lm, "PAIR_WORDS", 10)
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, lm string")
    model = lm.train(docs.where("doc_id < 6"))
    got = {r["doc_id"]: tuple(r["lm"]) for r in lm.score_texts(docs, model).collect()}
    for k, text in enumerate(TEXTS):
        assert got[k] == pytest.approx(by_hand(TEXTS[:6], text))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = lm.score_texts(docs, lm.train(docs.where("false"))).collect()
    assert all(r["lm"]["n_known"] == 0 and np.isfinite(r["lm"]["score"]) for r in rows)
