import random

import pytest

from textmill.llm import shingle_join


def shingles(text, width=5):
    words = [w for w in (text or "").encode().lower().split()]
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def by_hand(texts, percent):
    """The smallest reachable index of every text, from a comparison of all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return [top(k) for k in range(len(texts))]


def corpus(rng):
    """Families of edited copies, texts that share passages, short texts and odd ones (all made up for the test)."""
    word = lambda: f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(60)] for _ in range(4)]
    texts = [None, "", " \n\t", "One two", "one TWO", "é É", "é é"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([4, 8, 9, 12, 40, 150, 400]))] + rng.choice(passages)[:rng.choice([0, 30, 60])]
        for _ in range(rng.choice([1, 3, 25])):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                words[rng.randrange(len(words))] = word()
    for _ in range(60):
        texts.append(" ".join(sum(rng.sample(passages, rng.choice([1, 2, 3])), [word() for _ in range(rng.choice([0, 3, 20]))])))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, options", [(80, {"frequent": 3}), (60, {"frequent": 2, "max_bytes": 0})])
def test_groups_match_a_comparison_of_all_pairs(spark, percent, options):
    texts = corpus(random.Random(percent))
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, node long").repartition(3)
    got = {r["doc_id"]: r for r in shingle_join.similar_groups(docs, percent=percent, **options).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == by_hand(texts, percent)
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    long = " ".join(f"word{k}" for k in range(90))
    docs = spark.createDataFrame([(5, long), (5, "quite another text"), (5, long), (None, long + " end"), (9, long + " last"), (7, None)],
                                 "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0), r["component_id"]) for r in shingle_join.similar_groups(docs).collect())
    assert got == [(0, 5), (5, 5), (5, 5), (5, 5), (7, 7), (9, 5)]
    assert shingle_join.similar_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_an_entry(percent):
    """Sets at the limit of similarity, whichever shingles are frequent."""
    import numpy as np
    rng = np.random.default_rng(percent)
    for _ in range(600):
        n = int(rng.integers(2, 300))
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        lost = int(rng.integers(0, shingle_join.missing(len(a), percent) + 1))
        b = np.unique(np.concatenate([rng.permutation(a)[lost:], rng.integers(0, 1 << 63, int(rng.integers(0, n)), dtype=np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both < percent * (len(a) + len(b) - both) or np.array_equal(a, b):
            continue
        share = rng.choice([0, 0.5, 0.9, 1])
        small, large = sorted((a, b), key=len)
        of_small, early, _ = shingle_join.index_entries(small, small % np.uint64(1000) < np.uint64(int(1000 * share)), percent)
        of_large, _, _ = shingle_join.index_entries(large, large % np.uint64(1000) < np.uint64(int(1000 * share)), percent)
        assert len(np.intersect1d(of_small[early], of_large))
