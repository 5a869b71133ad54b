import random

import pytest
import xxhash

from textmill.llm import simhash


def by_hand(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 5, 257, 600):
        text = " ".join(rng.choice(["Aa", "é", "c", "dd"]) for _ in range(n))
        assert simhash.simhash(text.encode()) % (1 << 64) == by_hand(text)


@pytest.mark.parametrize("shard_members", [simhash.SHARD_MEMBERS, 8])
def test_search_finds_every_group(spark, shard_members):
    """Chains of fingerprints one or two bits apart, among random ones; also with crowded shards."""
    rng = random.Random(2)
    values = {0, 1, 3, -1, -4}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 25)):
            values.add(x - (1 << 64) if x >> 63 else x)
            for _ in range(rng.randrange(1, 4)):
                x ^= 1 << rng.randrange(64)
    values = sorted(values)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for k, a in enumerate(values):
        for b in values[k:]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2, shard_members)
    got = {v: v for v in values} | {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert got == {v: top(v) for v in values}


def test_near_duplicates_and_survivors(spark):
    long = " ".join(f"word{k}" for k in range(900))
    texts = [long, "other text entirely here", long + " end", "", None, " \n", long, "other text entirely here"]
    docs = spark.createDataFrame([(k + 10, t, k) for k, t in enumerate(texts)] + [(None, "lost", 1), (10, long, 0)],
                                 "doc_id long, text string, component_id long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert [got[k + 10] for k in range(8)] == [10, 11, 10, 13, 13, 13, 10, 11]
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 10, 11, 13]
    assert simhash.near_duplicates(docs.where("false")).count() == 0
