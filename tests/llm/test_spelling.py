import random
from collections import Counter

from textmill.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] or (len(a) == len(b) and a[k + 1:] == b[k + 1:])


def by_hand(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    out = {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        form = others[0][1] if others and -others[0][0] >= ratio * n[w] else None
        out[w] = [form, None, n[w], len(others), n[form] if form else None]
    for w in n:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = [None, "", "short"] * 9
    for _ in range(60):
        w = "".join(rng.choice("abcdeéß😀") for _ in range(rng.randrange(5, 9)))
        for count in (200, 30, 30, 5, 5, 4):
            words += [w] * count
            k, kind = rng.randrange(len(w)), rng.randrange(3)
            w = w[:k] + rng.choice(["", "a", "x"]) + w[k + (kind > 0):]
    words += ["banana"] * 7 + ["nabana"] * 50
    rng.shuffle(words)
    rows = spark.createDataFrame([(w, 1) for w in words], "w string, key int")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(rows, "w").collect()}
    assert got == by_hand(words, 6, 5, 5)
    assert any(v[0] and v[0] != v[1] for v in got.values())
    assert spelling.group_variants(rows.where("false"), "w").count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Straße ÉCOLE naïve-abcdef x1y", ), (None,), ("",)]
    got = spark.createDataFrame(texts, "t string").select(
        spelling.words_of(spelling.F.col("t")).alias("w"), spelling.words_of(spelling.F.col("t"), 6).alias("long")).collect()
    assert got[0]["w"] == ["straße", "École", "naïve", "abcdef", "x", "y"]
    assert got[0]["long"] == ["straße", "abcdef"]
    assert got[1]["w"] == got[2]["w"] == []
