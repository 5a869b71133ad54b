import itertools
import math
import random

import pyarrow as pa
from pyspark.sql import functions as F

from textmill.operators import segment
from textmill.operators.characters import join_unknown, place_model
from textmill.operators.segment import TEXTS_AT_ONCE, best_split, build_trie, in_slices, prepare_lexicon, segment_runs, split_run
from textmill.sources.wordlists import read_lexicon

LEXICON = [("游戏", 100, "n"), ("玩家", 80, "n"), ("音乐", 90, "n"), ("音乐节", 20, "n"),
           ("歌手", 60, "n"), ("魔兽", 10, "nz"), ("喜欢", 120, "v"), ("北京", 70, "ns"),
           ("我们", 200, "r"), ("的", 500, "uj"), ("研究", 50, "vn"), ("研究生", 10, "n"),
           ("生命", 40, "n")]


def lexicon_df(spark, rows=LEXICON):
    return spark.createDataFrame(rows, "word string, freq long, tag string")


def brute_force(run, freq, total):
    """Every split of ``run``; best sum, longer first piece on ties."""
    best = None
    n = len(run)
    for cuts in itertools.product([0, 1], repeat=n - 1):
        pieces, start = [], 0
        for i, c in enumerate(cuts, 1):
            if c:
                pieces.append(run[start:i])
                start = i
        pieces.append(run[start:])
        if any(len(p) > 1 and p not in freq for p in pieces):
            continue
        value = 0.0
        for p in reversed(pieces):
            value = (math.log(freq.get(p, 1)) - math.log(total)) + value
        key = (value, [len(p) for p in pieces])
        if best is None or key[0] > best[0][0] or (
                key[0] == best[0][0] and key[1] > best[0][1]):
            best = (key, pieces)
    return best[1]


def candidates(run, freq, total, max_len):
    starts, lengths, logps = [], [], []
    for i in range(len(run)):
        for length in range(1, min(max_len, len(run) - i) + 1):
            piece = run[i:i + length]
            if length == 1 or piece in freq:
                starts.append(i)
                lengths.append(length)
                logps.append(math.log(freq.get(piece, 1)) - math.log(total))
    return starts, lengths, logps


def test_best_split_matches_brute_force():
    rng = random.Random(5)
    alphabet = "甲乙丙丁戊"
    for _ in range(300):
        words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 3))): rng.randint(1, 9)
                 for _ in range(8)}
        total = sum(words.values()) + 3
        run = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8)))
        s, ln, lp = candidates(run, words, total, 3)
        got = best_split(run, s, ln, lp)
        assert "".join(got) == run
        assert got == brute_force(run, words, total)


def test_equal_sums_prefer_longer_first_piece():
    # AB and BC both have frequency 5, A and C are unknown: A+BC ties AB+C.
    words = {"甲乙": 5, "乙丙": 5}
    s, ln, lp = candidates("甲乙丙", words, 100, 2)
    assert best_split("甲乙丙", s, ln, lp) == ["甲乙", "丙"]


def test_segment_runs_on_documents(spark):
    lex = prepare_lexicon(read_lexicon(lexicon_df(spark)))
    docs = spark.createDataFrame(
        [(1, "玩家喜欢游戏，游戏玩家"), (2, "我们的魔兽游戏 abc123 音乐"), (3, "研究生命"),
         (4, None), (5, "  \r\n　"), (6, "café 3.14 c++")],
        "doc_id long, text string")
    got = {r["doc_id"]: r["tokens"] for r in segment_runs(docs, lex).collect()}
    assert got[1] == ["玩家", "喜欢", "游戏", "游戏", "玩家"]
    assert got[2] == ["我们", "的", "魔兽", "游戏", "abc123", "音乐"]
    assert got[3] == ["研究", "生命"]
    assert got[4] == [] and got[5] == []
    assert got[6] == ["café", "3", "14", "c"]


def test_segmentation_does_not_shuffle_after_grouping(spark):
    lex = prepare_lexicon(read_lexicon(lexicon_df(spark)))
    docs = spark.createDataFrame([(1, "玩家喜欢游戏")], "doc_id long, text string")
    grouped = docs.groupBy("doc_id").agg(F.first("text").alias("text"))
    plan = segment_runs(grouped, lex)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(doc_id") == 1
    assert "CartesianProduct" not in plan


def test_missing_single_characters_take_frequency_one():
    words = {"甲乙": 5, "乙": 50}
    total = 100
    s, ln, lp = [], [], []
    for i, length, piece in [(0, 2, "甲乙"), (1, 1, "乙")]:
        s.append(i)
        ln.append(length)
        lp.append(math.log(words[piece]) - math.log(total))
    implied = best_split("甲乙丙", s, ln, lp, -math.log(total))
    full = best_split("甲乙丙", *candidates("甲乙丙", words, total, 2))
    assert implied == full == brute_force("甲乙丙", words, total)


def test_runs_without_any_lexicon_word_stay(spark):
    lex = prepare_lexicon(read_lexicon(lexicon_df(spark)))
    docs = spark.createDataFrame([(1, "甲乙，丙"), (2, "丁游戏")], "doc_id long, text string")
    got = {r["doc_id"]: r["tokens"] for r in segment_runs(docs, lex).collect()}
    assert got == {1: ["甲", "乙", "丙"], 2: ["丁", "游戏"]}


def test_trie_and_join_give_the_same_splits(spark):
    """A lexicon that is sent as a trie, and one matched by a join, among them a very long word."""
    rng = random.Random(8)
    words = {"".join(rng.choice("甲乙丙丁𠀀") for _ in range(rng.randint(1, 4))): rng.randint(1, 9) for _ in range(60)}
    lexicon = read_lexicon(lexicon_df(spark, [(w, n, "n") for w, n in (words | {"甲乙" * 30: 2}).items()]))
    texts = ["".join(rng.choice("甲乙丙丁𠀀戊，a1") for _ in range(rng.randint(0, 80))) for _ in range(80)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([None, "甲乙" * 31, *texts])], "doc_id long, text string")
    by_trie, by_join = prepare_lexicon(lexicon), prepare_lexicon(lexicon, max_bytes=0)
    assert by_trie.sent is not None and by_join.sent is None
    got = {r["doc_id"]: r["tokens"] for r in segment_runs(docs, by_trie).collect()}
    assert got == {r["doc_id"]: r["tokens"] for r in segment_runs(docs, by_join).collect()}


def test_trie_splits_match_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        words = {"".join(rng.choice("甲乙丙丁戊") for _ in range(rng.randint(1, 3))): rng.randint(1, 9) for _ in range(8)}
        total = sum(words.values()) + 3
        run = "".join(rng.choice("甲乙丙丁戊") for _ in range(rng.randint(1, 8)))
        trie = build_trie({w: math.log(n) - math.log(total) for w, n in words.items()})
        assert split_run(run, trie, -math.log(total)) == brute_force(run, words, total)


def test_large_batches_are_taken_apart_in_slices():
    seen = []

    def work(values, marks):
        seen.append(len(values))
        return pa.array([v if m else None for v, m in zip(values.to_pylist(), marks.to_pylist())], pa.int64())

    n = 3 * TEXTS_AT_ONCE + 7
    got = in_slices(work, pa.array(range(n)), pa.array([k % 2 == 0 for k in range(n)]))
    assert got.to_pylist() == [k if k % 2 == 0 else None for k in range(n)]
    assert max(seen) == TEXTS_AT_ONCE and len(in_slices(work, pa.array([], pa.int64()), pa.array([], pa.bool_()))) == 0


def test_runs_split_together_equal_single_ones(monkeypatch):
    """Texts of many runs are taken apart in blocks, with and without a model for unknown words."""
    rng = random.Random(9)
    words = {"".join(rng.choice("甲乙丙丁𠀀") for _ in range(rng.randint(1, 4))): rng.randint(1, 9) for _ in range(40)}
    trie, single = build_trie({w: math.log(n / 200) for w, n in words.items()}), -math.log(200)
    model = place_model({c: tuple(rng.randint(0, 20) for _ in range(4)) for c in "甲乙丙丁𠀀"}, 30)
    texts = [None, [], *([("é1" if rng.random() < .2 else "".join(rng.choice("甲乙丙丁𠀀戊") for _ in range(rng.randint(1, 20))))
                          for _ in range(rng.randint(0, 9))] for _ in range(90))]
    runs = pa.array(texts, pa.list_(pa.string()))
    han = pa.array([t and [r != "é1" for r in t] for t in texts], pa.list_(pa.bool_()))
    monkeypatch.setattr(segment, "RUN_BYTES_AT_ONCE", 300)
    for places in (None, model):
        def pieces(run):
            found = split_run(run, trie, single)
            return join_unknown(found, places) if places else found

        expected = [[p for run in t or [] for p in ([run] if run == "é1" else pieces(run))] for t in texts]
        assert segment.split_texts(runs, han, trie, single, places).to_pylist() == expected
        assert segment.split_texts(runs.slice(5, 20), han.slice(5, 20), trie, single, places).to_pylist() == expected[5:25]
    assert segment.split_texts(runs.slice(0, 2), han.slice(0, 2), trie, single, model).to_pylist() == [[], []]
