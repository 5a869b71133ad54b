"""Discovery of words missing from the lexicon. All texts and words are made up for the tests."""

import itertools
import math
import random

import numpy as np

from textmill.operators.characters import BEGIN, END, MIDDLE, SINGLE, mark_words, place_model, place_table, split_by_places
from textmill.operators.segment import prepare_lexicon, segment_runs
from textmill.plans import new_words
from textmill.sources.wordlists import read_lexicon, read_lexicon_file

FILLER = "丁戊己庚辛壬癸子丑寅卯辰巳午未申酉戌亥"


def lexicon_of(spark, *entries):
    return read_lexicon(spark.createDataFrame(entries, "word string, freq long, tag string"))


def test_planted_word_is_found_and_kept_whole(spark):
    rng = random.Random(3)
    docs = []
    for i in range(40):
        noise = "".join(rng.choice(FILLER) for _ in range(30))
        cut = rng.randint(0, 30)
        docs.append((i, noise[:cut] + "甲乙" + noise[cut:] + "，" + "".join(rng.choice(FILLER) for _ in range(6))))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    known = lexicon_of(spark, ("天地", 10, "n"), *((c, 10, "n") for c in FILLER))
    found = segment_runs(frame, new_words.find_unknown_words(frame, known)).collect()
    assert all("甲乙" in r["tokens"] for r in found)


def test_places_are_the_most_probable_ones():
    rng = random.Random(5)
    counts = {c: tuple(rng.randint(0, 9) for _ in range(4)) for c in "甲乙丙丁"}
    model = place_model(counts, 12)
    by_char, unseen, steps = model

    def value(words):
        places = [p for w in words for p in ([SINGLE] if len(w) == 1 else [BEGIN] + [MIDDLE] * (len(w) - 2) + [END])]
        seen = [by_char.get(c, unseen)[p] for c, p in zip("".join(words), places)]
        return math.fsum(seen) + math.fsum(steps[a][b] for a, b in zip([END, *places], places))

    for _ in range(60):
        text = "".join(rng.choice("甲乙丙丁戊") for _ in range(rng.randint(2, 8)))
        splits = []
        for cuts in itertools.product((False, True), repeat=len(text) - 1):
            at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
            splits.append([text[a:b] for a, b in zip(at, at[1:])])
        got = split_by_places(text, model)
        assert "".join(got) == text
        assert math.isclose(value(got), max(map(value, splits)))


def test_rows_decoded_together_are_split_as_alone():
    rng = random.Random(7)
    for counts, long_words in (({c: tuple(rng.randint(0, 9) for _ in range(4)) for c in "甲乙丙丁"}, 12), ({}, 0)):
        model = place_model(counts, long_words)
        rows = ["".join(rng.choice("甲乙丙丁戊𠀀") for _ in range(rng.randint(1, 12))) for _ in range(300)]
        stops = np.cumsum([len(r) for r in rows])
        starts = stops - [len(r) for r in rows]
        chars = np.array([ord(c) for c in "".join(rows)])
        want = {int(start) + sum(map(len, words[:i])) for start, row in zip(starts, rows)
                for words in [split_by_places(row, model)] for i in range(len(words))}
        assert set(np.flatnonzero(mark_words(chars, starts, stops, place_table(model))).tolist()) == want
        assert not mark_words(chars, starts[:0], stops[:0], place_table(model)).any()


def test_places_count_all_characters(spark):
    docs = spark.createDataFrame([(1, "甲天地，乙天地ab c"), (2, "甲"), (3, None), (3, "天地")], "doc_id long, text string")
    placed = new_words.placed_words(docs, prepare_lexicon(lexicon_of(spark, ("天地", 10, "n"))))
    assert sorted(map(tuple, placed.collect())) == [(1, 1, "天地"), (1, 4, "天地"), (1, 6, "ab"), (3, 0, "天地")]


def test_model_without_a_lexicon_keeps_all_characters():
    model = place_model({}, 0)
    assert split_by_places("", model) == []
    assert "".join(split_by_places("甲" * 5000, model)) == "甲" * 5000


def test_words_stay_within_runs_also_with_a_large_lexicon(spark):
    frame = spark.createDataFrame([(1, "天地甲，乙丙天地 ab"), (2, ""), (3, None), (4, "甲乙天地丙")], "doc_id long, text string")
    known = lexicon_of(spark, ("天地", 10, "n"), ("人口", 5, "n"))
    by_trie = new_words.find_unknown_words(frame, known)
    by_join = prepare_lexicon(known, max_bytes=0)
    by_join.places = by_trie.places
    for lex in (by_trie, by_join):
        got = {r["doc_id"]: r["tokens"] for r in segment_runs(frame, lex).collect()}
        assert got == {1: ["天地", "甲", "乙丙", "天地", "ab"], 2: [], 3: [], 4: ["甲乙", "天地", "丙"]}


def test_parts_that_never_stand_apart_are_one_word(spark):
    tokens = spark.createDataFrame(
        [(["甲乙", "丙丁", "戊己"],), (["庚辛", "甲乙", "丙丁"],), (["戊己", "甲乙", "丙丁"],), ([],)] + [(["戊己"],)] * 5,
        "tokens array<string>")
    loose = spark.createDataFrame([("甲乙", 3), ("丙丁", 3), ("戊己", 7)], "word string, n long")
    assert [tuple(r) for r in new_words.join_neighbours(tokens, loose, 2).collect()] == [("甲乙丙丁", 3)]


def test_held_back_words_are_counted_by_place(spark):
    # Of the four words of two characters or more, the first by code point is held back.
    known = lexicon_of(spark, ("丁戊", 50, "n"), ("天地", 50, "n"), ("天气", 50, "n"), ("人口", 50, "v"), ("的", 90, "u"))
    docs = spark.createDataFrame([(i, "天地丁戊天气，的天地，的人口丁戊人口甲乙") for i in range(4)], "doc_id long, text string")
    rows = [r.asDict() for r in new_words.recall_of_held_back(docs, known).collect()]
    assert rows == [{"length": 2, "n_held": 8, "n_found": 8, "n_new": 12, "recall": 1.0, "precision": 8 / 12}]
    assert new_words.recall_of_held_back(docs.limit(0), known).count() == 0


def test_tag_comes_from_the_longest_shared_ending(spark):
    known = lexicon_of(spark, ("大学生", 5, "n"), ("学生", 2, "v"), ("新生", 90, "d"), ("人生", 90, "a"), ("花", 9, "x"))
    words = spark.createDataFrame([("小学生",), ("男生",), ("红花",), ("一个大学生",)], "word string")
    got = {r["word"]: r["tag"] for r in new_words.tag_by_ending(words, known).collect()}
    assert got == {"小学生": "n", "男生": "a", "红花": "x", "一个大学生": "n"}


def test_proposed_words_can_be_read_as_a_lexicon(spark, data_root, monkeypatch, scratch):
    monkeypatch.setattr(new_words, "new_run_dir", lambda spark, job: scratch)
    proposed = new_words.propose_lexicon_words(spark, f"{data_root}/odd").collect()
    assert proposed and all(1 <= r["df"] <= r["freq"] for r in proposed)
    saved = read_lexicon_file(spark, f"{scratch}/lexicon").collect()
    assert {(r["word"], r["freq"], r["tag"]) for r in saved} == {(r["word"], r["freq"], r["tag"]) for r in proposed}
