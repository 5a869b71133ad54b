"""The worked Han corpus: cleaning, statistics, the three score formulas,
dictionary slices and the count matrix."""

import pytest

from tests.test_segment import LEXICON
from textmill.operators import terms as T
from textmill.plans.corpus import HanProfile, clean_corpus
from textmill.plans.topics import dense_counts, scored_candidates, sparse_counts, vectorize

DOCS = [(1, "玩家喜欢游戏，游戏玩家"), (2, "我们的魔兽游戏 abc123 音乐"), (3, "的 the 2016 猫！"),
        (4, "北京音乐节的歌手喜欢音乐"), (5, "游戏音乐歌手"), (6, None)]

# term: cf, df, documented, smoothed, squared, squared with the last token dropped
EXPECTED = {
    "玩家": (2, 1, 0.173287, 1.832581, 1.832581, 0.916291),
    "歌手": (2, 2, 0.086643, 1.021651, 0.000000, 0.916291),
    "音乐节": (1, 1, 0.086643, 0.916291, 0.916291, 0.916291),
    "魔兽": (1, 1, 0.086643, 0.916291, 0.916291, 0.916291),
    "游戏": (4, 3, 0.071921, 0.892574, -2.772589, -2.772589),
    "音乐": (3, 3, 0.053940, 0.669431, -2.079442, 0.916291),
}
RANKED = ["玩家", "歌手", "音乐节", "魔兽", "游戏", "音乐"]


@pytest.fixture(scope="module")
def fixture(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, freq long, tag string")
    stops = spark.createDataFrame([("zh", 1, "我们\r"), ("zh", 2, " 的"), ("en", 1, "the")],
                                  "list_name string, line_no long, entry string")
    profile = HanProfile.from_tables(lexicon, stops)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    clean = clean_corpus(docs, profile).cache()
    return clean, profile


def test_clean_tokens_and_totals(fixture):
    clean, _ = fixture
    got = {r["doc_id"]: r["tokens"] for r in clean.collect()}
    assert got == {1: ["玩家", "喜欢", "游戏", "游戏", "玩家"], 2: ["魔兽", "游戏", "音乐"],
                   4: ["北京", "音乐节", "歌手", "喜欢", "音乐"], 5: ["游戏", "音乐", "歌手"]}
    stats = T.corpus_stats(clean).first()
    assert (stats["n_docs"], stats["vocab_size"], stats["n_tokens"]) == (4, 8, 16)


@pytest.mark.parametrize("formula,column", [("documented", 2), ("smoothed", 3), ("squared", 4)])
def test_scores(fixture, formula, column):
    clean, profile = fixture
    got = {r["term"]: r for r in scored_candidates(clean, profile, formula).collect()}
    assert set(got) == set(EXPECTED)
    for term, row in EXPECTED.items():
        assert (got[term]["cf"], got[term]["df"]) == row[:2]
        assert got[term]["score"] == pytest.approx(row[column], abs=1e-6)


def test_squared_with_last_token_dropped(fixture):
    clean, profile = fixture
    got = {r["term"]: r["score"] for r in
           scored_candidates(clean, profile, "squared", drop_last_token=True).collect()}
    for term, row in EXPECTED.items():
        assert got[term] == pytest.approx(row[5], abs=1e-6)


def test_rank_order_and_slices(fixture):
    clean, profile = fixture
    scored = scored_candidates(clean, profile)
    full = [r["term"] for r in T.select_dictionary(scored, 0, 100).orderBy("term_id").collect()]
    assert full == RANKED
    tail = T.select_dictionary(scored, 4, 100).orderBy("term_id").collect()
    assert [(r["term_id"], r["term"]) for r in tail] == [(0, "游戏"), (1, "音乐")]
    assert T.select_dictionary(scored, 3, 3).count() == 0
    with pytest.raises(ValueError):
        T.select_dictionary(scored, -1, 3)
    ranked = T.with_global_rank(scored.repartition(3), T.score_order()).orderBy("rank").collect()
    assert [r["term"] for r in ranked] == RANKED and [r["rank"] for r in ranked] == list(range(6))


def test_matrix(fixture):
    clean, profile = fixture
    dictionary = T.select_dictionary(scored_candidates(clean, profile), 0, 3)
    dense = {r["doc_id"]: r["counts"] for r in dense_counts(vectorize(clean, dictionary)).collect()}
    assert dense == {1: [2, 0, 0], 2: [0, 0, 0], 4: [0, 1, 1], 5: [0, 1, 0]}
    sparse = sorted(tuple(r) for r in sparse_counts(clean, dictionary).collect())
    assert sparse == [(1, 0, 2), (4, 1, 1), (4, 2, 1), (5, 1, 1)]


def test_unseen_candidate_counts_zero(fixture):
    clean, profile = fixture
    terms = clean.sparkSession.createDataFrame([("生命",), ("游戏",)], "term string")
    got = {r["term"]: (r["cf"], r["df"]) for r in T.document_frequency(clean, terms).collect()}
    assert got == {"生命": (0, 0), "游戏": (4, 3)}


def test_empty_corpus(spark, fixture):
    _, profile = fixture
    empty = spark.createDataFrame([], "doc_id long, text string")
    stats = T.corpus_stats(clean_corpus(empty, profile)).first()
    assert (stats["n_docs"], stats["vocab_size"], stats["n_tokens"]) == (0, 0, 0)


def test_plan_has_no_cartesian_product_or_python_udf(fixture):
    clean, profile = fixture
    plan = scored_candidates(clean, profile)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
