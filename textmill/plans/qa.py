"""Question answering by retrieval from a line-per-entry knowledge base.

For each question: extract keywords three ways (TF-IDF, TextRank,
adjacency TextRank), merge and prune them, turn them into search terms,
find the entries that hold every term, score them with BM25 and answer with
the fields after the first colon of the best entry. Questions without a
match are misses and are appended to a miss log.

Keyword and search work is done once per distinct question text: a
frequently asked question can be a large share of all rows, and its answer
is joined back to every question id carrying it (adaptive execution splits
that skewed join).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.text import (RUN_OR_BREAK_PATTERN, RUN_PATTERN, WORD_OR_BREAK_PATTERN,
                                     WORD_PATTERN, drop_breaks, runs, split_at_breaks)
from textmill.operators import keywords as K
from textmill.operators import search as S
from textmill.operators.clean import stopword_list
from textmill.operators.segment import SegmentLexicon, prepare_lexicon, segment_runs
from textmill.session import cut_lineage, deal_tokens, new_run_dir, save_rows, shared_dir
from textmill.sources.knowledge_base import answer_fields, read_knowledge_base
from textmill.sources.records import read_questions
from textmill.sources.tables import read_table
from textmill.sources.wordlists import median_idf, read_lexicon, read_stopwords

# Questions are worked on once per distinct text. The short key stands for the
# text in every shuffle; the text itself is only read when it is tokenised.
TEXT = "text_key"
BODY = "qtext"


def text_key(text):
    """Half of the text's SHA-256, as bytes: every shuffle of keyword work carries it in each row."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _empty():
    return F.array().cast("array<string>")


@dataclass
class TextProfile:
    """How texts become tokens, and the word lists of keyword extraction.

    ``tokenize(df, keys, text_col, pattern)`` returns ``keys + [tokens]``;
    ``break_pattern`` is the run pattern that also keeps sentence breaks as
    tokens, so one tokenisation serves whole texts and sentences. ``tags``
    (``word, tag``) restricts TextRank candidates, ``None`` accepts all;
    ``subwords`` (``word``) adds lexicon sub-words to search terms.
    """

    tokenize: Callable[..., DataFrame]
    stopwords: list[str]
    idf: DataFrame
    default_idf: DataFrame
    tags: DataFrame | None = None
    subwords: DataFrame | None = None
    break_pattern: str = WORD_OR_BREAK_PATTERN


def han_profile(lexicon: DataFrame, stopword_lines: DataFrame,
                background_idf: DataFrame) -> TextProfile:
    """Segmented Han text with the user lexicon and the bundled IDF table."""
    lex = read_lexicon(lexicon)
    seg: SegmentLexicon = prepare_lexicon(lex)
    return TextProfile(
        tokenize=lambda df, keys, col, pattern=RUN_PATTERN: segment_runs(df, seg, keys, col,
                                                                         pattern),
        stopwords=stopword_list(read_stopwords(stopword_lines)),
        idf=background_idf.select("term", "idf"),
        default_idf=median_idf(background_idf),
        tags=lex.select("word", "tag"),
        subwords=lex.select("word"),
        break_pattern=RUN_OR_BREAK_PATTERN)


def latin_tokenize(df: DataFrame, keys: list[str], col: str,
                   pattern: str = WORD_PATTERN) -> DataFrame:
    """Letter-and-digit runs, lower-cased, no segmentation."""
    return df.select(*keys, F.transform(runs(F.col(col), pattern),
                                        lambda t: F.lower(t)).alias("tokens"))


def corpus_idf(tokens: DataFrame, id_col: str) -> DataFrame:
    """``term, idf = ln(N / df)`` over the texts of ``tokens``."""
    n = tokens.agg(F.count(F.lit(1)).alias("N"))
    df = (tokens.select(id_col, F.explode(F.array_distinct("tokens")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.crossJoin(F.broadcast(n)).select("term", F.log(F.col("N") / F.col("df")).alias("idf"))


def load_han_profile(spark: SparkSession, base: str) -> TextProfile:
    return han_profile(read_table(spark, base, "lexicon"),
                       read_table(spark, base, "stopword_lines"),
                       read_table(spark, base, "background_idf"))


def load_questions(spark: SparkSession, base: str) -> DataFrame:
    return read_questions(read_table(spark, base, "questions"))


def question_texts(questions: DataFrame) -> DataFrame:
    """Distinct non-null question texts with their keys, the unit of keyword work."""
    texts = questions.select(text_key(F.col("question")).alias(TEXT), F.col("question").alias(BODY))
    return texts.where(F.col(BODY).isNotNull()).dropDuplicates([TEXT])


def tokens_with_breaks(texts: DataFrame, profile: TextProfile) -> DataFrame:
    """One tokenisation per text that keeps sentence breaks as tokens.

    Breaks are never letters or digits, so they only separate runs: the
    tokens of a sentence are exactly the tokens between two breaks.
    """
    return profile.tokenize(texts, [TEXT], BODY, profile.break_pattern)


def text_tokens(texts: DataFrame, profile: TextProfile, with_breaks: DataFrame | None = None
                ) -> DataFrame:
    both = tokens_with_breaks(texts, profile) if with_breaks is None else with_breaks
    return both.select(TEXT, drop_breaks(F.col("tokens")).alias("tokens"))


def sentence_tokens(texts: DataFrame, profile: TextProfile,
                    with_breaks: DataFrame | None = None) -> DataFrame:
    """``text_key, sent, tokens``: the tokens of each sentence of each text."""
    both = tokens_with_breaks(texts, profile) if with_breaks is None else with_breaks
    return both.select(TEXT, F.posexplode(split_at_breaks(F.col("tokens"))).alias("sent", "tokens"))


def tfidf_by_text(texts: DataFrame, profile: TextProfile, k: int = 3) -> DataFrame:
    return K.tfidf_keywords(text_tokens(texts, profile), profile.idf, profile.default_idf,
                            profile.stopwords, k, TEXT)


def graph_by_text(texts: DataFrame, profile: TextProfile, span: int = 5) -> DataFrame:
    return K.cooccurrence_graph(text_tokens(texts, profile), profile.stopwords, profile.tags,
                                span, TEXT)


def textrank_by_text(texts: DataFrame, profile: TextProfile, k: int = 3,
                     span: int = 5) -> DataFrame:
    return K.textrank(graph_by_text(texts, profile, span), TEXT, k)


def adjacency_by_text(texts: DataFrame, profile: TextProfile, k: int = 20) -> DataFrame:
    return K.adjacency_keywords(sentence_tokens(texts, profile), profile.stopwords, k, TEXT)


def merged_by_text(texts: DataFrame, profile: TextProfile) -> DataFrame:
    """The three ranked lists merged, empty for texts without keywords.

    Tokens are saved once because all three extractors read them, and dealt out by
    text, so that no extractor shuffles rows of single tokens.
    """
    both = deal_tokens(save_rows(tokens_with_breaks(texts, profile)), TEXT)
    tokens = text_tokens(texts, profile, both)
    tfidf = K.tfidf_keywords(tokens, profile.idf, profile.default_idf, profile.stopwords, 3, TEXT)
    ranked = K.textrank(K.cooccurrence_graph(tokens, profile.stopwords, profile.tags, 5, TEXT),
                        TEXT, 3)
    adjacency = K.adjacency_keywords(sentence_tokens(texts, profile, both), profile.stopwords,
                                     20, TEXT)
    every = both.select(TEXT, F.lit(0).alias("rank"), F.lit(None).cast("string").alias("term"))
    return K.merge_keywords(tfidf, ranked, adjacency, every, id_col=TEXT)


def keywords_by_text(texts: DataFrame, profile: TextProfile, prune: bool = True) -> DataFrame:
    """``text_key, keywords`` for every distinct text (empty when none)."""
    merged = merged_by_text(texts, profile)
    return merged.select(TEXT, K.prune_keywords(F.col("keywords")).alias("keywords")) if prune else merged


def per_question(questions: DataFrame, by_text: DataFrame, cols: list[str | Column]) -> DataFrame:
    """Attach per-text results to every question id carrying that text."""
    return (questions.select("question_id", text_key(F.col("question")).alias(TEXT))
            .join(by_text, TEXT).select("question_id", *cols))


def query_terms(keywords: DataFrame, profile: TextProfile) -> DataFrame:
    """Distinct search terms of each text's keywords: ``text_key, term``."""
    kws = keywords.select(TEXT, F.posexplode("keywords").alias("k", "kw"))
    tokens = profile.tokenize(kws, [TEXT, "k"], "kw")
    terms = S.search_terms(tokens, [TEXT, "k"], profile.stopwords, profile.subwords)
    # Grouped by text alone, as in all that follows.
    return terms.groupBy(TEXT).agg(F.collect_set("term").alias("held")).select(TEXT, F.explode("held").alias("term"))


# ---------------------------------------------------------------- index

# Tables in bucket folders. Without rows there are none, and the columns can't be read from them.
POSTINGS = "term string, entry_id long, tf long, dl long, bucket int"
FREQUENCIES = "term string, df long, bucket int"


@dataclass
class KnowledgeIndex:
    entries: DataFrame   # entry_id, title, path, content
    postings: DataFrame  # term, entry_id, tf, dl (and bucket, if saved)
    stats: DataFrame     # n_entries, avgdl
    dfs: DataFrame | None = None  # term, df and bucket, if saved


def entry_terms(entries: DataFrame, profile: TextProfile) -> DataFrame:
    tokens = deal_tokens(save_rows(profile.tokenize(entries.select("entry_id", "content"), ["entry_id"], "content")), "entry_id")
    return S.search_terms(tokens, ["entry_id"], profile.stopwords, profile.subwords)


def index_entries(entries: DataFrame, profile: TextProfile) -> KnowledgeIndex:
    postings, stats = S.build_index(entry_terms(entries, profile), entries)
    return KnowledgeIndex(entries, postings, stats)


def save_index(index: KnowledgeIndex, path: str) -> KnowledgeIndex:
    """Write entries, postings, document frequencies and statistics; read them back.

    Postings and frequencies lie in buckets by term, sorted by it, so that a batch of
    questions reads the buckets of its terms only. A frequent term is written by several tasks.
    """
    spark = index.entries.sparkSession
    index.entries.write.mode("overwrite").parquet(f"{path}/entries")
    bucket = S.bucket_of(F.col("term")).alias("bucket")
    (index.postings.select("*", bucket).repartition("bucket", F.pmod("entry_id", F.lit(4)))
     .sortWithinPartitions("bucket", "term", "entry_id").write.partitionBy("bucket").mode("overwrite").parquet(f"{path}/postings"))
    dfs = S.document_frequencies(spark.read.schema(POSTINGS).parquet(f"{path}/postings"))
    (dfs.select("*", bucket).repartition("bucket").sortWithinPartitions("bucket", "term")
     .write.partitionBy("bucket").mode("overwrite").parquet(f"{path}/frequencies"))
    index.stats.write.mode("overwrite").parquet(f"{path}/stats")
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> KnowledgeIndex:
    return KnowledgeIndex(spark.read.parquet(f"{path}/entries"),
                          spark.read.schema(POSTINGS).parquet(f"{path}/postings"),
                          spark.read.parquet(f"{path}/stats"),
                          spark.read.schema(FREQUENCIES).parquet(f"{path}/frequencies"))


# ---------------------------------------------------------------- answering

def matches_by_text(texts: DataFrame, index: KnowledgeIndex, profile: TextProfile) -> DataFrame:
    """``text_key, n_terms, found``: every entry that holds all terms of a text, in lists."""
    terms = query_terms(keywords_by_text(texts, profile), profile)
    return S.match_lists(terms, index.postings, index.stats, TEXT, index.dfs)


def hits_by_text(texts: DataFrame, index: KnowledgeIndex, profile: TextProfile, k: int = 1) -> DataFrame:
    """``text_key, entry_id, score`` of the ``k`` best matches of each text."""
    terms = query_terms(keywords_by_text(texts, profile), profile)
    return S.best_matches(terms, index.postings, index.stats, k, TEXT, index.dfs)


def best_entries(questions: DataFrame, index: KnowledgeIndex, profile: TextProfile) -> DataFrame:
    """One row per question: the entry that answers it and its score, or a miss with nulls."""
    best = hits_by_text(question_texts(questions), index, profile)
    return (questions.join(best, text_key(questions["question"]) == best[TEXT], "left")
            .select("question_id", "asked_at", "question", "entry_id", "score",
                    F.col("entry_id").isNotNull().alias("answered")))


def with_answers(found: DataFrame, entries: DataFrame) -> DataFrame:
    """``found``, which is read twice, with the answer that each entry gives.

    An entry can be long and answer many questions, so its text is added last. Misses
    have no entry to look up and stay out of the join.
    """
    answers = entries.select("entry_id", answer_fields(F.col("content")).alias("answer"))
    hits = found.where("answered").join(answers, "entry_id")
    misses = found.where("not answered").withColumn("answer", F.lit(None).cast("array<string>"))
    return hits.unionByName(misses).select("question_id", "asked_at", "question", "entry_id", "score", "answer", "answered")


def answer(questions: DataFrame, index: KnowledgeIndex, profile: TextProfile) -> DataFrame:
    """One row per question: its best answer, or a miss with nulls."""
    return with_answers(cut_lineage(best_entries(questions, index, profile)), index.entries)


def miss_lines(answers: DataFrame) -> DataFrame:
    """``question_id, line``: ``yyyy-MM-dd HH:mm:ss:question`` per miss, CR
    and LF turned into spaces."""
    text = F.regexp_replace(F.coalesce("question", F.lit("")), "[\r\n]", " ")
    return answers.where(~F.col("answered")).select(
        "question_id",
        F.concat(F.date_format("asked_at", "yyyy-MM-dd HH:mm:ss"), F.lit(":"), text).alias("line"))


def append_miss_log(lines: DataFrame, path: str) -> None:
    """Append miss lines to the text log at ``path``; earlier lines stay."""
    lines.select("line").write.mode("append").text(path)


# ---------------------------------------------------------------- jobs

def miss_log_path(spark: SparkSession, out_dir: str | None) -> str:
    """The log of unanswered questions: one for all runs, unless a run has a folder of its own."""
    return f"{out_dir or shared_dir(spark)}/miss_log"


def build_kb_index(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole index from the knowledge base; returns the postings."""
    out_dir = out_dir or new_run_dir(spark, "build_kb_index")
    profile = load_han_profile(spark, base)
    entries = read_knowledge_base(read_table(spark, base, "kb_lines"))
    return save_index(index_entries(entries, profile), f"{out_dir}/index").postings.drop("bucket")


def _index_and_questions(spark: SparkSession, base: str, out_dir: str):
    profile = load_han_profile(spark, base)
    entries = read_knowledge_base(read_table(spark, base, "kb_lines"))
    index = save_index(index_entries(entries, profile), f"{out_dir}/index")
    # Read for their texts and again for their answers; copies are looked for once.
    return profile, index, save_rows(load_questions(spark, base))


def find_answers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per question with the entry that answers it, or none; nothing is logged."""
    out_dir = out_dir or new_run_dir(spark, "answer_questions")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    best_entries(questions, index, profile).write.mode("overwrite").parquet(f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def answer_questions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Answer every question; misses are appended to the miss log."""
    log = miss_log_path(spark, out_dir)
    out_dir = out_dir or new_run_dir(spark, "answer_questions")
    found = find_answers(spark, base, out_dir)
    append_miss_log(miss_lines(found), log)
    return with_answers(found, load_index(spark, f"{out_dir}/index").entries)


def log_unanswered(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Append a line for every unanswered question to the miss log; earlier lines stay."""
    log = miss_log_path(spark, out_dir)
    out_dir = out_dir or new_run_dir(spark, "log_unanswered")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    lines = miss_lines(best_entries(questions, index, profile))
    lines.write.mode("overwrite").parquet(f"{out_dir}/misses")
    stored = spark.read.parquet(f"{out_dir}/misses")
    append_miss_log(stored, log)
    return stored


def unanswered_questions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "unanswered_questions")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    hit_texts = hits_by_text(question_texts(questions), index, profile).select(TEXT)
    return (questions.join(hit_texts, text_key(questions["question"]) == hit_texts[TEXT], "left_anti")
            .select("question_id", "asked_at", "question"))


def match_all_keywords(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "match_all_keywords")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    matches = matches_by_text(question_texts(questions), index, profile)
    return per_question(questions, matches, ["n_terms", F.explode("found.entry_id").alias("entry_id")]).select(
        "question_id", "entry_id", "n_terms")


def bm25_scores(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "bm25_scores")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    matches = matches_by_text(question_texts(questions), index, profile)
    return per_question(questions, matches, [F.inline("found")]).select("question_id", "entry_id", "score")


def top_hits(spark: SparkSession, base: str, k: int = 1, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "top_hits")
    profile, index, questions = _index_and_questions(spark, base, out_dir)
    hits = S.top_hits(hits_by_text(question_texts(questions), index, profile, k), index.entries, k, TEXT)
    return per_question(questions, hits,
                        ["rank", "entry_id", "score", "title", "path", "content"])


def read_kb(spark: SparkSession, base: str) -> DataFrame:
    return read_knowledge_base(read_table(spark, base, "kb_lines"))


def extract_answer(spark: SparkSession, base: str) -> DataFrame:
    entries = read_kb(spark, base)
    return entries.select("entry_id", answer_fields(F.col("content")).alias("answer"))


def analyze_for_search(spark: SparkSession, base: str) -> DataFrame:
    return entry_terms(read_kb(spark, base), load_han_profile(spark, base))


def read_questions_job(spark: SparkSession, base: str) -> DataFrame:
    return load_questions(spark, base)


def _keyword_job(spark: SparkSession, base: str, fn, cols: list[str]) -> DataFrame:
    profile = load_han_profile(spark, base)
    questions = load_questions(spark, base)
    return per_question(questions, fn(question_texts(questions), profile), cols)


def tfidf_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _keyword_job(spark, base, tfidf_by_text, ["rank", "term", "weight"])


def cooccurrence_graph(spark: SparkSession, base: str) -> DataFrame:
    return _keyword_job(spark, base, graph_by_text, ["src", "dst", "weight"])


def textrank_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _keyword_job(spark, base, textrank_by_text, ["rank", "term", "score"])


def adjacency_keywords(spark: SparkSession, base: str) -> DataFrame:
    return _keyword_job(spark, base, adjacency_by_text, ["rank", "term", "score"])


def keywords_per_question(questions: DataFrame, by_text: DataFrame) -> DataFrame:
    out = (questions.select("question_id", text_key(F.col("question")).alias(TEXT))
           .join(by_text, TEXT, "left"))
    return out.select("question_id", F.coalesce("keywords", _empty()).alias("keywords"))


def merge_keywords(spark: SparkSession, base: str) -> DataFrame:
    profile = load_han_profile(spark, base)
    questions = load_questions(spark, base)
    return keywords_per_question(questions, merged_by_text(question_texts(questions), profile))


def question_keywords(spark: SparkSession, base: str) -> DataFrame:
    profile = load_han_profile(spark, base)
    questions = load_questions(spark, base)
    return keywords_per_question(questions, keywords_by_text(question_texts(questions), profile))


def prune_keywords(spark: SparkSession, base: str) -> DataFrame:
    merged = merge_keywords(spark, base)
    return merged.select("question_id", K.prune_keywords(F.col("keywords")).alias("keywords"))
