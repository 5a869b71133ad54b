"""Topic-model preparation jobs over the Han corpus.

The stages are: clean the corpus, count the noun candidates, score them with
a corpus-level TF-IDF, cut a rank slice as the dictionary, encode documents
as dictionary-term counts and train LDA. Every function takes the folder of
input tables (``corpus_docs``, ``lexicon``, ``stopword_lines``) and returns a
DataFrame; the stages that export files write below ``out_dir``, which
defaults to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import clean as C
from textmill.operators import terms as T
from textmill.operators.segment import tokenize_runs
from textmill.plans.corpus import HanProfile, clean_corpus, clean_tokens, load_corpus, segmented
from textmill.session import cut_lineage, is_saved, new_run_dir
from textmill.sources import text_files as io
from textmill.sources.records import read_corpus as _read_corpus
from textmill.sources.tables import read_table
from textmill.sources.wordlists import merge_stopwords as _merge_stopwords
from textmill.sources.wordlists import read_lexicon as _read_lexicon
from textmill.sources.wordlists import read_stopwords as _read_stopwords

DICTIONARY_START = 0
DICTIONARY_STOP = 300
RESCORE_STOP = 100


# ---------------------------------------------------------------- readers

def read_corpus(spark: SparkSession, base: str) -> DataFrame:
    return _read_corpus(read_table(spark, base, "corpus_docs"))


def read_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return _read_stopwords(read_table(spark, base, "stopword_lines"))


def merge_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return _merge_stopwords(read_table(spark, base, "stopword_lines"))


def read_lexicon(spark: SparkSession, base: str) -> DataFrame:
    return _read_lexicon(read_table(spark, base, "lexicon"))


# ---------------------------------------------------------------- cleaning

def corpus_tokenize_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of every document: ``doc_id, pos, run, is_han``."""
    return tokenize_runs(load_corpus(spark, base).select("doc_id", "text"))


def corpus_segment_runs(spark: SparkSession, base: str) -> DataFrame:
    """Full token sequence of every document under the user lexicon."""
    return segmented(load_corpus(spark, base), HanProfile.load(spark, base))


def corpus_remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    profile = HanProfile.load(spark, base)
    return C.remove_stopwords(segmented(load_corpus(spark, base), profile), profile.stopwords)


def corpus_drop_short_tokens(spark: SparkSession, base: str, min_len: int = 2) -> DataFrame:
    profile = _lexicon_only_profile(spark, base)
    return C.drop_short_tokens(segmented(load_corpus(spark, base), profile), min_len)


def corpus_drop_ascii_tokens(spark: SparkSession, base: str) -> DataFrame:
    profile = _lexicon_only_profile(spark, base)
    return C.drop_ascii_tokens(segmented(load_corpus(spark, base), profile))


def corpus_drop_empty_documents(spark: SparkSession, base: str) -> DataFrame:
    profile = HanProfile.load(spark, base)
    return C.drop_empty_documents(clean_tokens(segmented(load_corpus(spark, base), profile),
                                               profile))


def _lexicon_only_profile(spark: SparkSession, base: str) -> HanProfile:
    from textmill.operators.segment import prepare_lexicon
    lex = _read_lexicon(read_table(spark, base, "lexicon"))
    return HanProfile(lexicon=lex, segmenter=prepare_lexicon(lex), stopwords=[])


def load_clean(spark: SparkSession, base: str) -> tuple[DataFrame, HanProfile]:
    """The clean corpus, materialised once in the shared folder, and its profile.

    Every topic statistic reads the clean tokens several times (vocabulary,
    counts, totals); checkpointing them keeps segmentation to one pass and
    lets a lost executor's work restart from the written tokens.
    """
    profile = HanProfile.load(spark, base)
    return cut_lineage(clean_corpus(load_corpus(spark, base), profile)), profile


def clean_corpus_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean token lists per document; exports tokens and the vocabulary.

    The clean corpus is written once to the shared folder and both exports
    and the returned DataFrame read from it.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_corpus")
    clean = clean_corpus(load_corpus(spark, base), HanProfile.load(spark, base))
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_corpus")
    stored = spark.read.parquet(f"{out_dir}/clean_corpus")
    io.write_tokens(stored, f"{out_dir}/tokens")
    io.write_lines(T.vocabulary(stored), "term", f"{out_dir}/vocabulary")
    return stored


# ---------------------------------------------------------------- statistics

def corpus_stats(spark: SparkSession, base: str) -> DataFrame:
    clean, _ = load_clean(spark, base)
    return T.corpus_stats(clean)


def lexicon_nouns(profile: HanProfile, tags=T.NOUN_TAGS) -> DataFrame:
    """Lexicon words with a noun tag, including words never seen in the corpus."""
    return (profile.lexicon.where(F.col("tag").isin(list(tags)))
            .select(F.col("word").alias("term")).distinct())


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return T.term_counts(clean, lexicon_nouns(profile))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return T.document_frequency(clean, lexicon_nouns(profile))


def noun_candidates(clean: DataFrame, profile: HanProfile, tags=T.NOUN_TAGS) -> DataFrame:
    """Vocabulary terms tagged as nouns: the scoring candidates."""
    return T.filter_tags(T.tag_vocabulary(T.vocabulary(clean), profile.lexicon), tags)


def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return T.tag_vocabulary(T.vocabulary(clean), profile.lexicon)


def filter_nouns(spark: SparkSession, base: str, tags=T.NOUN_TAGS) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return noun_candidates(clean, profile, tags)


def scored_candidates(clean: DataFrame, profile: HanProfile, formula: str = "documented",
                      drop_last_token: bool = False) -> DataFrame:
    """``term, cf, df, score`` of every noun candidate."""
    if drop_last_token:  # a term that only ever comes last stays a candidate, with zero counts
        counts = T.document_frequency(clean, noun_candidates(clean, profile), drop_last_token)
    else:
        counts = T.noun_stats(clean, profile.lexicon)
    return T.score_terms(counts, T.corpus_totals(clean), formula)


def corpus_tfidf(spark: SparkSession, base: str, formula: str = "documented",
                 drop_last_token: bool = False) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return scored_candidates(clean, profile, formula, drop_last_token)


def corpus_tfidf_documented(spark: SparkSession, base: str) -> DataFrame:
    return corpus_tfidf(spark, base, "documented")


def corpus_tfidf_smoothed(spark: SparkSession, base: str) -> DataFrame:
    return corpus_tfidf(spark, base, "smoothed")


def corpus_tfidf_squared(spark: SparkSession, base: str) -> DataFrame:
    return corpus_tfidf(spark, base, "squared")


def corpus_tfidf_squared_last_dropped(spark: SparkSession, base: str) -> DataFrame:
    return corpus_tfidf(spark, base, "squared", drop_last_token=True)


def restrict_to_terms(spark: SparkSession, base: str) -> DataFrame:
    """Positions (within the clean tokens) of candidate-noun occurrences."""
    clean, profile = load_clean(spark, base)
    nouns = noun_candidates(clean, profile).select("term")
    occ = clean.select("doc_id", F.posexplode("tokens").alias("pos", "term"))
    return (occ.join(nouns, "term", "left_semi")
            .select("doc_id", F.col("pos").cast("int").alias("pos"), "term"))


# ---------------------------------------------------------------- ranking

def noun_counts(clean: DataFrame, profile: HanProfile) -> DataFrame:
    return T.noun_stats(clean, profile.lexicon).select("term", "cf")


def noun_term_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Noun counts, exported as ``term cf`` lines in descending count order."""
    out_dir = out_dir or new_run_dir(spark, "noun_term_counts")
    clean, profile = load_clean(spark, base)
    counts = cut_lineage(noun_counts(clean, profile))
    io.write_term_values(counts, "cf", f"{out_dir}/term_counts", T.count_order())
    return counts


def rank_by_count(spark: SparkSession, base: str, k: int | None = None) -> DataFrame:
    clean, profile = load_clean(spark, base)
    return T.rank_terms(noun_counts(clean, profile), T.count_order(), k).select(
        "rank", "term", "cf")


def rank_by_score(spark: SparkSession, base: str, formula: str = "documented") -> DataFrame:
    clean, profile = load_clean(spark, base)
    scored = scored_candidates(clean, profile, formula)
    return T.rank_terms(scored, T.score_order()).select("rank", "term", "score")


def formula_overlap(spark: SparkSession, base: str, size: int = DICTIONARY_STOP) -> DataFrame:
    """How many of the top ``size`` terms the three score formulas share."""
    clean, profile = load_clean(spark, base)
    counts = cut_lineage(T.noun_stats(clean, profile.lexicon))
    stats = T.corpus_totals(clean)
    slices = {f: T.select_dictionary(T.score_terms(counts, stats, f), 0, size)
              .select("term").withColumn("f_" + f, F.lit(True))
              for f in T.FORMULAS}
    rows = None
    pairs = [("documented", "smoothed"), ("documented", "squared"), ("smoothed", "squared")]
    for a, b in pairs:
        both = slices[a].join(slices[b], "term", "full_outer")
        row = both.agg(
            F.sum(F.when(F.col("f_" + a) & F.col("f_" + b), 1).otherwise(0)).cast("long")
            .alias("shared"),
            F.sum(F.when(F.col("f_" + a) & F.col("f_" + b).isNull(), 1).otherwise(0))
            .cast("long").alias("only_a"),
            F.sum(F.when(F.col("f_" + a).isNull() & F.col("f_" + b), 1).otherwise(0))
            .cast("long").alias("only_b"),
        ).fillna(0).select(F.lit(a).alias("formula_a"), F.lit(b).alias("formula_b"), "shared",
                           "only_a", "only_b")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def topic_dictionary(spark: SparkSession, base: str, start: int = DICTIONARY_START,
                     stop: int = DICTIONARY_STOP, out_dir: str | None = None) -> DataFrame:
    """The dictionary slice; exports all scores in rank order and the dictionary.

    The term statistics are saved with them, so that ``rescore_dictionary`` can
    cut another dictionary from the same folder.
    """
    out_dir = out_dir or new_run_dir(spark, "topic_dictionary")
    clean, profile = load_clean(spark, base)
    save_term_statistics(clean, profile, f"{out_dir}/term_statistics")
    scored = cut_lineage(score_saved(spark, f"{out_dir}/term_statistics"))
    write_scores(scored, f"{out_dir}/term_scores")
    dictionary = cut_lineage(T.select_dictionary(scored, start, stop))
    write_dictionary(dictionary, f"{out_dir}/dictionary")
    return dictionary


def write_scores(scored: DataFrame, path: str) -> None:
    """``term score`` lines in rank order, scores as plain decimals."""
    io.write_lines(scored, F.concat_ws(" ", "term", _decimal_text("score")), path,
                   order_by=T.score_order())


def _decimal_text(col: str):
    return F.col(col).cast("decimal(38,18)").cast("string")


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """One term per line in ``term_id`` order, no final newline.

    A dictionary is a rank slice, as long as its caller asked for.
    """
    rows = dictionary.orderBy("term_id").select("term").toLocalIterator()
    io.write_one_file(dictionary.sparkSession, (r["term"] for r in rows), path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``term_id, term`` from a dictionary file; the line number is the id."""
    return io.read_numbered_lines(spark, path).select(
        F.col("line_no").cast("int").alias("term_id"), F.col("line").alias("term"))


def save_term_statistics(clean: DataFrame, profile: HanProfile, path: str) -> None:
    """Store ``term, cf, df`` of the candidates and the corpus totals."""
    T.noun_stats(clean, profile.lexicon).write.mode("overwrite").parquet(f"{path}/terms")
    T.corpus_totals(clean).write.mode("overwrite").parquet(f"{path}/totals")


def score_saved(spark: SparkSession, path: str) -> DataFrame:
    """Scores from saved term statistics."""
    return T.score_terms(spark.read.parquet(f"{path}/terms"), spark.read.parquet(f"{path}/totals"), "documented")


def rescore_from_statistics(spark: SparkSession, path: str, start: int = 0,
                            stop: int = RESCORE_STOP, out_dir: str | None = None) -> DataFrame:
    """Re-cut the dictionary from saved statistics, without the corpus."""
    scored = score_saved(spark, path)
    dictionary = T.select_dictionary(scored, start, stop)
    if out_dir:
        write_scores(scored, f"{out_dir}/term_scores")
        write_dictionary(dictionary, f"{out_dir}/dictionary")
    return dictionary


def rescore_dictionary(spark: SparkSession, base: str, start: int = 0,
                       stop: int = RESCORE_STOP, out_dir: str | None = None) -> DataFrame:
    """Re-cut the dictionary from the term statistics saved in ``out_dir``.

    The corpus is only read when an earlier job has not saved them there.
    """
    out_dir = out_dir or new_run_dir(spark, "rescore_dictionary")
    if not is_saved(spark, f"{out_dir}/term_statistics/totals"):
        save_term_statistics(*load_clean(spark, base), f"{out_dir}/term_statistics")
    return rescore_from_statistics(spark, f"{out_dir}/term_statistics", start, stop, out_dir)


# ---------------------------------------------------------------- matrix

def sparse_counts(clean: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``doc_id, term_id, tf`` for dictionary terms (rows with tf >= 1).

    The dictionary is a rank slice of bounded size and is broadcast.
    """
    tf = T.document_term_frequency(clean)
    return (tf.join(F.broadcast(dictionary.select("term_id", "term")), "term")
            .select("doc_id", "term_id", F.col("tf").cast("long").alias("tf")))


def document_term_counts(spark: SparkSession, base: str, start: int = DICTIONARY_START,
                         stop: int = DICTIONARY_STOP) -> DataFrame:
    clean, profile = load_clean(spark, base)
    dictionary = T.select_dictionary(scored_candidates(clean, profile), start, stop)
    return sparse_counts(clean, dictionary)


def vectorize(clean: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``doc_id, features`` count vectors in dictionary order; zero rows kept.

    Only the dictionary (a bounded rank slice) is brought to the driver to
    build the vocabulary of Spark ML's ``CountVectorizerModel``.
    """
    terms = [r["term"] for r in dictionary.orderBy("term_id").select("term").collect()]
    model = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    return model.transform(clean).select("doc_id", "features")


def dense_counts(vectors: DataFrame) -> DataFrame:
    return vectors.select("doc_id",
                          vector_to_array("features").cast("array<bigint>").alias("counts"))


def write_matrix(counts: DataFrame, path: str) -> None:
    """One line of space-separated counts per document, in ``doc_id`` order."""
    io.write_lines(counts, F.array_join(F.col("counts").cast("array<string>"), " "), path,
                   order_by=[F.col("doc_id")])


def export_matrix(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dense dictionary-term counts per clean document, exported as text.

    Uses the dictionary that ``topic_dictionary`` wrote to ``out_dir``, or first
    writes one there.
    """
    out_dir = out_dir or new_run_dir(spark, "export_matrix")
    clean, profile = load_clean(spark, base)
    if not is_saved(spark, f"{out_dir}/dictionary"):
        write_dictionary(T.select_dictionary(scored_candidates(clean, profile), DICTIONARY_START, DICTIONARY_STOP),
                         f"{out_dir}/dictionary")
    dictionary = read_dictionary(spark, f"{out_dir}/dictionary")
    counts = dense_counts(vectorize(clean, dictionary))
    write_matrix(counts, f"{out_dir}/matrix")
    return counts


def prepare_topics(spark: SparkSession, base: str, start: int = DICTIONARY_START,
                   stop: int = DICTIONARY_STOP, out_dir: str | None = None) -> DataFrame:
    """The whole preparation job; returns the sparse matrix.

    Writes tokens, vocabulary, noun counts, term scores, the dictionary and
    the dense matrix. The clean corpus and the candidate statistics are
    materialised once and shared by all stages.
    """
    out_dir = out_dir or new_run_dir(spark, "prepare_topics")
    clean, profile = load_clean(spark, base)
    io.write_tokens(clean, f"{out_dir}/tokens")
    io.write_lines(T.vocabulary(clean), "term", f"{out_dir}/vocabulary")
    counts = cut_lineage(T.noun_stats(clean, profile.lexicon))
    io.write_term_values(counts.select("term", "cf"), "cf", f"{out_dir}/term_counts",
                         T.count_order())
    scored = cut_lineage(T.score_terms(counts, T.corpus_totals(clean), "documented"))
    write_scores(scored, f"{out_dir}/term_scores")
    dictionary = cut_lineage(T.select_dictionary(scored, start, stop))
    write_dictionary(dictionary, f"{out_dir}/dictionary")
    write_matrix(dense_counts(vectorize(clean, dictionary)), f"{out_dir}/matrix")
    return sparse_counts(clean, dictionary)


# ---------------------------------------------------------------- topics

def nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.exists(vector_to_array("features"), lambda x: x > 0))


def fit_topics(vectors: DataFrame, k: int = 10, seed: int = 7, max_iter: int = 20):
    """Train LDA on non-zero count vectors."""
    lda = LDA(k=k, seed=seed, maxIter=max_iter, featuresCol="features")
    return lda.fit(nonzero_vectors(vectors))


def describe_topics(model, dictionary: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: each topic's top dictionary terms."""
    topics = model.describeTopics(n)
    zipped = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights"))
                           .alias("rank", "tw"))
    return (zipped.join(F.broadcast(dictionary.select("term_id", "term")),
                        zipped["tw.termIndices"] == dictionary["term_id"])
            .select(F.col("topic").cast("int").alias("topic"),
                    F.col("rank").cast("int").alias("rank"), "term",
                    F.col("tw.termWeights").alias("weight")))


def topic_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    clean, profile = load_clean(spark, base)
    dictionary = cut_lineage(T.select_dictionary(scored_candidates(clean, profile), DICTIONARY_START, DICTIONARY_STOP))
    return cut_lineage(vectorize(clean, dictionary)), dictionary


def lda_topics(spark: SparkSession, base: str, k: int = 10, n: int = 10, seed: int = 7,
               out_dir: str | None = None) -> DataFrame:
    """Train LDA on the count matrix; save the model and topic descriptions."""
    out_dir = out_dir or new_run_dir(spark, "lda_topics")
    vectors, dictionary = topic_inputs(spark, base)
    model = fit_topics(vectors, k, seed)
    model.write().overwrite().save(f"{out_dir}/model")
    topics = describe_topics(model, dictionary, n)
    topics.write.mode("overwrite").parquet(f"{out_dir}/topics")
    return spark.read.parquet(f"{out_dir}/topics")


def topic_mixtures(model, vectors: DataFrame) -> DataFrame:
    return (model.transform(nonzero_vectors(vectors))
            .select("doc_id", vector_to_array("topicDistribution").alias("mixture")))


def document_topic_mixtures(spark: SparkSession, base: str, k: int = 10, seed: int = 7,
                            out_dir: str | None = None) -> DataFrame:
    """Topic mixture of every document with at least one dictionary term.

    Uses the model that ``lda_topics`` saved in ``out_dir``, or trains one.
    """
    out_dir = out_dir or new_run_dir(spark, "document_topic_mixtures")
    vectors, _ = topic_inputs(spark, base)
    if not is_saved(spark, f"{out_dir}/model/metadata"):
        fit_topics(vectors, k, seed).write().overwrite().save(f"{out_dir}/model")
    return topic_mixtures(LocalLDAModel.load(f"{out_dir}/model"), vectors)


# ---------------------------------------------------------------- exports

def tokens_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write tokens in ``doc_id`` order and read them back by line number."""
    out_dir = out_dir or new_run_dir(spark, "tokens_export")
    clean, _ = load_clean(spark, base)
    ranked = cut_lineage(T.with_global_rank(clean, [F.col("doc_id")], "line_no"))
    io.write_lines(ranked, F.array_join("tokens", " "), f"{out_dir}/tokens",
                   order_by=[F.col("line_no")])
    back = io.read_numbered_lines(spark, f"{out_dir}/tokens")
    return (back.join(ranked.select("doc_id", "line_no"), "line_no")
            .select("doc_id", "line", F.split("line", " ", -1).alias("tokens")))


def vocabulary_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "vocabulary_export")
    clean, _ = load_clean(spark, base)
    io.write_lines(T.vocabulary(clean), "term", f"{out_dir}/vocabulary")
    return io.read_lines(spark, f"{out_dir}/vocabulary").select(F.col("line").alias("term"))


def term_counts_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "term_counts_export")
    clean, profile = load_clean(spark, base)
    io.write_term_values(noun_counts(clean, profile), "cf", f"{out_dir}/term_counts",
                         T.count_order())
    back = io.read_numbered_lines(spark, f"{out_dir}/term_counts")
    term, value = io.split_term_value(F.col("line"))
    return back.select("line_no", "line", term.alias("term"), value.cast("long").alias("cf"))


def term_scores_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "term_scores_export")
    clean, profile = load_clean(spark, base)
    write_scores(scored_candidates(clean, profile), f"{out_dir}/term_scores")
    back = io.read_numbered_lines(spark, f"{out_dir}/term_scores")
    term, value = io.split_term_value(F.col("line"))
    return back.select("line_no", "line", term.alias("term"),
                       value.cast("double").alias("score"))


def dictionary_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "dictionary_export")
    clean, profile = load_clean(spark, base)
    write_dictionary(T.select_dictionary(scored_candidates(clean, profile), DICTIONARY_START, DICTIONARY_STOP),
                     f"{out_dir}/dictionary")
    return read_dictionary(spark, f"{out_dir}/dictionary")


# ---------------------------------------------------------------- any token profile

def tagged_candidates(clean: DataFrame, tags: DataFrame, allowed=T.NOUN_TAGS) -> DataFrame:
    """Vocabulary terms whose tag in ``tags`` (``word, tag``) is allowed."""
    return T.filter_tags(T.tag_vocabulary(T.vocabulary(clean), tags), allowed)


def dictionary_from_tokens(clean: DataFrame, tags: DataFrame, start: int = DICTIONARY_START,
                           stop: int = DICTIONARY_STOP, formula: str = "documented") -> DataFrame:
    """The topic dictionary of any clean corpus ``doc_id, tokens`` and tag table.

    The clean corpus is materialised once; vocabulary, counts and totals all
    read it.
    """
    clean = cut_lineage(clean)
    counts = T.document_frequency(clean, tagged_candidates(clean, tags))
    return T.select_dictionary(T.score_terms(counts, T.corpus_stats(clean), formula), start, stop)
