"""Retrieval over a knowledge base: search terms, inverted index, matching
every query term, BM25 scoring and the best hit per question.

The index is a table of postings ``term, entry_id, tf, dl``, the number of
entries of each term, and the entry count and mean entry length. Matching is a conjunction: an entry answers a
question only if it holds all of the question's distinct query terms. Posting
lists are compared inside tasks (``ranking``), so that common terms don't fan
out into shuffled pairs; no question-entry pair is ever sampled away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import IS_HAN
from textmill.operators.ranking import find_entries, term_sets
from textmill.session import broadcast_if_small, save_rows

# Scores are ordered after rounding, so equal sums added in another order tie.
RANK_PLACES = 12
# Folders that the postings of a saved index are dealt into by term.
BUCKETS = 64
K1 = 1.2
B = 0.75


def search_terms(tokens: DataFrame, keys: list[str], stopwords: list[str],
                 subwords: DataFrame | None = None) -> DataFrame:
    """``keys + [pos, term]`` search terms of token sequences ``keys + [tokens]``.

    Each Han word longer than 2 characters is followed by its 2- and then
    3-character sub-words found in ``subwords`` (column ``word``), left to
    right; a word is never its own sub-word. Terms are lower-cased; stop words
    and one-character non-Han terms are dropped; ``pos`` counts the kept terms from 0.
    """
    words = tokens.select(*keys, F.posexplode("tokens").alias("wpos", "term"))
    parts = words.select(*keys, "wpos", F.lit(0).alias("sub_len"), F.lit(0).alias("sub_at"), "term")
    if subwords is not None:
        long_han = words.where((F.length("term") > 2) & F.col("term").rlike(IS_HAN))
        subs = (long_han
                .select(*keys, "wpos", "term",
                        F.explode(F.array(F.lit(2), F.lit(3))).alias("sub_len"))
                .where(F.col("sub_len") < F.length("term"))
                .select(*keys, "wpos", "term", "sub_len",
                        F.explode(F.sequence(F.lit(0), F.length("term") - F.col("sub_len")))
                        .alias("sub_at"))
                .select(*keys, "wpos", "sub_len", "sub_at",
                        F.substring("term", F.col("sub_at") + 1, F.col("sub_len")).alias("term")))
        lex = broadcast_if_small(subwords.select(F.col("word").alias("term")).distinct())
        parts = parts.unionByName(subs.join(lex, "term", "left_semi"))
    lowered = parts.withColumn("term", F.lower("term"))
    if stopwords:
        stop_df = tokens.sparkSession.createDataFrame([(w,) for w in stopwords], "term string")
        lowered = lowered.join(F.broadcast(stop_df), "term", "left_anti")
    kept = lowered.where((F.length("term") >= 2) | F.col("term").rlike(IS_HAN))
    order = Window.partitionBy(*keys).orderBy("wpos", "sub_len", "sub_at")
    return kept.select(*keys, (F.row_number().over(order) - 1).cast("int").alias("pos"), "term")


def build_index(terms: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings ``term, entry_id, tf, dl`` and one-row ``n_entries, avgdl``.

    Every entry counts for the statistics, also entries without terms.
    """
    tf = terms.groupBy("entry_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    postings = save_rows(tf.select("term", "entry_id", "tf", F.sum("tf").over(Window.partitionBy("entry_id")).alias("dl")))
    dl = postings.groupBy("entry_id").agg(F.max("dl").alias("dl"))
    stats = (entries.select("entry_id").join(dl, "entry_id", "left")
             .agg(F.count(F.lit(1)).alias("n_entries"),
                  (F.coalesce(F.sum("dl"), F.lit(0)) / F.count(F.lit(1))).alias("avgdl")))
    return postings, stats


def document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def bucket_of(term: Column) -> Column:
    """The part of a saved index that a term lies in."""
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def look_up(query_terms: DataFrame, postings: DataFrame, dfs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The postings and document frequencies of the terms asked for.

    Of a saved index only the buckets of these terms are read, and only their
    postings take part in what follows. Frequencies are those saved with it
    (``dfs``), or counted from the postings of these terms.
    """
    asked = query_terms.select("term").distinct()
    sent = broadcast_if_small(asked)

    def of_asked(table: DataFrame) -> DataFrame:
        return (table.where(F.col("bucket").isin(buckets)).drop("bucket") if "bucket" in table.columns else table).join(
            sent, "term", "left_semi")

    buckets = []
    if "bucket" in postings.columns:
        buckets = [r[0] for r in asked.select(bucket_of(F.col("term"))).distinct().collect()]
    found = of_asked(postings)
    return found, document_frequencies(found) if dfs is None else of_asked(dfs)


def number_terms(sets: DataFrame, numbers: DataFrame, every: bool) -> DataFrame:
    """Each of the ``sets`` (``set_key, held``) once, with the numbers of its terms, which are shorter than the terms.

    A term that no entry has gets -1. Where an entry must hold ``every`` term, sets with such a term are left out.
    """
    terms = sets.dropDuplicates(["set_key"]).select("set_key", F.explode("held").alias("term")).join(numbers, "term", "left")
    numbered = terms.groupBy("set_key").agg(F.collect_list(F.coalesce("number", F.lit(-1))).alias("held"))
    return numbered.where(~F.array_contains("held", F.lit(-1))) if every else numbered


def find_by_terms(query_terms: DataFrame, postings: DataFrame, stats: DataFrame, qid: str, dfs: DataFrame | None,
                  every: bool, k: int | None, digits: int, partial: bool = False) -> DataFrame:
    """``qid, n_terms, found``: entries with every query term, or any, and their BM25 scores, in one or more lists.

    With ``k``, only the best ``k`` entries are listed, each with its ``rank`` from 0; ties of
    rounded scores go to the smaller ``entry_id``. With ``partial``, questions are left out
    if an entry holds all their terms.
    """
    sets = save_rows(term_sets(query_terms, qid))
    postings, dfs = look_up(sets.select(F.explode("held").alias("term")), postings, dfs)
    dfs = save_rows(dfs.withColumn("number", F.monotonically_increasing_id()))
    size = dfs.agg(F.sum("df")).first()[0] or 0
    sent = broadcast_if_small(dfs)
    weighed = postings.join(sent, "term").crossJoin(F.broadcast(stats)).drop("term").withColumnRenamed("number", "term")
    asked = save_rows(number_terms(sets.select("set_key", "held"), sent.select("term", "number"), every))
    found = find_entries(asked, weighed, term_score(), size, every, k, digits, partial)
    if k is not None:
        best = Window.partitionBy("set_key").orderBy(F.round("score", digits).desc(), "entry_id")
        most = F.max("n_shared").over(Window.partitionBy("set_key"))
        found = found.select("set_key", F.inline("found")).withColumn("most", most).withColumn(
            "rank", (F.row_number().over(best) - 1).cast("int")).where(F.col("rank") < k)
    found = found.join(sets.select(qid, "set_key", F.size("held").alias("n_terms")), "set_key").drop("set_key")
    return found.where("most < n_terms") if partial else found


def match_lists(query_terms: DataFrame, postings: DataFrame, stats: DataFrame,
                qid: str = "question_id", dfs: DataFrame | None = None) -> DataFrame:
    """``qid, n_terms, found``: all entries holding every query term, in lists of ``entry_id, score, n_shared``.

    Pairs can be far more numerous than questions, so the lists are best unpacked last.
    """
    return find_by_terms(query_terms, postings, stats, qid, dfs, True, None, RANK_PLACES)


def best_matches(query_terms: DataFrame, postings: DataFrame, stats: DataFrame, k: int = 1,
                 qid: str = "question_id", dfs: DataFrame | None = None) -> DataFrame:
    """``qid, entry_id, score``: the ``k`` best entries of those holding every query term."""
    return find_by_terms(query_terms, postings, stats, qid, dfs, True, k, RANK_PLACES).select(qid, "entry_id", "score")


def match_all_terms(query_terms: DataFrame, postings: DataFrame,
                    qid: str = "question_id", dfs: DataFrame | None = None) -> DataFrame:
    """``qid, entry_id, term, tf, dl, df, n_terms`` for entries holding every
    distinct query term of their question (one row per matched term)."""
    # Without scores, the totals of the index don't matter.
    totals = postings.sparkSession.range(1).select(F.lit(1).alias("n_entries"), F.lit(1.0).alias("avgdl"))
    pairs = match_lists(query_terms, postings, totals, qid, dfs).select(qid, "n_terms", F.inline("found")).drop("score", "n_shared")
    asked = query_terms.select(qid, "term").distinct()
    postings, dfs = look_up(asked, postings, dfs)
    return pairs.join(asked, qid).join(postings, ["term", "entry_id"]).join(dfs, "term").select(
        qid, "entry_id", "term", "tf", "dl", "df", "n_terms")


def term_score(k1: float = K1, b: float = B):
    """What one term adds to the BM25 score of an entry (``tf, dl, df`` and the index statistics)."""
    tf = F.col("tf").cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.col("avgdl"))
    idf = F.log(F.col("n_entries") / (F.col("df") + F.lit(1.0))) + F.lit(1.0)
    return idf * tf * F.lit(k1 + 1.0) / (tf + norm)


def bm25(matched: DataFrame, stats: DataFrame, qid: str = "question_id",
         k1: float = K1, b: float = B) -> DataFrame:
    """``qid, entry_id, score``: BM25 over the matched terms of each pair.

    ``idf = ln(E / (df + 1)) + 1`` with ``E`` entries and mean length
    ``avgdl`` from the one-row ``stats``.
    """
    return (matched.crossJoin(F.broadcast(stats))
            .groupBy(qid, "entry_id").agg(F.sum(term_score(k1, b)).alias("score")))


def closest_entries(query_terms: DataFrame, postings: DataFrame, stats: DataFrame, k: int = 3,
                    qid: str = "question_id", dfs: DataFrame | None = None, partial: bool = False) -> DataFrame:
    """``qid, rank, entry_id, score, n_shared, n_terms``: the ``k`` best entries holding any query term.

    Scores are BM25 over the terms that the entry holds; ties go to the smaller ``entry_id``.
    With ``partial``, only questions that no entry matches in full are looked at.
    """
    return find_by_terms(query_terms, postings, stats, qid, dfs, False, k, 9, partial).select(
        qid, "rank", "entry_id", "score", "n_shared", "n_terms")


def stem_terms(terms: DataFrame, stems: DataFrame) -> DataFrame:
    """``terms`` with ``stem``: the stem that ``stems`` (``term, stem``) has for the term, else the term itself.

    Each term is looked up once. A term listed with several stems gets the smallest.
    """
    known = stems.where("stem is not null").groupBy(F.col("term").alias("_term")).agg(F.min("stem").alias("_stem"))
    return terms.join(known, F.col("term") == F.col("_term"), "left").withColumn(
        "stem", F.coalesce("_stem", "term")).drop("_term", "_stem")


def top_hits(scores: DataFrame, entries: DataFrame, k: int = 1,
             qid: str = "question_id") -> DataFrame:
    """Best ``k`` entries per question (ties to the smaller entry_id) with
    their stored fields; ``rank`` from 0."""
    w = Window.partitionBy(qid).orderBy(F.round("score", RANK_PLACES).desc(),
                                        F.col("entry_id").asc())
    best = (scores.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("rank") < k))
    return best.join(entries, "entry_id").select(qid, "rank", "entry_id", "score", "title",
                                                 "path", "content")
