"""Words that the corpus uses but the lexicon lacks: splitting texts with them,
measuring how well they are found, and proposing them as lexicon entries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.text import IS_HAN
from textmill.operators.characters import learn_places
from textmill.operators.segment import SegmentLexicon, prepare_lexicon, segment_runs
from textmill.operators.terms import with_global_rank
from textmill.plans.corpus import load_corpus
from textmill.session import broadcast_if_small, cut_lineage, new_run_dir, ship_by_value
from textmill.sources.tables import read_table
from textmill.sources.text_files import write_lines
from textmill.sources.wordlists import read_lexicon, read_stopwords


def is_long_han() -> Column:
    """Whether ``word`` has two or more characters, all Han."""
    return (F.length("word") >= 2) & F.col("word").rlike(IS_HAN)


def find_unknown_words(docs: DataFrame, lexicon: DataFrame, min_count: int = 3) -> SegmentLexicon:
    """A segmenter for ``lexicon`` and the unknown words of ``docs``.

    The character model splits what the lexicon leaves as single characters. Words
    that it finds ``min_count`` times or more join the lexicon, with their share of
    the corpus as frequency, and so do neighbours that belong together. So they are
    also found where a lexicon word overlaps them. Rarer ones are left to the
    character model in each text.
    """
    places = learn_places(lexicon)
    first = cut_lineage(segment_runs(docs, replace(prepare_lexicon(lexicon), places=places)))
    # Looked at once for each word, not at every place.
    counts = cut_lineage(first.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                         ).where(F.col("word").rlike(IS_HAN))
    corpus_size = counts.agg(F.sum("n")).first()[0] or 1
    lexicon_size = lexicon.agg(F.sum("freq")).first()[0] or 1
    new = counts.where(is_long_han() & (F.col("n") >= min_count)).join(lexicon, "word", "left_anti")
    loose = cut_lineage(new.unionByName(counts.where((F.length("word") == 1) & (F.col("n") >= min_count))))
    found = (new.unionByName(join_neighbours(first, loose, min_count)).groupBy("word").agg(F.max("n").alias("n"))
             .join(lexicon, "word", "left_anti")
             .select("word", F.ceil(F.col("n") * F.lit(lexicon_size / corpus_size)).alias("freq"), F.lit("x").alias("tag")))
    extended = cut_lineage(lexicon.select("word", "freq", "tag").unionByName(found))
    return replace(prepare_lexicon(extended), places=places)


def join_neighbours(tokens: DataFrame, loose: DataFrame, min_count: int, share: float = 0.5) -> DataFrame:
    """``word, n``: neighbouring pieces that are parts of one word.

    The character model cuts a long unknown word into short ones. Its parts then
    seldom stand apart: two pieces of ``loose`` (``word, n``) are joined if they are
    neighbours in at least ``share`` of the places of each.
    """
    pairs = tokens.select(F.explode(F.arrays_zip(
        F.col("tokens").alias("left"), F.slice("tokens", 2, F.size("tokens")).alias("right"))).alias("p")).select("p.*")
    for side in ("left", "right"):
        pairs = pairs.join(broadcast_if_small(loose.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}"))), side)
    return (pairs.groupBy("left", "right").agg(
                F.count(F.lit(1)).alias("n"), F.first(F.greatest("n_left", "n_right")).alias("most"))
            .where((F.col("n") >= min_count) & (F.col("n") >= share * F.col("most")))
            .select(F.concat("left", "right").alias("word"), "n"))


def segment_unknown_words(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, tokens`` of all documents, unknown words kept whole."""
    docs = cut_lineage(load_corpus(spark, base).select("doc_id", "text"))
    lexicon = cut_lineage(read_lexicon(read_table(spark, base, "lexicon")))
    return segment_runs(docs, find_unknown_words(docs, lexicon))


def placed_words(docs: DataFrame, lex: SegmentLexicon) -> DataFrame:
    """``doc_id, start, word`` for all tokens of two or more characters.

    ``start`` counts the characters of all tokens before the word, so two
    segmentations of one text give equal words at one place the same ``start``.
    Single characters, the larger part of many texts, are left out before rows are made.
    """
    ship_by_value(__name__)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            words = lists.flatten()
            lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            before = np.concatenate([[0], np.cumsum(lengths)])
            starts, long = before[:-1] - np.repeat(before[ends[:-1]], sizes), lengths > 1
            kept = np.concatenate([[0], np.cumsum(long)])[ends]
            placed = pa.StructArray.from_arrays([pa.array(starts[long]), words.filter(pa.array(long))], ["start", "word"])
            yield pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), placed)

    # Marked non-deterministic, or the optimiser copies it into a filter and runs it twice.
    placed = F.arrow_udf(place, "array<struct<start: bigint, word: string>>").asNondeterministic()("tokens")
    return segment_runs(docs, lex).select("doc_id", F.inline(placed))


def recall_of_held_back(docs: DataFrame, lexicon: DataFrame, every: int = 10) -> DataFrame:
    """How many words are found again after every tenth was taken out of the lexicon.

    By word length: ``n_held`` places of held-back words, ``n_found`` of them found
    with the same start and end, ``n_new`` words found that the reduced lexicon
    lacks, and recall and precision from these. Words that the whole lexicon lacks too
    count as new, so precision is a lower bound.
    """
    ranked = with_global_rank(lexicon.where(is_long_han()).select("word"), [F.col("word")])
    held = cut_lineage(ranked.where(F.col("rank") % every == 0).select("word"))
    known = cut_lineage(lexicon.join(held, "word", "left_anti"))
    truth = placed_words(docs, prepare_lexicon(lexicon)).join(broadcast_if_small(held), "word", "left_semi")
    trial = placed_words(docs, find_unknown_words(docs, known)).where(is_long_han()).join(
        broadcast_if_small(known.select("word")), "word", "left_anti")
    places = (truth.withColumn("held", F.lit(1)).withColumn("new", F.lit(0))
              .unionByName(trial.withColumn("held", F.lit(0)).withColumn("new", F.lit(1)))
              .groupBy("doc_id", "start", "word").agg(F.max("held").alias("held"), F.max("new").alias("new")))
    counts = places.groupBy(F.length("word").alias("length")).agg(
        F.sum("held").cast("long").alias("n_held"), F.sum(F.col("held") * F.col("new")).cast("long").alias("n_found"),
        F.sum("new").cast("long").alias("n_new"))
    return counts.select("*", F.try_divide("n_found", "n_held").alias("recall"),
                         F.try_divide("n_found", "n_new").alias("precision"))


def unknown_word_recall(spark: SparkSession, base: str) -> DataFrame:
    """``recall_of_held_back`` for the corpus and the lexicon."""
    docs = cut_lineage(load_corpus(spark, base).select("doc_id", "text"))
    return recall_of_held_back(docs, cut_lineage(read_lexicon(read_table(spark, base, "lexicon"))))


def tag_by_ending(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``words`` with the ``tag`` of the lexicon words that share their longest ending.

    Of these the tag with the largest total frequency wins, ties going to the
    smallest. Entries tagged ``x`` don't count; a word is tagged ``x`` if no other
    entry has its last character.
    """
    tagged = lexicon.where("tag <> 'x'")
    longest = tagged.agg(F.max(F.length("word"))).first()[0] or 0

    def endings(word: str) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.length(word), F.lit(max(longest, 1))))
        return F.explode(F.transform(lengths, lambda n: F.right(F.col(word), n))).alias("ending")

    best = (tagged.select("tag", "freq", endings("word")).groupBy("ending", "tag").agg(F.sum("freq").alias("freq"))
            .groupBy("ending").agg(F.min(F.struct((-F.col("freq")).alias("less"), "tag")).alias("best")))
    found = (words.select("word", endings("word")).join(best, "ending")
             .groupBy("word").agg(F.max_by("best.tag", F.length("ending")).alias("tag")))
    return words.join(found, "word", "left").withColumn("tag", F.coalesce("tag", F.lit("x")))


def propose_lexicon_words(spark: SparkSession, base: str) -> DataFrame:
    """``word, freq, df, tag`` of all words that the lexicon and the stop lists lack.

    They are also written to a fresh shared folder, as ``word freq tag`` lines that
    ``read_lexicon_file`` reads.
    """
    lexicon = cut_lineage(read_lexicon(read_table(spark, base, "lexicon")))
    known = lexicon.select("word").unionByName(
        read_stopwords(read_table(spark, base, "stopword_lines")).select(F.col("term").alias("word")))
    docs = cut_lineage(load_corpus(spark, base).select("doc_id", "text"))
    counts = (segment_runs(docs, find_unknown_words(docs, lexicon))
              .select("doc_id", F.explode("tokens").alias("word")).where(is_long_han())
              .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("word").agg(F.sum("n").alias("freq"), F.count(F.lit(1)).alias("df")))
    proposed = cut_lineage(tag_by_ending(cut_lineage(counts.join(known, "word", "left_anti")), lexicon))
    write_lines(proposed, F.concat_ws(" ", "word", "freq", "tag"), f"{new_run_dir(spark, 'proposed-words')}/lexicon",
                mode="error")
    return proposed
