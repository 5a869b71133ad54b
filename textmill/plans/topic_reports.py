"""Reports on trained topics: how well their terms belong together, and how they change over time."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.plans import topics
from textmill.session import cut_lineage


def topic_terms(model, dictionary: DataFrame, n: int = 10) -> DataFrame:
    """``topic, terms, ids``: the ``n`` top terms of each topic, highest weight first."""
    ranked = topics.describe_topics(model, dictionary, n).join(F.broadcast(dictionary.select("term_id", "term")), "term")
    return ranked.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term", "term_id"))).alias("t")).select(
        "topic", F.col("t.term").alias("terms"), F.col("t.term_id").alias("ids"))


def coherence(described: DataFrame, vectors: DataFrame) -> DataFrame:
    """``described`` (``k, topic, terms, ids``) with ``coherence`` and ``model_coherence`` instead of ``ids``.

    The coherence of a topic is the mean of ``ln((D(a, b) + 1) / D(a))`` over the
    pairs of its terms, ``a`` before ``b``, where ``D`` counts the documents of
    ``vectors`` (``features``) that hold them. Only pairs of top terms are counted.
    """
    place = lambda name: F.posexplode("ids").alias(f"at_{name}", name)
    pairs = described.select("k", "topic", "ids", place("a")).select("k", "topic", "at_a", "a", place("b")).where("at_a < at_b")
    pairs = cut_lineage(pairs.select("k", "topic", "a", "b"))
    wanted = pairs.select("a", "b").unionAll(pairs.select("a", F.col("a").alias("b"))).distinct()
    held = vectors.select(F.array_compact(F.transform(
        vector_to_array("features"), lambda x, i: F.when(x > 0, i))).alias("held"))
    counts = cut_lineage(held.select("held", F.explode("held").alias("a")).join(F.broadcast(wanted), "a").where(
        F.array_contains("held", F.col("b"))).groupBy("a", "b").agg(F.count("*").alias("n")))
    single = counts.where("a = b").select("a", F.col("n").alias("of_a"))
    scored = pairs.join(counts, ["a", "b"], "left").join(single, "a").groupBy("k", "topic").agg(
        F.avg(F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("of_a"))).alias("coherence"))
    return described.drop("ids").join(scored, ["k", "topic"], "left").withColumn(
        "model_coherence", F.avg("coherence").over(Window.partitionBy("k")))


def topic_coherence(spark: SparkSession, base: str, numbers: tuple[int, ...] = (5, 10, 20), n: int = 10, seed: int = 7) -> DataFrame:
    """The coherence of topic models with different numbers of topics, to choose the number."""
    vectors, dictionary = topics.topic_inputs(spark, base)
    described = [topic_terms(topics.fit_topics(vectors, k, seed), dictionary, n).select(F.lit(k).alias("k"), "*") for k in numbers]
    return coherence(cut_lineage(reduce(DataFrame.unionAll, described)), vectors)


def monthly_shares(mixtures: DataFrame, fetched: DataFrame) -> DataFrame:
    """``month, topic, n_docs, share`` from ``doc_id, mixture`` and ``doc_id, fetched_at``; ``month`` is its first day."""
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    dated = mixtures.join(fetched.select("doc_id", month.alias("month")), "doc_id")
    return dated.select("month", F.posexplode("mixture").alias("topic", "part")).groupBy("month", "topic").agg(
        F.count("*").alias("n_docs"), F.avg("part").alias("share"))


def topic_trends(spark: SparkSession, base: str, k: int = 10, seed: int = 7) -> DataFrame:
    """How much of the crawled corpus each topic takes up, month by month."""
    vectors, dictionary = topics.topic_inputs(spark, base)
    model = topics.fit_topics(vectors, k, seed)
    shares = monthly_shares(topics.topic_mixtures(model, vectors), topics.read_corpus(spark, base))
    return shares.join(F.broadcast(topic_terms(model, dictionary).drop("ids")), "topic").select(
        "month", "topic", "n_docs", "share", "terms")
