"""From a raw corpus to training shards, in five stages.

Each stage gets the documents that the one before it kept and returns those
that it keeps, with the same columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from textmill.session import new_run_dir
from textmill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a significant toxic passage, by the labels of the corpus."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables, "labels"))
    return toxicity.remove_toxic(docs, lexicon, jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints link at two bits or fewer."""
    return simhash.keep_first(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source weights ask for, up to three times."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard, of nearly equal bytes each."""
    return sharding.assign_shards(docs, jobs.SHARDS, jobs.metadata_dims())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
