"""Jobs over a folder of tables: ``documents``, ``benchmark``, ``labels``.

Each takes the session and the folder, applies one operator to all of its
table, and returns one row per row of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import (decontamination, language_model, mixing, personal_data, quality, secrets, sharding,
                          shingle_join, simhash, token_alignment, toxicity)
from textmill.session import cut_lineage
from textmill.sources.tables import read_table

SHARDS = 40
TOXIC_SCORE = 0.3


def scan_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and to which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables, "benchmark"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"), F.col("contamination.spans").alias("spans"))


def metadata_dims() -> list:
    """Dimensions of the shard tree for ``documents``: source, language and length."""
    return [sharding.category(F.col("source")), sharding.category(F.col("lang")),
            sharding.magnitude(sharding.text_bytes(F.col("text")))]


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes, with its slot there."""
    docs = read_table(spark, tables, "documents")
    size, crc = sharding.text_bytes(F.col("text")), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    light = cut_lineage(docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), *[
        c.alias(f"k{d}") for d, c in enumerate(sharding.coordinates(metadata_dims(), F.col("doc_id")))]))
    tree = sharding.grow_tree(light, 3, SHARDS)
    placed = light.withColumn("shard", sharding.shard_of(tree, [F.col(f"k{d}") for d in range(3)]))
    return sharding.number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight 1, 2, 3 takes."""
    units = cut_lineage(read_table(spark, tables, "documents").select(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), mixing.word_count(F.col("text")).alias("words")))
    plan = mixing.plan_copies(units.select(F.col("d").alias("id"), F.col("s").alias("source"), F.col("words").alias("size")))
    return units.join(plan, F.col("d").eqNullSafe(F.col("id")) & F.col("s").eqNullSafe(F.col("source"))).select(
        F.col("d").alias("doc_id"), F.col("words").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("words")).cast("long").alias("taken"))


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Model and unigram scores of every document; a seventh of them is held out from training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = toxicity.by_id_hash("doc_id", 7, 2)
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("lm.base").alias("base_score"), "lm.score")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = toxicity.by_id_hash("doc_id", 4, 2)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.find_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxicity.passages")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle=3, max_distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of the base and the web policy."""
    rows = quality.ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
                       quality.passes(quality.WEB_POLICY).alias("kept"), "failed_rules")


def _listed(spans, kinds: tuple[str, ...]):
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1), s["start"], s["end"])), ",")


def _of_kind(spans, kind: int):
    return F.filter(spans, lambda s: s["kind"] == kind)


def _numbers(spans, kinds: tuple[str, ...]) -> list:
    return [F.size(_of_kind(spans, k)).cast("long").alias(f"n_{name}") for k, name in enumerate(kinds)]


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed patterns, and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), personal_data.train(docs)).alias("s"))
    base = found.select("doc_id", "s", F.filter("s", lambda s: s["base"]).alias("b"))
    return base.select("doc_id", *_numbers(F.col("b"), personal_data.KINDS),
                       F.sha2(_listed(F.col("b"), personal_data.KINDS), 256).alias("base_sha256"),
                       _listed(F.col("s"), personal_data.KINDS).alias("spans"))


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the plain kinds, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("s"))
    base = found.select("doc_id", "s", F.filter("s", lambda s: s["kind"] < 3).alias("b"))
    return base.select("doc_id", *_numbers(F.col("b"), secrets.KINDS[:3]),
                       F.sha2(_listed(F.col("b"), secrets.KINDS), 256).alias("base_sha256"),
                       _listed(F.col("s"), secrets.KINDS).alias("spans"))


def align_tokenizers(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut every document, and how usual their links are.

    ``tokenizers`` is the folder of the two vocabulary files, by default that of ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = token_alignment.read_tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return token_alignment.rate_links(read_table(spark, tables, "documents"), files)


def join_similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document that shares four fifths of its five-word shingles with another."""
    return shingle_join.similar_groups(read_table(spark, tables, "documents"))
