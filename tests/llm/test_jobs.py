"""The jobs' digests against plain computations over a small folder of tables."""

import hashlib
import os
import re
import zlib

import pytest
import test_personal_data

from textmill.llm import jobs


@pytest.fixture
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def texts(spark, tables):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_personal_data_counts_and_digests(spark, tables, texts):
    names = ["email", "ip", "card", "phone"]
    for r in jobs.find_personal_data(spark, tables).collect():
        spans = [(names[k], a, b) for k, a, b in test_personal_data.by_hand(texts[r["doc_id"]])]
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == tuple(sum(s[0] == n for s in spans) for n in names)
        assert r["base_sha256"] == digest(spans)


def test_shards_and_mix_cover_every_document(spark, tables, texts):
    for r in jobs.shard_documents(spark, tables).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    mixed = jobs.mix_documents(spark, tables).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in texts.items()}
