"""The question stream gives exactly the batch answers, once per question."""

import datetime as dt

import pytest

from textmill.plans import qa
from textmill.streaming import questions as stream

ENTRIES = [(1, "l1", "/a", "panda food:bamboo shoots"), (2, "l2", "/a", "panda home:sichuan"),
           (3, "l3", "/a", "tiger food:deer")]
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def question_rows():
    # Made-up questions: redelivered copies in later files, one of them days
    # later, rows that arrive long before others of an earlier file, a null text.
    q = [(10, 1, T0, T0, "panda food?"), (11, 1, T0, T0 + dt.timedelta(seconds=5), "tiger deer"),
         (12, 2, T0 - dt.timedelta(days=2), T0 + dt.timedelta(seconds=9), "unknown words"),
         (13, 2, T0, T0 + dt.timedelta(seconds=20), None)]
    late = (14, 3, T0, T0 + dt.timedelta(days=9), "tiger food")
    return [[*q[:2], late], q[2:] + [q[0]], [(15, 3, T0, T0 - dt.timedelta(days=30), "panda home"),
                                             (10, 1, T0, T0 + dt.timedelta(days=40), "panda food?")]]


@pytest.fixture(scope="module")
def setup(spark):
    entries = spark.createDataFrame(ENTRIES, "entry_id long, title string, path string, content string")
    idf = spark.createDataFrame([("panda", 1.0), ("food", 2.0), ("tiger", 1.5), ("deer", 3.0)],
                                "term string, idf double")
    profile = qa.TextProfile(tokenize=qa.latin_tokenize, stopwords=[], idf=idf,
                             default_idf=spark.createDataFrame([(1.0,)], "median_idf double"))
    return qa.index_entries(entries, profile), profile


def write_files(spark, folder):
    schema = ("question_id long, session_id long, asked_at timestamp, received_at timestamp, "
              "question string")
    for i, rows in enumerate(question_rows()):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i}")
    return f"{folder}/part*"


def batch_answers(spark, folder, setup):
    index, profile = setup
    questions = spark.read.parquet(folder).dropDuplicates(["question_id"])
    return sorted(tuple(r) for r in qa.answer(questions, index, profile)
                  .select(*stream.ANSWER_COLUMNS).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch, setup):
    index, profile = setup
    source = write_files(spark, f"{scratch}/in")
    first = stream.answer_stream(spark, source, index, profile, f"{scratch}/out")
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == batch_answers(spark, source, setup)
    assert [r[0] for r in rows] == [10, 11, 12, 13, 14, 15]
    answered = {r[0]: r[6] for r in rows}
    assert answered == {10: True, 11: True, 12: False, 13: False, 14: True, 15: True}
    again = stream.answer_stream(spark, source, index, profile, f"{scratch}/out")
    assert sorted(tuple(r) for r in again.collect()) == rows
    log = spark.read.text(f"{scratch}/out/miss_log").select("value").collect()
    assert sorted(r[0] for r in log) == ["2025-12-30 12:00:00:unknown words", "2026-01-01 12:00:00:"]


def test_keyword_stream_one_row_per_question(spark, scratch, setup):
    _, profile = setup
    source = write_files(spark, f"{scratch}/in")
    got = stream.keyword_stream(spark, source, profile, f"{scratch}/kw")
    ids = [r["question_id"] for r in got.collect()]
    assert sorted(ids) == [10, 11, 12, 13, 14, 15]
    kw = {r["question_id"]: r["keywords"] for r in got.collect()}
    assert kw[13] == [] and set(kw[10]) == {"panda", "food"}


def test_small_files_share_a_batch(spark, scratch, setup):
    _, profile = setup
    source = write_files(spark, f"{scratch}/in")
    got = stream.keyword_stream(spark, source, profile, f"{scratch}/kw", batch_size=1 << 20)
    assert sorted(r["question_id"] for r in got.collect()) == [10, 11, 12, 13, 14, 15]
    assert spark.read.parquet(f"{scratch}/kw/keywords").select("batch_id").distinct().count() == 1


def test_batches_are_worked_on_with_adaptive_execution(spark, scratch):
    seen = []
    stream._run(stream.read_question_stream(spark, write_files(spark, f"{scratch}/in")),
                lambda batch, _: seen.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled")), f"{scratch}/checkpoint")
    assert seen and set(seen) == {"true"}
