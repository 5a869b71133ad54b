"""Answering and keyword extraction over a stream of questions.

Questions arrive as Parquet files in a folder (or one file). The stream drops
redelivered copies of a ``question_id`` however late they come: the ids seen so
far are kept on disk, in RocksDB, and no question is ever too late. Each
micro-batch is saved, because it is read several times, and goes to the batch jobs through ``foreachBatch``: ranking windows cannot run on a stream
directly, and no state passes between questions. The jobs read the saved batch in the caller's session, since
that of the stream has adaptive execution switched off and would run every small shuffle in hundreds of tasks. Each batch is written under
its own batch id with overwrite, so a batch replayed after a failure
replaces its earlier output instead of duplicating it; the checkpoint makes
a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.plans import qa
from textmill.session import new_run_dir

ANSWER_COLUMNS = ["question_id", "asked_at", "question", "entry_id", "score", "answer", "answered"]
# Each micro-batch has fixed costs, so the jobs take many small files at once.
BATCH_SIZE = 64 << 20
# Keeps the ids seen on the executors' disks instead of in their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, since file streams watch folders or globs."""
    return f"{path[:-1]}[{path[-1]}]"


def read_question_stream(spark: SparkSession, path: str, files_per_batch: int = 1,
                         batch_size: int | None = None) -> DataFrame:
    """Streaming DataFrame of questions with copies of a question_id dropped.

    ``path`` is a folder of Parquet files or a glob. A micro-batch takes so many
    files, or with ``batch_size`` as many as fit into that many bytes.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", batch_size) if batch_size else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(schema).option(*limit).parquet(path)
    return stream.dropDuplicates(["question_id"])


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    spark = stream.sparkSession

    def saved(batch: DataFrame, batch_id: int) -> None:
        path = new_run_dir(spark, "question-batch")
        batch.write.parquet(path)
        process(spark.read.schema(batch.schema).parquet(path), batch_id)

    conf = spark.conf
    before = conf.get(STATE_STORE[0], None)
    conf.set(*STATE_STORE)
    try:
        query = (stream.writeStream.foreachBatch(saved)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        conf.unset(STATE_STORE[0]) if before is None else conf.set(STATE_STORE[0], before)


def answer_stream(spark: SparkSession, questions_path: str, index: qa.KnowledgeIndex,
                  profile: qa.TextProfile, out_dir: str, files_per_batch: int = 1,
                  batch_size: int | None = None) -> DataFrame:
    """Answer every question of the stream; returns the answers table.

    Answers go to ``out_dir/answers`` and miss-log lines to
    ``out_dir/miss_log``, one folder per batch id.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        answers = qa.answer(batch, index, profile)
        answers.write.mode("overwrite").parquet(f"{out_dir}/answers/batch_id={batch_id}")
        stored = spark.read.parquet(f"{out_dir}/answers/batch_id={batch_id}")
        (qa.miss_lines(stored).select("line").write.mode("overwrite")
         .text(f"{out_dir}/miss_log/batch_id={batch_id}"))

    _run(read_question_stream(spark, questions_path, files_per_batch, batch_size), process,
         f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/answers").select(*ANSWER_COLUMNS)


def keyword_stream(spark: SparkSession, questions_path: str, profile: qa.TextProfile,
                   out_dir: str, files_per_batch: int = 1,
                   batch_size: int | None = None) -> DataFrame:
    """Keywords of every question of the stream, one row per question_id."""
    def process(batch: DataFrame, batch_id: int) -> None:
        by_text = qa.keywords_by_text(qa.question_texts(batch), profile)
        (qa.keywords_per_question(batch, by_text).write.mode("overwrite")
         .parquet(f"{out_dir}/keywords/batch_id={batch_id}"))

    _run(read_question_stream(spark, questions_path, files_per_batch, batch_size), process,
         f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/keywords").select("question_id", "keywords")


def answer_stream_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the index from ``<base>/kb_lines``, then answer the questions
    of ``<base>/questions.parquet`` as a stream."""
    from textmill.sources.knowledge_base import read_knowledge_base
    from textmill.sources.tables import read_table, table_path

    out_dir = out_dir or new_run_dir(spark, "answer_stream")
    profile = qa.load_han_profile(spark, base)
    entries = read_knowledge_base(read_table(spark, base, "kb_lines"))
    index = qa.save_index(qa.index_entries(entries, profile), f"{out_dir}/index")
    return answer_stream(spark, single_file_glob(table_path(base, "questions")), index, profile,
                         out_dir, batch_size=BATCH_SIZE)


def question_keywords_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keywords of the questions of ``<base>/questions.parquet`` as a stream."""
    from textmill.sources.tables import table_path

    out_dir = out_dir or new_run_dir(spark, "question_keywords_stream")
    return keyword_stream(spark, single_file_glob(table_path(base, "questions")),
                          qa.load_han_profile(spark, base),
                          out_dir, batch_size=BATCH_SIZE)
