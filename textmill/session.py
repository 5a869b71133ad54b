"""Spark session settings and shared-storage helpers used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions at runtime, splits skewed join partitions (one board
# or one question text may hold a large share of all rows), and timestamps
# are read and formatted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text work costs far more CPU per byte than the bytes suggest (one run
    # expands into many candidate pieces), so small inputs are still spread
    # over all cores; large inputs keep the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "textmill",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and exports below it so that every
    executor can read them back after a loss. On a cluster it must be
    configured. Only a local-mode session, where the one machine is the
    whole cluster, gets a scratch folder when the setting is missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; configure a shared folder for job outputs")
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textmill-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared directory for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a job has written ``path`` completely."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to the shared directory."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where one intermediate result feeds several consumers: the plan is
    computed once, survives executor loss and later stages start from the
    written files instead of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_rows(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh shared folder as Parquet and read back.

    Does the same as ``cut_lineage`` in a fraction of the space, for tables that
    grow with the texts.
    """
    path = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tokens that one task unfolds into rows and sorts.
TOKENS_PER_TASK = 1_000_000
# No token has this character: tokens are letters and digits, or sentence breaks.
BETWEEN_TOKENS = "\u0001"


def deal_tokens(texts: DataFrame, key: str, per_task: int | None = None) -> DataFrame:
    """Saved ``texts`` (``key, tokens``) dealt out by ``key``, so that whatever is grouped by it stays in its task.

    Token lists joined to one string take far less room in a shuffle than arrays, or than
    a row for each token. The number of partitions follows the number of tokens, not the
    packed size: ``per_task`` tokens each, or ``TOKENS_PER_TASK``.
    """
    total = texts.agg(F.sum(F.size("tokens"))).first()[0] or 0
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-total // (per_task or TOKENS_PER_TASK)))
    joined = texts.select(key, F.array_join("tokens", BETWEEN_TOKENS).alias("joined")).repartition(tasks, key)
    return joined.select(key, F.when(F.col("joined") == "", F.array().cast("array<string>"))
                         .otherwise(F.split("joined", BETWEEN_TOKENS)).alias("tokens"))


# A table up to this size, in bytes of its rows as text, is sent to every task.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its rows take at most ``max_bytes``.

    Measuring is one job over a small side table. Larger inputs are returned
    unchanged, so the planner falls back to a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value for Python workers.

    Arrow-batched helpers then reach executors that do not have this
    package installed, without shipping files by hand.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    if module_name not in _SHIPPED:
        cloudpickle.register_pickle_by_value(module)
        _SHIPPED.add(module_name)


_SHIPPED: set[str] = set()
