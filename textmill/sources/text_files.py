"""Plain-text import and export: one record per line, UTF-8, no header.

Exports are written in row order: an ordered DataFrame is range-partitioned
by Spark, so part-file order followed by line order is the row order.
``read_numbered_lines`` recovers exact line numbers from such a folder, even
when files are split across many tasks, without funnelling lines through a
single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import ship_by_value


def write_lines(df: DataFrame, line: Column | str, path: str,
                order_by: list[Column] | None = None, mode: str = "overwrite") -> None:
    """Write one text line per row of ``df``; ``order_by`` fixes the line
    order across part files."""
    line_col = F.col(line) if isinstance(line, str) else line
    ordered = df.orderBy(*order_by) if order_by else df
    ordered.select(line_col.alias("value")).write.mode(mode).text(path)


def write_one_file(spark: SparkSession, lines: Iterable[str], path: str) -> None:
    """Write lines as one file with no final newline.

    The folder holds a single part file, replaced on every write.

    The lines pass through the driver a few thousand at a time, so this is for
    small results such as a dictionary. They are written through the Hadoop
    file system of ``path``, so any shared storage works.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    fs.mkdirs(folder)
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "part-00000.txt"), True)
    lines, between = iter(lines), ""
    try:
        while block := list(islice(lines, 10_000)):
            stream.write(bytearray((between + "\n".join(block)).encode("utf-8")))
            between = "\n"
    finally:
        stream.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``line``; order is not kept."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines with their zero-based position over all files in name order.

    Each input split is read by one task in order, so a line's rank inside
    its split is its row index there; a small table of per-split counts,
    ordered by file name and split start, gives each split's offset.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    base = (reader.text(path)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_mid")))
    splits = base.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql import Window
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    return (base.join(offsets, ["_file", "_block"])
            .select((F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_no"),
                    "line"))


def write_tokens(docs: DataFrame, path: str) -> None:
    """One space-joined line of tokens per document."""
    write_lines(docs, F.array_join("tokens", " "), path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token lists back from ``write_tokens`` output."""
    return read_lines(spark, path).select(F.split("line", " ", -1).alias("tokens"))


def write_term_values(df: DataFrame, value: str, path: str,
                      order_by: list[Column]) -> None:
    """``term value`` lines in the given order."""
    write_lines(df, F.concat_ws(" ", F.col("term"), F.col(value).cast("string")),
                path, order_by=order_by)


def split_term_value(line: Column) -> tuple[Column, Column]:
    """Split a ``term value`` line at its last space."""
    value = F.regexp_extract(line, r" ([^ ]*)$", 1)
    term = F.regexp_extract(line, r"^(.*) [^ ]*$", 1)
    return term, value


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """A one-document-per-line text corpus as ``doc_id, text``.

    ``doc_id`` is the zero-based line number over all files in name order;
    lines are split on LF only, so a CR stays in the text. Reading fails at a line
    that isn't valid UTF-8 and names it.
    """
    return _numbered(spark, path).select(F.col("line_no").alias("doc_id"), valid_text("line", "line_no").alias("text"))


def valid_text(line: str, number: str) -> Column:
    """The text of ``line``, or an error that names its ``number`` if it isn't valid UTF-8."""
    text = F.col(line).cast("string")
    fault = F.raise_error(F.concat(F.lit("not valid UTF-8: line "), F.col(number).cast("string")))
    return F.when(text.isNull() | F.is_valid_utf8(text), text).otherwise(fault)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """``line_id, valid_bytes`` of the lines (``line_id, raw``) that aren't valid UTF-8.

    ``valid_bytes`` is the length of the longest valid start of the line, so the first
    fault lies right after it. Only faulty lines are looked at byte by byte.
    """
    ship_by_value(__name__)

    def valid_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([valid_start(raw) for raw in batch.to_pylist()], pa.int64())

    return lines.where(~F.is_valid_utf8(F.col("raw").cast("string"))).select(
        "line_id", F.arrow_udf(valid_bytes, "long")("raw").alias("valid_bytes"))


def valid_start(raw: bytes) -> int:
    """Length in bytes of the longest start of ``raw`` that is valid UTF-8."""
    try:
        raw.decode("utf-8")
    except UnicodeDecodeError as fault:
        return fault.start
    return len(raw)


def import_corpus(lines: DataFrame, path: str) -> DataFrame:
    """Save lines (``line_id, raw``) as the corpus ``doc_id, text`` in the new folder ``path``.

    If any line isn't valid UTF-8, nothing is written and the error names the first one.
    """
    first = find_invalid_lines(lines).agg(F.min(F.struct("line_id", "valid_bytes")).alias("fault")).first()["fault"]
    if first:
        raise ValueError(f"not valid UTF-8: line {first['line_id']} after {first['valid_bytes']} bytes")
    lines.select(F.col("line_id").alias("doc_id"), F.col("raw").cast("string").alias("text")).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def read_kb_lines(spark: SparkSession, path: str) -> DataFrame:
    """A knowledge-base text file as ``line_id, raw``: line numbers from 1 and
    the undecoded bytes of each line without its LF."""
    return _numbered(spark, path).select((F.col("line_no") + 1).alias("line_id"),
                                         F.col("line").cast("binary").alias("raw"))


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    return read_numbered_lines(spark, path, line_sep="\n")
