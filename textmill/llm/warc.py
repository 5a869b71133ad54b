"""Writing web pages to WARC archives and reading archives back.

The writer stores each page as an HTTP response, cut into segments where it is
long, and pages with the payload of an earlier one as revisits. The reader
puts segments together again: continuation records are grouped by the record
they continue, ordered by segment number, and their total length is verified
before the chunked transfer framing is taken off.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import cut_lineage

CRLF = "\r\n"
HEAD = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
RECORD = ("record_id string, type string, uri string, digest string, refers_to string, segment int, "
          "origin_id string, total_length long, block binary")
# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100


def first_copies(pages: DataFrame) -> DataFrame:
    """``id, digest, refers_to`` for ``pages`` (``id, uri, payload``).

    ``refers_to`` is the smallest id with the same payload, null for that page
    itself and for small payloads.
    """
    marked = pages.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n"))
    first = marked.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("d")).agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return marked.join(first, F.col("digest") == F.col("d"), "left").select(
        "id", "digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))


def _raw(column: Column) -> Column:
    """Bytes as a string column, unchanged."""
    return column.cast("string")


def chunked(payload: Column, chunk_bytes: int) -> Column:
    """The payload in chunked transfer framing."""
    starts = F.when(F.octet_length(payload) > 0, F.sequence(F.lit(0), F.octet_length(payload) - 1, F.lit(chunk_bytes))).otherwise(
        F.array().cast("array<int>"))
    parts = F.transform(starts, lambda at: F.concat(
        F.hex(F.least(F.lit(chunk_bytes), F.octet_length(payload) - at)), F.lit(CRLF),
        _raw(F.substring(payload, at + 1, F.lit(chunk_bytes))), F.lit(CRLF)))
    return F.concat(F.array_join(parts, ""), F.lit("0" + CRLF + CRLF))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = 16 << 10, segment_bytes: int = 64 << 10,
                   records_per_file: int = 4_000) -> None:
    """Write ``pages`` (``id, uri, payload``; ids are unique) as compressed WARC files below ``path``.

    A null payload is written as an empty one. Line breaks in a URI become spaces.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    known = pages.join(first_copies(pages).withColumnRenamed("id", "i"), F.col("id") == F.col("i"))
    body = F.when(F.col("refers_to").isNull(), chunked(F.col("payload"), chunk_bytes)).otherwise(F.lit(""))
    blocks = known.select("id", "uri", "digest", "refers_to", F.concat(F.lit(HEAD), body).cast("binary").alias("block"))
    length = F.octet_length("block")
    parts = blocks.select("*", length.alias("total"), F.posexplode(F.sequence(F.lit(0), length - 1, F.lit(segment_bytes))).alias("part", "at"))
    many, later = F.col("total") > segment_bytes, F.col("part") > 0
    own = F.substring(F.col("block"), F.col("at") + 1, F.lit(segment_bytes))
    name, first = record_name(F.col("id")), F.when(~later, F.lit(1))
    lines = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _field("WARC-Type", F.when(later, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(later, F.concat(F.rtrim(name, F.lit(">")), F.lit(":"), F.col("part") + 1, F.lit(">"))).otherwise(name)),
        _field("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]+", " ")),
        _field("WARC-Payload-Digest", F.when(first.isNotNull(), F.concat(F.lit("sha256:"), "digest"))),
        _field("WARC-Refers-To", record_name(F.col("refers_to"))),
        _field("WARC-Segment-Number", F.when(many, F.col("part") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(later, name)),
        _field("WARC-Segment-Total-Length", F.when(many & (F.col("at") + segment_bytes >= F.col("total")), F.col("total"))),
        _field("Content-Length", F.octet_length(own)), F.lit(CRLF), _raw(own))
    # Each record ends with two line breaks, which the text writer puts after every row.
    parts.select(lines.alias("value")).write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not."""
    source = io.BytesIO(data)
    with io.BufferedReader(gzip.GzipFile(fileobj=source) if data[:2] == b"\x1f\x8b" else source) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            number = lambda name: int(fields[name]) if name in fields else None
            yield {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
                   "digest": fields.get("warc-payload-digest"), "refers_to": fields.get("warc-refers-to"),
                   "segment": number("warc-segment-number"), "origin_id": fields.get("warc-segment-origin-id"),
                   "total_length": number("warc-segment-total-length"), "block": file.read(number("content-length") or 0)}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, segments apart (columns of ``RECORD``)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORD))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                held, size = [], 0
                for record in parse_archive(data.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def payload_of(message: bytes) -> bytes | None:
    """The body of an HTTP message without chunked framing; null if the framing is broken."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            n = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            n = -1
        if n == 0:
            return b"".join(out)
        if n < 0 or body[end + 2 + n:end + 4 + n] != b"\r\n":
            return None
        out.append(body[end + 2:end + 2 + n])
        at = end + 4 + n


def _reassemble(blocks: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for segments, totals in blocks:
        out = []
        for parts, total in zip(segments, totals.to_pylist()):
            parts = parts.as_py()
            message = b"".join(p["block"] for p in parts)
            whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and total in (None, len(message))
            out.append(payload_of(message) if whole else None)
        yield pa.array(out, pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, type, uri, digest, refers_to, payload`` for every whole record below ``path``.

    ``payload`` is null for revisits, and where a segment is missing, the
    length is wrong or the transfer framing is broken.
    """
    rows = read_records(spark, path)
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")
    fields = ["type", "uri", "digest", "refers_to"]
    single = rows.where("segment is null").select("record_id", *fields, "total_length", F.array(part).alias("parts"))
    head = F.col("type") != "continuation"
    joined = rows.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(head, F.col(f))).alias(f) for f in fields],
        F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"), F.array_sort(F.collect_list(part)).alias("parts"))
    reassemble = F.arrow_udf(_reassemble, "binary").asNondeterministic()
    return single.unionByName(joined).select(
        "record_id", *fields, F.when(F.col("type") != "revisit", reassemble("parts", "total_length")).alias("payload"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, type, refers_to, digest, payload_bytes``, the size of a revisit taken from the page it refers to."""
    light = records.select("record_id", "type", "refers_to", F.coalesce(F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", "")).alias("digest"),
                           F.octet_length("payload").cast("long").alias("n"))
    light = cut_lineage(light)
    there = light.where("type = 'response'").select(F.col("record_id").alias("r"), F.col("n").alias("there"))
    return light.join(there, F.col("refers_to") == F.col("r"), "left").select(
        "record_id", "type", "refers_to", "digest", F.coalesce("n", "there").alias("payload_bytes"))
