import hashlib

from textmill.llm import warc

PAYLOADS = {1: "é" * 5000, 2: "a" * 150, 3: "a" * 150, 4: "short", 5: "short", 6: "", 7: None, 8: "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 40,
            9: "a" * 150, 10: "0\r\n\r\n"}


def test_pages_come_back_whole(spark, scratch):
    pages = spark.createDataFrame([(k, f"http://x/{k}\nX: y", (p or "").encode() if p is not None else None) for k, p in PAYLOADS.items()],
                                  "id long, uri string, payload binary")
    warc.write_archives(pages, scratch, chunk_bytes=700, segment_bytes=900)
    assert warc.read_records(spark, scratch).where("type = 'continuation'").count() > 10
    records = warc.read_archives(spark, scratch)
    got = {int(r["record_id"][10:-1]): r for r in records.collect()}
    for k, text in PAYLOADS.items():
        if k in (3, 9):
            assert (got[k]["type"], got[k]["refers_to"], got[k]["payload"]) == ("revisit", "<urn:page:2>", None)
        else:
            assert got[k]["type"] == "response" and bytes(got[k]["payload"]) == (text or "").encode()
    sizes = {int(r["record_id"][10:-1]): (r["payload_bytes"], r["digest"]) for r in warc.resolve_revisits(records).collect()}
    assert sizes == {k: (len((p or "").encode()), hashlib.sha256((p or "").encode()).hexdigest()) for k, p in PAYLOADS.items()}


def test_missing_segments_and_broken_framing():
    assert warc.payload_of(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.payload_of(head + b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.payload_of(head + b"9\r\nabc\r\n0\r\n\r\n") is None and warc.payload_of(head + b"zz\r\n") is None


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "id long, uri string, payload binary")
    warc.write_archives(pages, scratch)
    assert warc.resolve_revisits(warc.read_archives(spark, scratch)).count() == 0
