"""Groups of equal questions, conflicting answers and faulty lines, on made-up rows."""

from datetime import datetime

import pytest
from textmill.sources import text_files as io


# Made-up lines with invalid bytes: a cut character, an overlong form, a surrogate and a value beyond U+10FFFF.
FAULTY = {1: (b"ab\xe4\xbd", 2), 2: (b"\xc0\x80", 0), 3: ("中".encode() + b"\xed\xa0\x80", 3), 4: (b"x\xf4\x90\x80\x80", 1)}
SOUND = {5: "中�\x00\r".encode(), 6: b"", 7: "😀".encode()}


def test_faulty_lines_are_named(spark):
    rows = [(k, bytearray(raw)) for k, raw in SOUND.items()] + [(k, bytearray(raw)) for k, (raw, _) in FAULTY.items()]
    lines = spark.createDataFrame(rows, "line_id long, raw binary")
    found = {r["line_id"]: r["valid_bytes"] for r in io.find_invalid_lines(lines).collect()}
    assert found == {k: n for k, (_, n) in FAULTY.items()}


def test_import_takes_all_lines_or_none(spark, scratch):
    sound = spark.createDataFrame([(k, bytearray(raw)) for k, raw in SOUND.items()], "line_id long, raw binary")
    io.import_corpus(sound, f"{scratch}/corpus")
    faulty = sound.unionByName(spark.createDataFrame([(9, bytearray(b"ab\xff"))], "line_id long, raw binary"))
    with pytest.raises(ValueError, match="line 9 after 2 bytes"):
        io.import_corpus(faulty, f"{scratch}/corpus")
    assert {r["doc_id"]: r["text"].encode() for r in spark.read.parquet(f"{scratch}/corpus").collect()} == SOUND


def test_reading_a_faulty_text_file_fails(spark, scratch):
    import os
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/corpus.txt", "wb") as fh:
        fh.write(b"good\nbad\xff\n")  # made up for the test
    with pytest.raises(Exception, match="not valid UTF-8: line 1"):
        io.read_corpus_lines(spark, f"{scratch}/corpus.txt").collect()
