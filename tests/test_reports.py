import datetime as dt
import math
from textmill.sources.wordlists import read_lexicon_file


def test_lexicon_lines(spark, scratch):
    lines = ["word 5 n", "word 7", "  two words 3 vn\r", "", "　", "12 n", "12 7", "abc", "big 99999999999999999999 n", "x  n", "Abc n N"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(scratch)
    got = {r["word"]: (r["freq"], r["tag"]) for r in read_lexicon_file(spark, scratch).collect()}
    assert got == {"word": (7, "n"), "two words": (3, "vn"), "12": (7, "n"), "abc": (1, "x"),
                   "big 99999999999999999999": (1, "n"), "x": (1, "n"), "Abc n N": (1, "x")}
