import re

from textmill.llm import quality

TEXTS = ["", None, " \t\n", "one", "a b c d e f g h", "x " * 40, "a b c d e f g h i a b c d e f g h i",
         "line one\nline one\n\n \nother\nline one", "# * $ %& |<> word", "é ü\xa0x　y \x0b z\x0cq", "dup\r\ndup\r\n",
         "a b c d e f g h a b c d e f g h a b c d e f g", " ".join(map(str, range(3000))) + " " + " ".join(map(str, range(50)))]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def test_measurements_match_a_plain_count(spark):
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in quality.ledger(rows).collect()}
    assert got == {k: by_hand(t) for k, t in enumerate(TEXTS)}


def test_policies_and_ablations_read_the_same_bits(spark):
    rows = spark.createDataFrame([(0,), (0,), (1,), (3,), (8,), (16,)], "failed_rules long")
    assert rows.where(quality.passes(quality.BASE_POLICY)).count() == 4
    got = {r["rule"]: tuple(r)[1:] for r in quality.ablations(rows, quality.BASE_POLICY).collect()}
    assert got == {"few_words": (2, 1, 5), "repeated_passages": (1, 0, 4)}


def test_empty_table(spark):
    assert quality.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
