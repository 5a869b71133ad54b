import re

from textmill.llm import decontamination

ITEMS = [(3, "One two three four five six seven eight nine ten eleven twelve"), (20, "short item"), (1, None), (4, " .,"),
         (None, "nameless passage here"), (5, "SHORT item"), (3, "another text of the third item")]
TEXTS = ["", None, "Nothing to see", "a short item, a Short-Item; short, then item", "x One two THREE four five six seven eight nine ten y",
         "é one two three four five six seven eight nine ten eleven twelve one", "one two three four five six seven eight nine",
         "nameless passage here short item", "short\u00a0item", "word " * 5000 + "short item"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text):
    own, hit, items = words(text), set(), set()
    for name, item in ITEMS:
        item = words(item)
        n = min(10, len(item))
        for window in {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else ():
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) == window:
                    hit |= set(range(k, k + n))
                    items |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(items)


def tables(spark):
    return (spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_hit string"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_hits_match_a_plain_search(spark, monkeypatch):
    docs, items = tables(spark)
    want = {k: by_hand(t) for k, t in enumerate(TEXTS)}
    for block in (decontamination.MAX_BLOCK_BYTES, 60):
        monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", block)
        found = decontamination.find_contamination(docs, items).select("doc_id", "text", "contamination.*").collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
        for r in found:
            assert sum(len(words(r["text"][s["start"]:s["end"]])) for s in r["spans"]) == r["n_hit"]


def test_documents_or_passages_go(spark):
    docs, items = tables(spark)
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 6, 8}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, items).collect()}
    assert cut[4] == "x  y" and cut[3] == "a , a ; short, then item" and cut[1] is None
    assert decontamination.remove_contaminated(docs, items.where("false")).count() == len(TEXTS)
    assert decontamination.remove_contaminated(docs.where("false"), items).count() == 0
