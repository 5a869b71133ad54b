"""Segmentation of the whole sf0.01 corpus against a plain dictionary version."""

import math
import os

import pyarrow.parquet as pq
import regex

from textmill.plans.topics import corpus_segment_runs

RUN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)
HAN = regex.compile(r"^\p{Han}+$")


def load(base):
    lex = {}
    for word, freq, _ in zip(*pq.read_table(f"{base}/lexicon.parquet").to_pydict().values()):
        word = word.strip()
        if word:
            lex[word] = max(lex.get(word, 0), freq or 0) or (freq or 1)
    lex = {w: (f if f else 1) for w, f in lex.items()}
    docs = {}
    table = pq.read_table(f"{base}/corpus_docs.parquet", columns=["doc_id", "text"]).to_pydict()
    for doc_id, text in zip(table["doc_id"], table["text"]):
        docs[doc_id] = text or ""
    return lex, docs


def split_run(run, lex, ln_total):
    n = len(run)
    best = [(0.0, 0)] * (n + 1)
    for i in range(n - 1, -1, -1):
        options = []
        for j in range(i + 1, n + 1):
            piece = run[i:j]
            if j == i + 1 or piece in lex:
                options.append((math.log(lex.get(piece, 1)) - ln_total + best[j][0], j - i))
        best[i] = max(options)
    out, i = [], 0
    while i < n:
        out.append(run[i:i + best[i][1]])
        i += best[i][1]
    return out


def test_whole_corpus_matches_dictionary_segmentation(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    lex, docs = load(base)
    ln_total = math.log(sum(lex.values()))
    expected = {}
    for doc_id, text in docs.items():
        tokens = []
        for run in RUN.findall(text):
            tokens.extend(split_run(run, lex, ln_total) if HAN.match(run) else [run])
        expected[doc_id] = tokens
    got = {r["doc_id"]: r["tokens"] for r in corpus_segment_runs(spark, base).collect()}
    assert got.keys() == expected.keys()
    bad = [d for d in expected if got[d] != expected[d]]
    assert not bad, bad[:3]
