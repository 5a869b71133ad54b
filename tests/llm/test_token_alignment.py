import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from textmill.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def spans(tokens):
    out, at = [], 0
    for k, part in tokens:
        out.append((k, at, at + len(part)))
        at += len(part)
    return out


def by_hand(texts):
    """Whole texts encoded at once; every pair of tokens is tested for an overlap."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    chars = token_alignment.byte_alphabet()
    rows, links = [], []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        in_a = [(k, bytes(chars[c] for c in a.id_to_token(k))) for k in ids]
        in_b = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
                for k in b.encode(text or "")]
        if not text or not b"".join(p for _, p in in_a) == b"".join(p for _, p in in_b) == (" " + text).encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        in_a, in_b = spans(in_a), spans(in_b)
        links.append([(k, m) for k, s, e in in_a for m, t, f in in_b if s < f and t < e])
        groups, last = [], 0
        for cut in sorted({e for *_, e in in_a} & {e for *_, e in in_b}):
            groups.append("|".join(",".join(str(k) for k, s, e in side if last <= s and e <= cut) for side in (in_a, in_b)))
            last = cut
        rows.append((len(in_a), len(in_b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(p for found in links for p in found)
    best = Counter()
    for (_, m), n in count.items():
        best[m] = max(best[m], n)
    return [(*row[:4], sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), row[4])
            for row, found in zip(rows, links)]


def test_alignment_matches_whole_texts(spark):
    rng = random.Random(4)
    parts = ["the", "Straße", "  ", " ", " ", " ", "\n", "\t", "don't", "1234", "漢字", "😀", "<|endoftext|>", "</s>", "<0x41>", "é",
             " ", "　", "unbelievable", "!!", "(x)", "\x00", "ofthe", "​"]
    texts = [None, "", " ", "  a", "▁a", "a ▁ b", "a"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(k % 120, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, link string").repartition(3)
    got = token_alignment.rate_links(docs, token_alignment.read_tokenizers(*FILES))
    assert sorted(tuple(r) for r in got.collect()) == sorted((k % 120, *row) for k, row in enumerate(by_hand(texts)))
    assert token_alignment.rate_links(docs.where("false"), token_alignment.read_tokenizers(*FILES)).count() == 0
