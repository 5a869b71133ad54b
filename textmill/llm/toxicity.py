"""Finding toxic passages with maximum-scoring segments.

Labelled documents give each word, and each word stem of four letters, its
log-odds of being toxic, smoothed by a Dirichlet prior made of its frequency in
both classes. Only features whose log-odds are significant enter the lexicon.

A text is then one row of scores: log-odds at lexicon words, a small loss at
every other word. One linear scan finds all maximal scoring segments, the toxic
passages. How high the best segment of a clean text of the same length would
score by chance follows an extreme-value distribution; a document's score is
the probability that chance does not reach its best passage.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import xxhash

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import free_name, per_text
from textmill.llm.decontamination import WORD_BYTES
from textmill.session import cut_lineage

STEM = 4
# What a word outside the lexicon takes from the score of a passage.
LOSS = 0.02
# Weight of the Dirichlet prior, as a share of the documents.
PRIOR = 0.1
PASSAGES = "struct<score:double,passages:array<struct<start:long,end:long,score:double>>>"


def normalised(text: bytes | None) -> str:
    """Words in lower case (A-Z), everything else a space; every character keeps its place."""
    return (text or b"").translate(WORD_BYTES).decode("utf-8", "replace")


def features(text: bytes | None) -> list[str]:
    """The distinct words of a text, and their stems marked with ``*``."""
    words = set(normalised(text).split())
    return sorted(words | {w[:STEM] + "*" for w in words if len(w) >= STEM})


def family(text: bytes | None) -> int:
    """A hash of the four smallest hashes of three successive words: mostly the same in near copies, and only there."""
    words = (text or b"").lower().split()
    grams = set(map(xxhash.xxh64_intdigest, map(b" ".join, zip(words, words[1:] + [b""], words[2:] + [b"", b""]))))
    return xxhash.xxh32_intdigest(str(sorted(grams)[:4]))


@dataclass
class ToxicLexicon:
    """Log-odds of toxic features, the loss at other words, and the chance of clean text."""

    scores: dict[str, float] = field(default_factory=dict)
    loss: float = LOSS
    decay: float = 1.0

    def assess(self, texts: list[bytes | None]) -> list[dict]:
        """Score and passages (in code points) of each text."""
        whole = {w: s for w, s in self.scores.items() if not w.endswith("*")}.get
        stem = {w[:-1]: s for w, s in self.scores.items() if w.endswith("*")}.get
        out = []
        for text in texts:
            plain = normalised(text)
            words = plain.split()
            hits = [(k, s) for k, w in enumerate(words) if (s := whole(w) or stem(w[:STEM]))]
            if not hits:
                out.append({"score": 0.0, "passages": []})
                continue
            segments = maximal_segments(hits, self.loss)
            bounds = [m.span() for m in re.finditer(r"\S+", plain)]
            best = max(s for _, _, s in segments)
            by_chance = len(words) * math.exp(-self.decay * best)
            out.append({"score": math.exp(-by_chance), "passages": [
                {"start": bounds[a][0], "end": bounds[b][1], "score": s} for a, b, s in segments
                if len(words) * math.exp(-self.decay * s) < 1]})
        return out


def maximal_segments(hits: list[tuple[int, float]], loss: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first, last, score), in one pass.

    ``hits`` are the places with positive scores; every place between them
    scores ``-loss``. Each candidate keeps the running total before and after
    it, and is joined to an earlier one when the two score more together. It also
    keeps the last earlier one with a smaller total before it, so that no search
    passes the same candidates again.
    """
    done: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, earlier one
    total, place = 0.0, -1
    for k, score in hits:
        total -= loss * (k - place - 1)
        first, before = k, total
        total += score
        place = k
        j = len(done) - 1
        while True:
            while j >= 0 and done[j][2] >= before:
                j = done[j][4]
            if j < 0 or done[j][3] >= total:
                break
            first, _, before, _, earlier = done[j]
            del done[j:]
            j = earlier
        done.append((first, k, before, total, j))
    return [(a, b, after - before) for a, b, before, after, _ in done]


def _decay(gains: list[tuple[float, float]], loss: float) -> float:
    """How fast high scores get rare in clean text: the ``x`` above zero with a mean ``exp(x * score)`` of 1.

    ``gains`` holds (share of clean words, score) of the lexicon features.
    """
    other = 1 - sum(share for share, _ in gains)
    excess = lambda x: sum(share * math.exp(x * gain) for share, gain in gains) + other * math.exp(-x * loss) - 1
    low, high = 0.0, 0.01
    while excess(high) < 0:
        low, high = high, high * 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_labelled: int = 20_000, min_odds: float = 3.0) -> ToxicLexicon:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their ids.

    Near copies count once, by the row with the smallest id, and a feature once per document.
    Rows without label are not used; without words in documents of both classes the lexicon is
    empty. The prior weighs as much as ``PRIOR`` of the documents, however many of them are toxic.
    A feature enters it with log-odds of ``min_odds`` that are further above
    zero than chance takes the luckiest of many features, ``sqrt(2 ln n)``
    standard errors for ``n`` toxic documents.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("i"), (F.col(label_col) == 1).alias("toxic")).orderBy(F.xxhash64("i"), "i").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).join(
        F.broadcast(chosen), F.col("id") == F.col("i"))
    families = per_text(lambda ts: [family(t) for t in ts], "long")
    found = texts.groupBy(families(F.col("t")).alias("h")).agg(F.min_by(F.struct("toxic", "t"), F.struct("id", "t")).alias("one")).select("one.*")
    listed = per_text(lambda ts: [["", *features(t)] for t in ts], "array<string>")
    counts = cut_lineage(found.select("toxic", F.explode(listed(F.col("t"))).alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    # The empty feature is in every document: it counts them.
    n = counts.where("feature = ''").first()
    if n is None or not n["bad"] or not n["good"]:
        return ToxicLexicon()
    n_bad, n_good = float(n["bad"]), float(n["good"])
    weight = PRIOR * (n_bad + n_good)
    prior = (F.col("bad") + F.col("good")) * PRIOR
    odds = lambda count, total: F.log((count + prior) / (total + weight - count - prior + 1e-9))
    scored = counts.where("feature <> '' and bad > 0").withColumn(
        "delta", odds(F.col("bad"), n_bad) - odds(F.col("good"), n_good)).withColumn(
        "z", F.col("delta") / F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior)))
    min_z = math.sqrt(2 * math.log(n_bad + 1))
    rows = scored.where((F.col("z") >= min_z) & (F.col("delta") >= min_odds)).select("feature", "delta", "good").collect()
    if not rows:
        return ToxicLexicon()
    clean_words = counts.where("feature <> '' and feature not like '%*'").agg(F.sum("good")).first()[0]
    if not clean_words:
        return ToxicLexicon()
    gains = [(r["good"] / clean_words, r["delta"]) for r in rows] + [(0.5 / clean_words, max(r["delta"] for r in rows))]
    return ToxicLexicon({r["feature"]: r["delta"] for r in rows}, LOSS, _decay(gains, LOSS))


def find_toxicity(docs: DataFrame, lexicon: ToxicLexicon, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct ``name``: ``score`` (0 to 1) and ``passages`` (``start, end, score``).

    Texts without toxic words, empty and null ones included, score 0. A column
    called ``name`` is replaced.
    """
    return docs.withColumn(name, per_text(lexicon.assess, PASSAGES)(F.col(text_col)))


def remove_toxic(docs: DataFrame, lexicon: ToxicLexicon, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    name = free_name(docs, "_toxicity")
    return find_toxicity(docs, lexicon, text_col, name).where(F.col(name)["score"] < threshold).drop(name)


def by_id_hash(id_col: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``part`` when divided by ``parts``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts)) == part
