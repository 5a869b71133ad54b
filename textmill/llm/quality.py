"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each failed rule; policies are versioned sets of rules applied
to the stored bits later, and ablations (what would a policy keep without one
of its rules?) are counts over those bits, without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import let

WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named failure condition over the measurements; ``bit`` is its place in the ledger."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("repeated_lines", 2, "100 * n_dup_lines > 30 * n_lines"),
    Rule("symbols", 3, "10 * n_symbols > n_words"),
    Rule("word_length", 4, "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules, by name, that a version of a policy applies."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {r.name: 1 << r.bit for r in RULES}
        return sum(bits[name] for name in self.rules)


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_passages"))
WEB_POLICY = Policy("web", 1, tuple(r.name for r in RULES))


def _repeat_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash, built by doubling from word hashes
    (1, 2, 4, then 8 words). Only texts that have a repeated window go on to
    find its places.
    """
    def doubled(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))

    windows = F.slice(doubled(doubled(doubled(words, 1), 2), 4), 1, F.size(words) - (WINDOW - 1))

    def places(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
            | (F.when(i > 0, F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)))
               .otherwise(F.lit(False))))))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    found = let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), let(places(w), covered)))
    return F.when(F.size(words) > WINDOW, F.coalesce(found, F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))


def measure(text: Column) -> Column:
    """All measurements of a text as one struct; words are runs of non-space characters.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    A null text measures like an empty one: zero throughout.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    of_words = let(words, lambda x: F.struct(
        F.size(x).cast("long").alias("n"),
        F.length(F.array_join(x, "")).cast("long").alias("chars"),
        _repeat_words(x).alias("again")))
    return F.struct(of_words.alias("w"), of_lines.alias("l"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("symbols"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, failed_rules``.

    One row per row of ``docs`` (repeated rows give repeated results).
    ``failed_rules`` has the bit of every rule that the document fails.
    """
    measured = docs.select(F.col(id_col), measure(F.col(text_col)).alias("m")).select(
        id_col, F.col("m.w.n").alias("n_words"), F.col("m.w.chars").alias("word_chars"),
        F.col("m.symbols").alias("n_symbols"), F.col("m.l.n").alias("n_lines"),
        F.col("m.l.dup").alias("n_dup_lines"), F.col("m.w.again").alias("n_repeat_words"))
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def passes(policy: Policy, failed_rules: str = "failed_rules") -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """``rule, n_failed, n_only, n_kept_without`` for each rule of ``policy``.

    ``n_only`` counts documents that only this rule rejects; without it the
    policy would keep ``n_kept_without``. Works on counts per distinct bit set.
    """
    bits = {r.name: 1 << r.bit for r in RULES}
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(bits[n]).cast("long").alias("bit"))
                               for n in policy.rules]))
    sets = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failed")).count()
    each = sets.select("failed", "count", rule.alias("r")).select("failed", "count", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return each.groupBy("rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("failed") == F.col("bit")).alias("n_only"),
        total((F.col("failed") == 0) | (F.col("failed") == F.col("bit"))).alias("n_kept_without"))
