"""Grouping the spelling variants of a corpus vocabulary.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. As multisets of letters, seen as binary vectors with one place for
each copy of a letter, near words lie at Hamming distance two at most. Their
letters are dealt into four groups, and near words agree fully on all groups
but two (but one, if their lengths differ). So every word is listed under the
letters that remain when each such choice of groups is left out, and near
words meet in an equi-join on these signatures. Words of few different letters
have many anagrams; the join key therefore also holds the half of the word
that the changed letter leaves alone. Each pair that meets is then verified.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import cut_lineage

LETTERS = r"a-zÀ-ÿ"
GROUPS = 4


def words_of(text: Column, min_length: int = 1, letters: str = LETTERS) -> Column:
    """The words of a text: whole runs of letters, A-Z in lower case; none for a null text.

    Runs of under ``min_length`` letters are left out.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"[{letters}]{{{min_length},}}"), 0),
                      F.array().cast("array<string>"))


def vocabulary(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of at least ``min_length`` letters found ``min_count`` times or more in ``words``."""
    return words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_groups(vocab: DataFrame, groups: int = GROUPS) -> list[str]:
    """All letters of the vocabulary in ``groups`` strings that hold about equally many letters of a word.

    The driver gets one row for each different letter, never more than the characters of Unicode.
    """
    letters = vocab.select(F.explode(F.split("word", "")).alias("c")).where("c <> ''").groupBy("c").count().orderBy(
        F.desc("count"), "c").collect()
    dealt, load = [""] * groups, [0] * groups
    for row in letters:
        least = load.index(min(load))
        dealt[least] += row["c"]
        load[least] += row["count"]
    return dealt


def _signatures(letters: Column, dealt: list[str], left_out: int) -> list[Column]:
    """What remains of sorted letters without each choice of ``left_out`` groups."""
    return [F.concat(F.lit(f"{k}:"), F.translate(letters, "".join(chosen), ""))
            for k, chosen in enumerate(combinations(dealt, left_out))]


def _keys(word: Column, letters: Column, length: Column, dealt: list[str], left_out: int) -> Column:
    """Join keys of a word, paired with words of ``length`` letters or of one more (``left_out`` 2 or 1).

    ``length`` is that of the shorter word of a pair.
    """
    half = F.floor(length / 2).cast("int")
    if left_out == 2:
        rest = F.substr(word, half + 1)
    else:
        rest = F.right(word, half)
    sides = [F.concat(F.lit("<"), F.left(word, half)), F.concat(F.lit(">"), rest)]
    return F.array(*[F.concat_ws("|", length, side, s) for side in sides for s in _signatures(letters, dealt, left_out)])


def near_words(vocab: DataFrame) -> DataFrame:
    """``a, b``: every pair of different words of ``vocab`` (column ``word``) one letter apart, in both directions."""
    dealt = letter_groups(vocab)
    listed = vocab.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"),
                          F.length("word").alias("size"))

    def under(length: Column, left_out: int) -> DataFrame:
        return listed.select("word", F.explode(_keys(F.col("word"), F.col("letters"), length, dealt, left_out)).alias("key"))

    def meet(left: DataFrame, right: DataFrame, also: Column) -> DataFrame:
        one_apart = F.levenshtein(F.col("a"), F.col("b"), 1) == 1
        return left.select(F.col("word").alias("a"), "key").join(right.select(F.col("word").alias("b"), "key"), "key").where(
            also & one_apart).select("a", "b")

    size = F.col("size")
    equal = under(size, 2)
    pairs = [meet(equal, equal, F.col("a") < F.col("b")), meet(under(size, 1), under(size - 1, 1), F.lit(True))]
    once = reduce(DataFrame.unionAll, pairs).distinct()
    return once.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
                       ).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: the last word on the way from form to form.

    Each turn doubles the steps taken. A form occurs more often than its word,
    so no way leads back, and turns grow with the logarithm of the longest one.
    """
    now = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("w"), F.col("root").alias("r"))
        moved = cut_lineage(now.join(onward, F.col("root") == F.col("w"), "left").select(
            "word", F.coalesce("r", "root").alias("root"), F.col("r").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        now = moved.select("word", "root")


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``words``, one occurrence per row.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``root`` is where
    the forms lead to, or the word itself. Null words are ignored, and a
    table without frequent words gives no rows.
    """
    vocab = cut_lineage(vocabulary(words, word_col, min_length, min_count))
    near = near_words(vocab).join(vocab.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "b")).alias("best"))
    known = vocab.join(best, F.col("word") == F.col("a"), "left")
    has_form = -F.col("best.order") >= ratio * F.col("n")
    formed = cut_lineage(known.select(
        "word", F.when(has_form, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, -F.col("best.order")).alias("form_n")))
    roots = follow_forms(formed.where("form is not null")).withColumnRenamed("word", "w")
    return formed.join(roots, F.col("word") == F.col("w"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
