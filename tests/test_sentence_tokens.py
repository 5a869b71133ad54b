"""One tokenisation with sentence breaks equals tokenising each sentence."""

import os

from pyspark.sql import functions as F

from textmill.functions.text import SENTENCE_BREAK
from textmill.plans import qa


def test_sentences_from_one_pass_equal_separate_passes(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    profile = qa.load_han_profile(spark, base)
    texts = qa.question_texts(qa.load_questions(spark, base))
    # Made-up extra texts with consecutive and leading breaks.
    extra = spark.createDataFrame([("？？a b。\n\nc；…d!",), ("。",), ("x? ?y",)], "question string")
    texts = texts.unionByName(qa.question_texts(extra))
    both = qa.tokens_with_breaks(texts, profile)
    whole = {r[0]: r[1] for r in qa.text_tokens(texts, profile, both).collect()}
    direct = {r[0]: r[1] for r in profile.tokenize(texts, [qa.TEXT], qa.BODY).collect()}
    assert whole == direct
    one_pass = {}
    for r in qa.sentence_tokens(texts, profile, both).collect():
        if r["tokens"]:
            one_pass.setdefault(r[qa.TEXT], []).append(r["tokens"])
    split = texts.select(qa.TEXT, F.posexplode(F.split(qa.BODY, SENTENCE_BREAK, -1)).alias("sent", "s"))
    separate = {}
    for r in profile.tokenize(split, [qa.TEXT, "sent"], "s").orderBy(qa.TEXT, "sent").collect():
        if r["tokens"]:
            separate.setdefault(r[qa.TEXT], []).append(r["tokens"])
    assert one_pass == separate
