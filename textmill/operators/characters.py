"""A hidden Markov model over characters that finds words missing from a lexicon.

A segmenter leaves unknown words as rows of single characters. The model gives
each character of such a row one of four places: begin, middle or end of a word,
or a word of its own. It learns from the lexicon how often each character stands
in each place, and decodes the most probable places with the Viterbi algorithm,
so words of any length can be found.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import IS_HAN

BEGIN, MIDDLE, END, SINGLE = range(4)
# The places that can come before each place.
BEFORE = ((END, SINGLE), (BEGIN, MIDDLE), (BEGIN, MIDDLE), (END, SINGLE))
# Share of a character's probability that comes from its frequency in any place.
ANY_PLACE = 0.01
# Longer rows of characters are few; each is decoded alone.
LONGEST_TOGETHER = 64


def learn_places(lexicon: DataFrame) -> Broadcast:
    """The model of a cleaned lexicon (``word, freq``), sent to all tasks.

    Words count by their frequency. The counts hold one row for each distinct Han
    character, so their size is bounded by the alphabet. An empty lexicon gives
    a model in which all places are equally likely.
    """
    chars = (lexicon.where(F.col("word").rlike(IS_HAN))
             .select("freq", F.length("word").alias("n"), F.posexplode(F.split("word", "")).alias("at", "char")))
    first, last = F.col("at") == 0, F.col("at") == F.col("n") - 1

    def weight(condition):
        return F.sum(F.when(condition, F.col("freq")).otherwise(0))

    rows = (chars.where("char <> ''").groupBy("char")
            .agg(weight(first & ~last), weight(~first & ~last), weight(~first & last), weight(first & last),
                 weight((F.col("at") == 1) & ~last))
            .collect())
    return lexicon.sparkSession.sparkContext.broadcast(
        place_model({r[0]: r[1:5] for r in rows}, sum(r[5] for r in rows)))


def place_model(counts: dict[str, tuple], long_words: float) -> tuple[dict[str, tuple], tuple, list]:
    """``(places by character, places of an unseen character, steps)``, all as log probabilities.

    ``counts`` gives how often each character stands in each place, ``long_words``
    how many words have three characters or more.
    """
    totals = [sum(c[place] for c in counts.values()) + 1 for place in range(4)]
    everything = sum(totals) + len(counts)

    def places(count: tuple) -> tuple:
        anywhere = ANY_PLACE * (sum(count) + 1) / everything
        return tuple(math.log((1 - ANY_PLACE) * c / total + anywhere) for c, total in zip(count, totals))

    words = totals[BEGIN] + totals[SINGLE]
    goes_on = (long_words + 1) / (totals[BEGIN] + 2)
    ends = (long_words + 1) / (totals[MIDDLE] + long_words + 2)
    steps = [[-math.inf] * 4 for _ in range(4)]
    for place in (END, SINGLE):
        steps[place][BEGIN] = math.log(totals[BEGIN] / words)
        steps[place][SINGLE] = math.log(totals[SINGLE] / words)
    steps[BEGIN][MIDDLE], steps[BEGIN][END] = math.log(goes_on), math.log(1 - goes_on)
    steps[MIDDLE][MIDDLE], steps[MIDDLE][END] = math.log(1 - ends), math.log(ends)
    return {char: places(count) for char, count in counts.items()}, places((0, 0, 0, 0)), steps


def split_by_places(text: str, model: tuple) -> list[str]:
    """The words of ``text`` by the most probable places of its characters."""
    if len(text) < 2:
        return [text] if text else []
    by_char, unseen, steps = model
    seen = by_char.get(text[0], unseen)
    # A text starts as if a word had just ended.
    value = [seen[place] + steps[END][place] for place in range(4)]
    came_from = []
    for char in text[1:]:
        seen = by_char.get(char, unseen)
        best = [max(BEFORE[place], key=lambda p: value[p] + steps[p][place]) for place in range(4)]
        value = [value[p] + steps[p][place] + seen[place] for place, p in enumerate(best)]
        came_from.append(best)
    place = max((END, SINGLE), key=value.__getitem__)
    words, stop = [], len(text)
    for at in range(len(text) - 1, 0, -1):
        place = came_from[at - 1][place]
        if place in (END, SINGLE):
            words.append(text[at:stop])
            stop = at
    words.append(text[:stop])
    return words[::-1]


def place_table(model: tuple) -> tuple[np.ndarray, np.ndarray, list]:
    """``model`` for many rows at once: its characters in order, their places with those of an unseen one last, and the steps."""
    by_char, unseen, steps = model
    known = sorted(by_char)
    return np.array([ord(c) for c in known], np.int64), np.array([*(by_char[c] for c in known), unseen]), steps


def mark_words(chars: np.ndarray, starts: np.ndarray, stops: np.ndarray, table: tuple) -> np.ndarray:
    """Where the words begin in the rows ``chars[start:stop]``, of one character or more, split as ``split_by_places`` does.

    All rows are decoded together, the longest first, so that those that go on are always the first ones.
    """
    known, places, steps = table
    order = np.argsort(starts - stops, kind="stable")
    starts, stops = starts[order], stops[order]
    lengths = stops - starts
    going_on = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1))  # rows longer than 0, 1, 2, ...

    def seen(at: np.ndarray) -> np.ndarray:
        row = np.searchsorted(known, chars[at])
        return places[np.where(np.append(known, -1)[row] == chars[at], row, len(known))]

    value, came_from = seen(starts) + np.array(steps[END]), []
    for at, n in enumerate(going_on[1:-1].tolist(), 1):
        now, best = seen(starts[:n] + at), np.empty((n, 4), np.int8)
        before = value[:n].copy()
        for place, (one, other) in enumerate(BEFORE):
            a, b = before[:, one] + steps[one][place], before[:, other] + steps[other][place]
            best[:, place] = np.where(b > a, other, one)
            value[:n, place] = np.maximum(a, b) + now[:, place]
        came_from.append(best)
    begins = np.zeros(len(chars), bool)
    begins[starts] = True
    place = np.where(value[:, SINGLE] > value[:, END], SINGLE, END)
    for at in range(len(came_from), 0, -1):
        n = going_on[at]
        place[:n] = came_from[at - 1][np.arange(n), place[:n]]
        begins[starts[:n] + at] = (place[:n] == END) | (place[:n] == SINGLE)
    return begins


def join_unknown(pieces: list[str], model: tuple) -> list[str]:
    """Pieces of one run, its rows of single characters split anew by the model."""
    out, row = [], []
    for piece in pieces:
        if len(piece) == 1:
            row.append(piece)
            continue
        out += split_by_places("".join(row), model)
        row = []
        out.append(piece)
    return out + split_by_places("".join(row), model)
