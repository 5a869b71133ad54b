"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, its
source's target over its size. The whole part is certain. The fractions are
rounded together: of two documents, one gives words to the other, in a random
direction that keeps both expectations, until one of them has a whole number
of copies; the other goes on to the next pair. The words of a source thus
stay what they were before rounding.

The pairs form a tree. Documents of a source and of like size are dealt into
small groups; each group leaves at most one document undecided, which joins
the survivors of 63 other groups on the next level. What is left in the end,
one document for each size class of a source, is decided largest first, each
cancelling the error so far.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.batches import let
from textmill.session import broadcast_if_small, cut_lineage

# Groups have about 2**FAN_BITS members.
FAN_BITS = 6
# Documents with more than these parts of their source are rounded before the others.
LARGEST, LARGE = 30, 1000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text (runs of non-space characters); a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(place: Column) -> Column:
    """Weights 1, 2, 3, repeating, by a source's place from 0."""
    return (F.pmod(place, F.lit(3)) + 1).cast("double")


def source_targets(sources: DataFrame, max_copies: int = 3, weight=cyclic_weight) -> DataFrame:
    """``source, source_size, target`` for ``sources`` (``source, source_size``).

    Sources are placed by code point, null last, and share the total size by
    ``weight``. None gets more than ``max_copies`` times its size; the excess is
    shared again by weight. A source is at its limit if the level that is left
    after all tighter sources still exceeds it. The window runs over one row
    per source.
    """
    placed = sources.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    limits = placed.withColumn("weight", weight(F.col("place"))).withColumn(
        "limit", F.lit(float(max_copies)) * F.col("source_size"))
    tighter = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = limits.select(
        "*", F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("limit").over(tighter), F.lit(0.0)).alias("limited"),
        (F.sum("weight").over(everything)
         - F.coalesce(F.sum("weight").over(tighter), F.lit(0.0))).alias("sharing"))
    capped = level.withColumn("capped", F.col("limit") * F.col("sharing")
                              <= (F.col("total") - F.col("limited")) * F.col("weight"))
    rest = capped.select(
        "source", "source_size", "limit", "weight", "capped", "total",
        F.sum(F.when(F.col("capped"), F.col("limit")).otherwise(0.0)).over(everything).alias("limited"),
        F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything).alias("sharing"))
    return rest.select("source", F.col("source_size").cast("long"), F.when(F.col("capped"), F.col("limit")).otherwise(
        F.try_divide((F.col("total") - F.col("limited")) * F.col("weight"), F.col("sharing"))).alias("target"))


def _meet(held: Column, new: Column, draw: Column) -> Column:
    """Let the undecided document ``held`` meet ``new``; ``draw`` is uniform in 0 to 1."""
    a, b = held["size"] * held["x"], new["size"] * new["x"]
    room_a, room_b = held["size"] - a, new["size"] - b
    up, down = F.least(room_a, b), F.least(a, room_b)

    def settle(which: Column, copies: int, stays: Column, x: Column) -> Column:
        return F.struct(
            stays["id"].alias("id"), stays["size"].alias("size"),
            F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)).alias("x"),
            F.concat(held["done"], F.array(F.struct(
                which["id"].alias("id"), F.lit(copies).alias("extra")))).alias("done"))

    rises = F.when(room_a <= b, settle(held, 1, new, (b - room_a) / new["size"])).otherwise(
        settle(new, 0, held, (a + b) / held["size"]))
    falls = F.when(a <= room_b, settle(held, 0, new, (b + a) / new["size"])).otherwise(
        settle(new, 1, held, (a - room_b) / held["size"]))
    return F.when(draw * (up + down) < down, rises).otherwise(falls)


def _uniform(*keys) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / float(1 << 40)


def _decide_last(members: Column) -> Column:
    """Round the last documents of a source, largest first, against the error so far."""
    start = F.struct(F.lit(0.0).alias("error"), F.transform(F.slice(members, 1, 0), lambda m: F.struct(
        m["id"].alias("id"), F.lit(0).alias("extra"))).alias("done"))

    def step(acc: Column, m: Column) -> Column:
        up, down = acc["error"] + m["size"] * (1 - m["x"]), acc["error"] - m["size"] * m["x"]
        rises = F.abs(up) <= F.abs(down)
        return F.struct(F.when(rises, up).otherwise(down).alias("error"), F.concat(
            acc["done"], F.array(F.struct(m["id"].alias("id"), rises.cast("int").alias("extra")))).alias("done"))

    return F.aggregate(members, start, step, lambda acc: acc["done"])


def _round_fractions(units: DataFrame, levels: int, seed: int) -> DataFrame:
    """``id, source, extra``: 0 or 1 more copy for ``units`` (``id, source, size, x``), ``x`` in 0 to 1."""
    left = units.select(
        "id", "source", F.col("size").cast("double").alias("size"), "x", F.floor(F.log2("size")).alias("class"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << (FAN_BITS * (levels - 1)))).alias("place"))
    # Without this the groups would stay where a join by source put them, a hot source in one task.
    left = left.repartition("source", "class", "place")
    decided = []
    none = lambda m: F.transform(F.slice(m, 1, 0), lambda e: F.struct(e["id"].alias("id"), F.lit(0).alias("extra")))
    for level in range(levels):
        members = F.array_sort(F.collect_list(F.struct(
            F.xxhash64(F.lit(seed + level + 1), "id").alias("order"), "id", "size", "x")))
        first = lambda m: F.struct(m[0]["id"].alias("id"), m[0]["size"].alias("size"), m[0]["x"].alias("x"), none(m).alias("done"))
        draw = lambda a, b: _uniform(F.lit(seed - level - 1), a["id"], b["id"])
        met = cut_lineage(left.groupBy("source", "class", "place").agg(members.alias("m")).select(
            "source", "class", "place", let(F.col("m"), lambda m: F.aggregate(
                F.slice(m, 2, F.size(m)), first(m), lambda held, new: _meet(held, new, draw(held, new)))).alias("r")))
        decided.append(met.select("source", F.explode("r.done").alias("d")))
        left = met.select("source", "r.id", "r.size", "r.x", "class", F.floor(F.col("place") / (1 << FAN_BITS)).alias("place"))
    last = left.groupBy("source").agg(F.reverse(F.array_sort(F.collect_list(F.struct("size", "id", "x")))).alias("m"))
    decided.append(last.select("source", F.explode(_decide_last(F.col("m"))).alias("d")))
    return reduce(DataFrame.unionAll, decided).select("d.id", "source", "d.extra")


def _copies(units: DataFrame, levels: int, seed: int) -> DataFrame:
    """``units`` (with ``p``, the expected copies) and their whole ``copies``."""
    whole = F.when((F.abs(F.col("p") - F.round("p")) < 1e-9) | (F.col("size") == 0), F.round("p")).otherwise(F.floor("p"))
    units = units.withColumn("sure", whole.cast("int")).withColumn("x", F.col("p") - F.col("sure"))
    extra = _round_fractions(units.where((F.col("size") > 0) & (F.abs("x") >= 1e-9)), levels, seed).select(
        F.col("id").alias("i"), F.col("source").alias("s"), "extra")
    return units.join(extra, F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")), "left").select(
        "id", "source", "size", "source_size", "target", (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("copies"))


def _rates(targets: DataFrame, planned: list[DataFrame], max_copies: int) -> DataFrame:
    """``targets`` with ``p``: the copies that documents not yet planned need to reach the target."""
    if not planned:
        return targets.withColumn("p", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    taken = reduce(DataFrame.unionAll, planned).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.sum("size").alias("held"))
    rest = F.try_divide(F.col("target") - F.coalesce("taken", F.lit(0)), F.col("source_size") - F.coalesce("held", F.lit(0)))
    return targets.join(taken, F.col("s").eqNullSafe(F.col("source")), "left").select(
        "s", "source_size", "target", F.least(F.greatest(F.coalesce(rest, F.lit(0.0)), F.lit(0.0)), F.lit(float(max_copies))).alias("p"))


def plan_copies(units: DataFrame, max_copies: int = 3, weight=cyclic_weight, seed: int = 0) -> DataFrame:
    """``id, source, source_size, target, copies`` for ``units`` (``id, source, size``).

    The largest documents are rounded first: those with over a thirtieth of
    their source's size, then those with over a thousandth, then all others.
    Each tier shares what the ones before it leave of the target, and so makes
    up for their rounding. Rows that share id and source are one unit with their
    sizes added up, and get the same number of copies. A unit of size zero gets
    the nearest whole number of copies. The draws come from ids and ``seed``:
    reruns agree.
    """
    units = cut_lineage(units.groupBy("id", "source").agg(F.sum("size").alias("size")))
    # One row for each source, sent to all tasks so that a hot source stays spread over them.
    targets = cut_lineage(source_targets(
        units.groupBy("source").agg(F.sum("size").alias("source_size")), max_copies, weight).select(
        F.col("source").alias("s"), "source_size", "target"))
    tier = F.when(F.col("size") * LARGEST > F.col("source_size"), 0).when(F.col("size") * LARGE > F.col("source_size"), 1).otherwise(2)
    levels = max(1, math.ceil(math.log2(max(units.count(), 2)) / FAN_BITS))
    planned = []
    for k in range(3):
        rates = broadcast_if_small(cut_lineage(_rates(targets, planned, max_copies)))
        known = units.join(rates, F.col("source").eqNullSafe(F.col("s"))).drop("s").where(tier == k)
        part = _copies(known, levels if k == 2 else 1, seed)
        planned.append(part if k == 2 else cut_lineage(part))
    return reduce(DataFrame.unionAll, planned).select("id", "source", "source_size", "target", "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_copies`` says, columns unchanged."""
    plan = plan_copies(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")), **options)
    d, p = docs.alias("d"), plan.where("copies > 0").select("id", "source", "copies").alias("p")
    return (d.join(p, F.col(f"d.{id_col}").eqNullSafe(F.col("p.id"))
                   & F.col(f"d.{source_col}").eqNullSafe(F.col("p.source")))
            .select("d.*", F.explode(F.sequence(F.lit(1), F.col("p.copies"))).alias("_copy"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
