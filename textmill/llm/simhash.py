"""Near duplicates by SimHash, searched with vantage points.

A text's fingerprint has a bit set where over half of its word shingles have
that bit set in their hash. Texts link when their fingerprints differ in few
bits.

Fingerprints are searched in shards given by their Hamming distances to
vantage points. By the triangle inequality, two fingerprints ``r`` bits apart
lie within ``r`` of each other in every such distance. Over all 64 bits this
prunes little, since distances crowd around 32. The search therefore measures
distance inside parts of the fingerprint: of ``r + 1`` parts, two linked
fingerprints agree fully in one, so their distances to all vantage points are
equal there and only one shard can hold the partner. The rest of the
fingerprint is divided once more in the same way, and again where a shard is
crowded. Each shard compares its
members over all bits and passes on links that keep them connected, not all
pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import free_name, per_text
from textmill.llm.links import components
from textmill.session import broadcast_if_small, cut_lineage

SEED = 42
VANTAGE_POINTS = 16
# Fingerprints that one task compares with each other.
SHARD_MEMBERS = 20_000
LOW_BITS = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes. Bits are counted in bytes, 255 hashes at a time."""
    starts, counts = np.arange(0, len(hashes), 255), np.zeros((8, 8), np.int64)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & LOW_BITS, starts)
        counts[:, k] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits((2 * counts > len(hashes)).reshape(-1), bitorder="little").view(np.uint64)[0])


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, max(1, len(words) - shingle + 1))
    value = majority_bits(hashes)
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over lower-cased (A-Z) word shingles, repeats included; null counts as empty."""
    return per_text(lambda texts: [simhash(t, shingle) for t in texts], "long")(text)


def _parts(bits: list[int], n: int) -> list[list[int]]:
    return [bits[k * len(bits) // n:(k + 1) * len(bits) // n] for k in range(n)]


def narrower(mask: int, max_distance: int) -> list[int]:
    """Masks with more bits, on one of which two fingerprints within ``max_distance`` that agree on ``mask`` agree too."""
    free = [b for b in range(64) if not mask >> b & 1]
    if len(free) <= max_distance:
        return []
    return [mask | sum(1 << b for b in part) for part in _parts(free, max_distance + 1)]


def search_masks(max_distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_distance`` agree fully on one of them."""
    return [m for part in narrower(0, max_distance) for m in narrower(part, max_distance) or [part]]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _listed(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def shard_key(value: Column, mask: Column) -> Column:
    """The shard of a fingerprint: its distances, inside ``mask``, to all vantage points."""
    points = [_signed(xxhash.xxh64_intdigest(k.to_bytes(8, "little"), SEED)) for k in range(VANTAGE_POINTS)]
    return F.xxhash64(mask, *[F.bit_count(value.bitwiseXOR(F.lit(p)).bitwiseAND(mask)) for p in points])


def link_members(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``max_distance`` of each other, one for each member at most."""
    members = members.view(np.uint64)
    left, links = members[1:], []
    front = [members[0]]
    root = members[:1].view(np.int64)[0]
    while True:
        while front and len(left):
            x = front.pop()
            near = np.bitwise_count(left ^ x) <= max_distance
            if near.any():
                front += list(left[near])
                links += [(int(y), int(root)) for y in left[near].view(np.int64)]
                left = left[~near]
        if not len(left):
            return links
        front, root, left = [left[0]], left[:1].view(np.int64)[0], left[1:]


def _in_shards(values: DataFrame, masks: Column) -> DataFrame:
    """``fp, mask, shard``: every fingerprint once for each of its ``masks``."""
    return values.select("fp", F.explode(masks).alias("mask")).withColumn("shard", shard_key(F.col("fp"), F.col("mask")))


def link_fingerprints(values: DataFrame, max_distance: int, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """``a, b``: links between distinct fingerprints (column ``fp``) that leave all groups connected.

    A shard with more than ``shard_members`` is divided by more bits, as often
    as it takes, so that even a huge group of near copies never meets in one task.
    """
    def link(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in link_members(np.asarray(s, np.int64), max_distance)] for s in shards])

    linked = F.pandas_udf(link, "array<struct<a:long,b:long>>").asNondeterministic()
    masks, ready = search_masks(max_distance), []
    rows = _in_shards(values, _listed(masks))
    while finer := {m: more for m in masks if (more := narrower(m, max_distance))}:
        crowded = cut_lineage(rows.groupBy("shard").count().where(F.col("count") > shard_members).select("shard"))
        if crowded.isEmpty():
            break
        crowded = broadcast_if_small(crowded)
        ready.append(rows.join(crowded, "shard", "left_anti"))
        split = F.create_map(*[x for m, more in finer.items() for x in (F.lit(_signed(m)).cast("long"), _listed(more))])
        # A mask that leaves hardly any bits free is kept: few fingerprints can share it.
        rows = cut_lineage(_in_shards(rows.join(crowded, "shard", "left_semi"), F.coalesce(
            F.try_element_at(split, "mask"), F.array("mask"))).distinct())
        masks = [m for more in finer.values() for m in more]
    shards = reduce(DataFrame.unionByName, ready, rows).groupBy("shard").agg(F.collect_list("fp").alias("members"))
    return shards.where(F.size("members") > 1).select(F.explode(linked("members")).alias("l")).select("l.*")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, fp, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included. Texts without words share the fingerprint zero
    and link like any other. Copies are searched once, by their fingerprint.
    """
    marked = cut_lineage(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fp")))
    first = cut_lineage(marked.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    roots = components(link_fingerprints(first.select("fp"), max_distance))
    rooted = first.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.join(smallest, "root").select(F.col("fp").alias("f"), "component_id")
    return marked.join(known, F.col("fp") == F.col("f"), "left").select(id_col, "fp", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows without an id are kept. Of repeated rows with the smallest id one stays.
    """
    groups = near_duplicates(docs, id_col=id_col, **options)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(free_name(docs, "_kept"))).distinct()
    stay = docs.join(kept, docs[id_col] == kept[kept.columns[0]], "left_semi").dropDuplicates([id_col])
    return stay.unionAll(docs.where(F.col(id_col).isNull()))
