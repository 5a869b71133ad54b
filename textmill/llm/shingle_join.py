"""Joining texts whose sets of word shingles are similar.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact and never compares all pairs:

* All shingles have one order, rare ones first, by hash within a class. A text
  that may lack at most ``m`` shingles of a similar one is indexed by a prefix of
  its shingles. Each rare shingle of the prefix is an entry by itself. Frequent
  shingles are dealt into small classes and indexed by pairs from one class; a
  class of ``c`` shingles counts for ``c - 1``. The prefix is extended until it counts
  for ``m + 1``. Then similar texts have an entry in common.
* Texts that share entries are compared with one of them, in a few turns, and the
  links found connect most of each group. Only texts that share an entry but are
  still in different groups are then all compared with each other.

Texts with equal sets are one node from the start. A node is the 64-bit hash of its set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.batches import text_blocks
from textmill.llm.links import components
from textmill.session import broadcast_if_small, cut_lineage, new_run_dir

# A shingle found in more texts than this is frequent.
FREQUENT = 40
# Bytes of frequent shingles that are sent to every task; more are joined to their texts.
MAX_SENT_BYTES = 32 << 20
# Texts are compared with leads until the pairs left to compare are at most this many times the index
# entries, or no longer halve from turn to turn.
ENOUGH = 4
LEADS = 16
OUTLINE = 8
ODD = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
# An odd factor for each place of a word in its shingle.
PLACES = [xxhash.xxh3_64_intdigest(k.to_bytes(2, "little")) | 1 for k in range(64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Hashes of the distinct shingles of ``width`` words, sorted; A-Z count as lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        total += hashes[k:k + n] * np.uint64(PLACES[k])
    return _distinct(mixed(total))


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=~values[:1]) != 0]


def missing(n: int, percent: int) -> int:
    """How many of ``n`` shingles a text of at least this similarity can lack."""
    return n - -(-n * percent // 100)


def index_entries(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Entries under which a set is indexed, which of them are early, and whether all are single shingles.

    Two different sets of this similarity have an entry in common that is early for the smaller one,
    or for either if they are equally large: a set can lack fewer shingles of a larger one than of a smaller one.
    ``frequent`` marks the frequent shingles. Sets too small to be similar to a different one have no entries.
    """
    n = len(shingles)
    need, soon = missing(n, percent) + 1, n - -(-2 * n * percent // (100 + percent)) + 1
    # The larger of two similar sets has this many shingles at most.
    largest = n * 100 // percent
    if largest == n:
        return np.zeros(0, np.uint64), np.zeros(0, bool), True
    rare = shingles[~frequent][:need]
    entries, early = [rare], [np.arange(len(rare)) < soon]
    if len(rare) == need:
        return rare, early[0], True
    rest = shingles[frequent]
    mark = mixed(rest)
    # Classes depend on the size, in powers of two. Sets near a boundary are indexed for both sides.
    for level in {n.bit_length(), largest.bit_length()}:
        classes = mark % np.uint64(max(1, (1 << level) // 8))
        order = np.argsort(classes, kind="stable")
        first = np.zeros(len(rest), bool)
        first[order] = np.diff(classes[order], prepend=classes[order[:1]] + np.uint64(1)) != 0
        stop, stop_early = (np.searchsorted(np.cumsum(~first), k - len(rare)) + 1 if k > len(rare) else 0 for k in (need, soon))
        order = order[order < stop]
        for apart in range(1, len(order)):
            a, b = order[:-apart], order[apart:]
            same = classes[a] == classes[b]
            if not same.any():
                break
            entries.append(mixed(rest[a[same]] * ODD[0] + rest[b[same]] * ODD[1] + np.uint64(level)))
            early.append(b[same] < stop_early)
    return np.concatenate(entries), np.concatenate(early), False


def _per_block(docs: DataFrame, work, schema: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that ``work`` makes of the column ``t`` (and ``extra`` ones), in blocks of a few megabytes of text."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kind = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = 0
            for texts in text_blocks(batch.column("t")):
                others = [batch.column(c).slice(place, len(texts)) for c in extra]
                place += len(texts)
                for found in work(texts, *others):
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(found, kind)], schema=kind)

    return docs.mapInArrow(run, schema)


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def node_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def outline(shingles: np.ndarray) -> np.ndarray:
    """``OUTLINE`` numbers with a bit set for each shingle. Sets differ in at least as many shingles as bits."""
    bits = np.zeros(64 * OUTLINE, bool)
    bits[mixed(shingles) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, node, n, bits``: the set of every text, as its hash, size and outline."""
    def work(texts, ids):
        found = [shingle_set(t, width) for t in texts]
        yield ids, _signed([node_of(s) for s in found]), list(map(len, found)), list(map(outline, found))

    return _per_block(docs, work, f"id {dict(docs.dtypes)['id']}, node long, n long, bits array<long>", ("id",))


def key_shift(total: int) -> int:
    """Lower bits of a hash that are left out when ``total`` shingles are counted."""
    return 32 - max(6, (total >> 22).bit_length())


def frequent_shingles(docs: DataFrame, width: int, shift: int, frequent: int = FREQUENT) -> DataFrame:
    """``key``: every shingle found in more than ``frequent`` texts, without its lower ``shift`` bits.

    Each block of texts counts its own shingles first and sends them on packed, by ranges of the hash.
    Shingles that only share a key may count as frequent; that changes the index, not what is found.
    """

    def pack(texts):
        keys, times = np.unique(np.concatenate([shingle_set(t, width) >> np.uint64(shift) for t in texts]), return_counts=True)
        part = (keys >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        low, many = keys.astype(np.uint32), np.minimum(times, 255).astype(np.uint8)
        stops = [*starts[1:], len(keys)]
        yield part[starts], [low[a:b].tobytes() for a, b in zip(starts, stops)], [many[a:b].tobytes() for a, b in zip(starts, stops)]

    def count(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, many = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for part in parts:
            low = np.concatenate([low, *(np.frombuffer(x, np.uint32) for x in part.column("low").to_pylist())])
            many = np.concatenate([many, *(np.frombuffer(x, np.uint8) for x in part.column("many").to_pylist())])
            order = np.argsort(low, kind="stable")
            low, starts = np.unique(low[order], return_index=True)
            many = np.add.reduceat(many[order], starts) if len(starts) else many
        high = np.uint64(key[0].as_py()) << np.uint64(32)
        yield pa.RecordBatch.from_arrays([pa.array(_signed(high | low[many > frequent].astype(np.uint64)))], ["key"])

    packed = _per_block(docs, pack, "part long, low binary, many binary")
    return packed.groupBy("part").applyInArrow(count, "key long")


def mark_frequent(docs: DataFrame, keys: DataFrame, width: int, shift: int, max_bytes: int = MAX_SENT_BYTES):
    """``docs`` with their frequent shingles as ``own``, and the keys that all tasks get instead if they are few."""
    if 8 * keys.count() <= max_bytes:
        return docs.withColumn("own", F.lit(None).cast("array<long>")), np.sort(np.array([r["key"] for r in keys.collect()], np.int64))

    def list_keys(texts, ids):
        found = [np.unique(shingle_set(t, width) >> np.uint64(shift)) for t in texts]
        yield ids.take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))), _signed(np.concatenate(found))

    kind = dict(docs.dtypes)["id"]
    own = _per_block(docs, list_keys, f"id {kind}, key long", ("id",)).join(keys, "key", "left_semi").groupBy(
        F.col("id").alias("i")).agg(F.collect_set("key").alias("own"))
    return docs.join(own, F.col("id").eqNullSafe(F.col("i")), "left").select("id", "t", F.coalesce(
        "own", F.array().cast("array<long>")).alias("own")), None


def _is_in(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which values are in a sorted list."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def entries(marked: DataFrame, sent: np.ndarray | None, width: int, percent: int, shift: int) -> DataFrame:
    """``entry, node, n, single, early``: all index entries of every text."""
    def work(texts, own):
        rows, nodes, sizes, single, early = [], [], [], [], []
        for text, mine in zip(texts, own):
            shingles = shingle_set(text, width)
            known = sent if sent is not None else np.sort(np.array(mine.as_py(), np.int64))
            found, soon, plain = index_entries(shingles, _is_in(_signed(shingles >> np.uint64(shift)), known), percent)
            rows.append(found)
            single.append(plain)
            early.append(soon)
            nodes.append(node_of(shingles))
            sizes.append(len(shingles))
        many = list(map(len, rows))
        yield _signed(np.concatenate(rows)), np.repeat(_signed(nodes), many), np.repeat(sizes, many), np.repeat(single, many), np.concatenate(early)

    return _per_block(marked, work, "entry long, node long, n long, single boolean, early boolean", ("own",))


def verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (nodes ``a, b``) whose sets really are similar; ``owners`` has an id of a text for each node."""
    def work(texts):
        found = [shingle_set(t, width) for t in texts]
        yield _signed([node_of(s) for s in found]), list(map(_signed, found))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = broadcast_if_small(cut_lineage(owners.join(asked, "node", "left_semi").select(F.col("id").alias("i")).distinct()))
    known = _per_block(docs.join(ids, F.col("id").eqNullSafe(F.col("i")), "left_semi"), work, "node long, shingles array<long>")
    side = lambda name: known.select(F.col("node").alias(name), F.col("shingles").alias(f"in_{name}"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * both >= percent * (F.size("in_a") + F.size("in_b") - both)).select("a", "b").distinct()


def _in_groups(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """``met`` with the group (``root``) that each node is in, as far as ``links`` tell."""
    if links is None:
        return met.withColumn("root", F.col("node"))
    roots = components(links).select(F.col("node").alias("k"), "root")
    return met.join(roots, F.col("node") == F.col("k"), "left").select(*met.columns, F.coalesce("root", "node").alias("root"))


def _leads(grouped: DataFrame, links: DataFrame | None, percent: int) -> DataFrame:
    """``a, b``: each node with leads of other groups that it meets often.

    Every entry is led by the node with the most ``links`` so far, at first by any: what is
    similar to many of a group, like the text that the others were made from, is so to most.
    A set indexed by single shingles is compared with one lead. In a large group of
    sets that barely miss or reach the similarity, one lead would link few, so sets
    with pairs of frequent shingles are compared with several.
    """
    known = F.lit(0)
    ranked = grouped
    if links is not None:
        linked = links.select(F.explode(F.array("a", "b")).alias("k")).groupBy("k").agg(F.count("*").alias("linked"))
        ranked, known = grouped.join(linked, F.col("node") == F.col("k"), "left"), F.coalesce("linked", F.lit(0))
    first = ranked.groupBy(F.col("entry").alias("e")).agg(F.max(F.struct(known.alias("linked"), "node", "root")).alias("lead"))
    votes = grouped.join(first, F.col("entry") == F.col("e")).where(F.col("root") != F.col("lead.root")).groupBy(
        "node", "n", "single", F.col("lead.node").alias("lead")).count()
    often = votes.where(~F.col("single") | (F.col("count") * 1000 >= F.col("n") * (100 - percent)))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), "lead"))
    return often.withColumn("rank", rank).where(F.col("rank") <= F.when(F.col("single"), 1).otherwise(LEADS)).select(
        F.col("node").alias("a"), F.col("lead").alias("b"))


def _still_to_compare(grouped: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all nodes of different groups that have an early entry in common and may be similar.

    With single shingles as entries, similar sets have many in common: all but those
    that the shingles behind the prefix could make up for. Others must have similar outlines (``bits``).
    """
    side = lambda x: grouped.select("entry", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n", "single", "early", "bits")])
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    early = (F.col("early_a") & (F.col("n_a") <= F.col("n_b"))) | (F.col("early_b") & (F.col("n_b") <= F.col("n_a")))
    single = F.col("single_a") & F.col("single_b")
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    apart = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(OUTLINE))
    alike = F.col("n_a") + F.col("n_b") - F.coalesce(apart, F.lit(0)) >= 2 * needed
    pairs = side("a").join(side("b"), "entry").where(
        (F.col("root_a") < F.col("root_b")) & (least * 100 >= most * percent) & (single | (early & alike))).groupBy(
        "node_a", "node_b", "n_a", "n_b", single.alias("single")).agg(F.count("*").alias("count"), F.max(early).alias("early"))
    behind = F.ceil(most * percent / 100) - 1
    return pairs.where(F.col("early") & (~F.col("single") | (F.col("count") + behind >= needed))).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def link_sets(docs: DataFrame, owners: DataFrame, width: int, percent: int, frequent: int = FREQUENT,
              max_bytes: int = MAX_SENT_BYTES) -> DataFrame:
    """``node, root`` for every node that is similar to another; ``docs`` holds a text of each node (``id, t``)."""
    spark = docs.sparkSession
    shift = key_shift(owners.agg(F.sum("n")).first()[0] or 0)
    keys = cut_lineage(frequent_shingles(docs, width, shift, frequent))
    folder = new_run_dir(spark, "shingle-index")
    entries(*mark_frequent(docs, keys, width, shift, max_bytes), width, percent, shift).write.parquet(folder)
    index = spark.read.parquet(folder)
    shared = cut_lineage(index.groupBy(F.col("entry").alias("e")).agg(F.min("node").alias("low"), F.max("node").alias("high")).where(
        "low < high").select("e"))
    met = cut_lineage(index.join(broadcast_if_small(shared), F.col("entry") == F.col("e"), "left_semi").distinct())

    links, rows, before = None, met.count(), 0
    while True:
        grouped = _in_groups(met, links)
        split = cut_lineage(grouped.groupBy("entry", "root").agg(F.count("*").alias("n"), F.count_if("early").alias("early")).groupBy(
            F.col("entry").alias("e")).agg(F.count("*").alias("groups"), F.expr("sum(n) * sum(early) - sum(n * early)").alias("pairs")).where(
            "groups > 1"))
        pairs = split.agg(F.sum("pairs")).first()[0] or 0
        grouped = cut_lineage(grouped.join(split.select("e"), F.col("entry") == F.col("e"), "left_semi"))
        if links is not None and (pairs <= ENOUGH * rows or 2 * pairs > before):
            break
        new = cut_lineage(verified(cut_lineage(_leads(grouped, links, percent)), docs, owners, width, percent))
        links = new if links is None else links.unionAll(new)
        before = pairs
    outlines = owners.select(F.col("node").alias("k"), "bits")
    drawn = grouped.join(outlines, (F.col("node") == F.col("k")) & ~F.col("single"), "left")
    rest = cut_lineage(_still_to_compare(drawn, percent))
    return components(links.unionAll(verified(rest, docs, owners, width, percent)))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                   **options) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Texts link when their sets of ``width``-word shingles have a Jaccard similarity of ``percent``
    or more (60 at least). ``component_id`` is the smallest id reachable over links, the text's own
    included. Texts without words, null ones included, link with nothing.
    """
    if percent < 60:
        raise ValueError("the index needs a similarity of 60 percent or more")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("t"))
    known = cut_lineage(sets(texts, width))
    owners = cut_lineage(known.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.first("bits").alias("bits")))
    chosen = broadcast_if_small(owners.select(F.col("id").alias("i")).distinct())
    roots = link_sets(texts.join(chosen, F.col("id").eqNullSafe(F.col("i")), "left_semi"), owners, width, percent, **options)
    rooted = owners.join(roots.withColumnRenamed("node", "k"), F.col("node") == F.col("k"), "left").select(
        "node", "id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy(F.col("root").alias("r")).agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest, F.col("root") == F.col("r")).select(F.col("node").alias("k"), "component_id")
    return known.join(named, F.col("node") == F.col("k"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
