"""Sharding by a k-d tree over document metadata.

The tree splits the corpus at weighted medians: each node is cut along the
metadata dimension in which its documents spread widest, where the bytes on
both sides stand in the ratio of the shards they must fill. Documents of one
shard are thus alike in source, language and length, and all shards have
nearly the same number of bytes.

Each dimension is a whole-number coordinate whose lower bits are a hash of the
row, so that documents with equal metadata can be told apart and a hot source
is split like any other. A median is found by histogram: the leading bits
first, then the following ones within the chosen bin. The tree itself is a few
dozen thresholds; a document's shard is a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import cut_lineage

VALUE_BITS, TIE_BITS, STEP_BITS = 24, 24, 16


def category(column: Column) -> Column:
    """A coordinate in 0 to 1 that keeps equal values together (null: 0)."""
    return F.coalesce(F.crc32(column.cast("string").cast("binary")), F.lit(0)) / float(1 << 32)


def magnitude(column: Column) -> Column:
    """A coordinate in 0 to 1 for sizes, by their logarithm."""
    return F.least(F.log2(column + 1.0) / 40.0, F.lit(1.0))


def text_bytes(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed overhead per record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def coordinates(dims: list[Column], row_id: Column) -> list[Column]:
    """Whole-number coordinates of ``dims`` (each 0 to 1), with ties broken by ``row_id``."""
    top = (1 << VALUE_BITS) - 1
    return [F.floor(F.coalesce(d, F.lit(0.0)) * top) * (1 << TIE_BITS)
            + F.pmod(F.xxhash64(row_id, F.lit(k)), F.lit(1 << TIE_BITS)) for k, d in enumerate(dims)]


@dataclass
class Node:
    """Shards ``first`` to ``first + shards - 1``; below ``cut`` in ``dim`` a row goes left."""

    first: int
    shards: int
    dim: int | None = None
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None


def shard_of(node: Node, coords: list[Column]) -> Column:
    """The first shard of the leaf that a row falls into."""
    if node.left is None:
        return F.lit(node.first)
    return F.when(coords[node.dim] < F.lit(node.cut), shard_of(node.left, coords)).otherwise(
        shard_of(node.right, coords))


def _by_node(values: dict[int, int], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for k, v in values.items() for x in (k, v)])[key]


def _cuts(points: DataFrame, leaves: dict[int, Node], n_dims: int) -> None:
    """Choose dimension and cut of every leaf that has more than one shard."""
    spread = points.groupBy("node").agg(F.sum("size").alias("bytes"), *[
        (F.max(f"k{d}") - F.min(f"k{d}")).alias(f"w{d}") for d in range(n_dims)]).collect()
    dims = {r["node"]: max(range(n_dims), key=lambda d: r[f"w{d}"]) for r in spread}
    goal = {r["node"]: r["bytes"] * (leaves[r["node"]].shards // 2) // leaves[r["node"]].shards for r in spread}
    prefix = {k: 0 for k in dims}
    if not dims:
        return
    key = F.element_at(F.array(*[F.col(f"k{d}") for d in range(n_dims)]), _by_node(dims, F.col("node")) + 1)
    keyed = points.select("node", "size", key.alias("key"))
    for shift in range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = keyed.where(F.shiftright("key", shift + STEP_BITS) == _by_node(prefix, F.col("node")))
        bins = inside.groupBy("node", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("size"))
        upto = bins.withColumn("upto", F.sum("size").over(Window.partitionBy("node").orderBy("bin")))
        found = upto.where(F.col("upto") >= _by_node(goal, F.col("node"))).groupBy("node").agg(
            F.min_by(F.struct("bin", "upto", "size"), "bin").alias("b")).collect()
        for r in found:
            prefix[r["node"]] = r["b"]["bin"]
            goal[r["node"]] -= r["b"]["upto"] - r["b"]["size"]
            last = r["b"]["size"]
            leaves[r["node"]].dim = dims[r["node"]]
            # The row at the median goes to the side that it leaves more even.
            leaves[r["node"]].cut = r["b"]["bin"] + (1 if 2 * goal[r["node"]] >= last else 0)


def grow_tree(points: DataFrame, n_dims: int, shards: int) -> Node:
    """A tree of ``shards`` leaves over ``points`` (``size`` and ``k0``, ``k1``, ...).

    Each level of the tree takes four aggregations over all points, for all
    its nodes together; only their cuts come back. A node without rows is cut
    at zero, so that its shards stay empty but for the last.
    """
    root = Node(0, shards)
    coords = [F.col(f"k{d}") for d in range(n_dims)]
    while leaves := {n.first: n for n in _open_leaves(root)}:
        _cuts(points.withColumn("node", shard_of(root, coords)).where(F.col("node").isin(list(leaves))),
              leaves, n_dims)
        for n in leaves.values():
            half = n.shards // 2
            n.dim, n.cut = n.dim or 0, n.cut or 0
            n.left, n.right = Node(n.first, half), Node(n.first + half, n.shards - half)
    return root


def _open_leaves(node: Node) -> list[Node]:
    if node.left is not None:
        return _open_leaves(node.left) + _open_leaves(node.right)
    return [node] if node.shards > 1 else []


def assign_shards(docs: DataFrame, shards: int, dims: list[Column], id_col: str = "doc_id",
                  text_col: str = "text", name: str = "shard") -> DataFrame:
    """``docs`` with a column ``name``: the shard, 0 to ``shards - 1`` (a column of that name is replaced).

    Rows with equal id and metadata share a shard. An empty table gives an
    empty result.
    """
    coords = coordinates(dims, F.col(id_col))
    points = cut_lineage(docs.select(text_bytes(F.col(text_col)).alias("size"),
                                     *[c.alias(f"k{d}") for d, c in enumerate(coords)]))
    return docs.withColumn(name, shard_of(grow_tree(points, len(dims), shards), coords))


def number_slots(rows: DataFrame, id_col: str, rows_per_group: int = 50_000) -> DataFrame:
    """``rows`` (with ``shard``) and ``slot``: gapless from 0 within each shard.

    A shard is dealt into groups by a hash of the id; rows are numbered within
    their group and moved up by the rows of the groups before it, so no task
    holds a whole shard.
    """
    n = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    groups = 8
    while groups * rows_per_group < n:
        groups *= 2
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(id_col), F.lit(groups)))
    before = rows.groupBy("shard", "_group").count().select(
        "shard", "_group", (F.sum("count").over(Window.partitionBy("shard").orderBy("_group"))
                            - F.col("count")).alias("_before"))
    numbered = rows.withColumn("_place", F.row_number().over(
        Window.partitionBy("shard", "_group").orderBy(id_col)) - 1)
    return numbered.join(before, ["shard", "_group"]).withColumn(
        "slot", F.col("_before") + F.col("_place")).drop("_group", "_before", "_place")
