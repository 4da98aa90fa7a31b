"""A Merkle manifest of a data set: digests that prove which rows it holds.

The rows of each group are the leaves of a tree, in order; runs of two nodes are
hashed to their parent, a node left alone by itself, until one is left: the
group's subroot. The subroots, in order of their groups, are the leaves of a last
tree, whose top is the root of the data set.

Trees are built in aligned blocks of 1024 leaves, each by itself. A block appends
its nodes to a log in the order in which they are completed, children before
parents. So a node stands at ``2 * last - bit_count(last) + height``, where
``last`` is its last leaf, which follows from the sizes of the subtrees before it,
and proofs read the siblings on a leaf's way up from these places. The tops of the
blocks are the leaves of the next tier, so a tree of any size has few tiers.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from dealloom.llm.shared import stored_table
from dealloom.operators.ids import with_dense_index, with_group_index

BLOCK_HEIGHT = 10
BLOCK = 1 << BLOCK_HEIGHT
# Tables of one row per group are sent to every task up to this many groups.
FEW_GROUPS = 10_000
_PATH = "array<struct<left:boolean,digest:string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its length in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@F.pandas_udf(ArrayType(StringType()))
def completion_log(leaves: pd.Series, height: pd.Series) -> pd.Series:
    """The nodes of a tree of ``height`` levels above its leaves, in the order in which they are completed."""
    def log(digests: list[str], top: int) -> list[str]:
        nodes, waiting, last = [], [""] * top, len(digests) - 1
        for i, node in enumerate(digests):
            nodes.append(node)
            for level in range(top):
                right = i >> level & 1
                if not right:
                    waiting[level] = node
                    if i != last:
                        break
                node = sha256(((waiting[level] if right else "") + node).encode()).hexdigest()
                nodes.append(node)
        return nodes

    return pd.Series([log(list(d), int(h)) for d, h in zip(leaves, height)], dtype=object)


def _siblings(n: Column, leaves: Column, log: Column, height: Column) -> Column:
    """The siblings on the way up from leaf ``n`` of a block, with an empty digest where there is none."""
    def sibling(level: Column) -> Column:
        start = F.call_function("shiftleft", F.call_function("shiftright", n, level).bitwiseXOR(F.lit(1)), level)
        last = F.least(start + F.call_function("shiftleft", F.lit(1), level), leaves) - 1
        place = 2 * last - F.bit_count(last) + level
        return F.struct((start < n).alias("left"),
                        F.when(start < leaves, F.get(log, place)).otherwise("").alias("digest"))

    levels = F.slice(F.array(*[F.lit(i) for i in range(BLOCK_HEIGHT)]), F.lit(1), height)
    return F.transform(levels, sibling)


def _few(groups: DataFrame) -> DataFrame:
    return F.broadcast(groups) if groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS else groups


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, tier by tier. ``nodes`` has ``tree, n, digest, row``, ``n`` counting from 0 in each tree."""
    sizes = _few(stored_table(nodes.groupBy("tree").agg(F.count("*").alias("leaves")), "manifest-sizes")
                 .withColumnRenamed("tree", "_tree"))
    tiers = []
    while True:
        members = nodes.groupBy("tree", F.shiftright("n", BLOCK_HEIGHT).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("n", "digest", "row"))).alias("members"))
        # Nodes of this tier in the whole tree: its leaves, divided by the block size once per tier below.
        width = F.ceil(F.col("leaves") / F.lit(BLOCK ** len(tiers)))
        height = F.when(width > BLOCK, BLOCK_HEIGHT).when(width == 1, 0).otherwise(F.length(F.bin(width - 1)))
        blocks = (members.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")))
                  .select("tree", "block", "members", (width <= BLOCK).alias("is_top"), height.cast("int").alias("height"))
                  .withColumn("log", completion_log(F.col("members.digest"), F.col("height")))
                  .withColumn("digest", F.element_at("log", -1)))
        tiers.append(stored_table(blocks, "manifest"))
        nodes = tiers[-1].where("not is_top").select(
            "tree", F.col("block").alias("n"), "digest", F.struct("block").alias("row"))
        if nodes.isEmpty():
            return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """``tree, digest, tier``: the top of each tree and the tier that it is in."""
    tops = [t.where("is_top").select("tree", "digest", F.lit(i).alias("tier")) for i, t in enumerate(tiers)]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row, ends, path`` of every leaf. ``tops`` has ``tree, tier, ends, path``: what lies above each tree."""
    higher = None
    for i in reversed(range(len(tiers))):
        above = tops.where(F.col("tier") == i).select(
            F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_block"), "ends", "path")
        if higher is not None:
            above = above.union(higher.select("tree", "row.block", "ends", "path"))
        own = F.transform("members", lambda m: F.struct(m["row"].alias("row"), F.concat(_siblings(
            (m["n"] % BLOCK).cast("int"), F.size("members"), F.col("log"), F.col("height")), F.col("path")).alias("path")))
        higher = (tiers[i].join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
                  .select("tree", "ends", F.inline(own)))
    return higher


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose digests are in column ``leaf``.

    ``proof`` lists the siblings on the way from the leaf to the root as
    ``array<struct<left, digest>>``: the digest stands to the left or right of the
    way, and is empty where a node was alone. The leaves of a group stand in the
    order of ``order``, nulls first, equal ones by their digests; groups stand in
    the order of ``group``, null first.

    All columns stay, but ones called ``subroot``, ``root`` or ``proof`` are
    replaced. A thousand rows come together in one task, so leave long texts out.
    An empty table gives an empty one.
    """
    own = rows.select(F.col(group).alias("tree"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    placed = with_group_index(own, ["tree"], [F.col(f"row.{order}").asc_nulls_first(), F.col("digest")], "n", start=0)
    tiers = _tiers(placed)
    groups = with_dense_index(_tops(tiers), [F.col("tree").asc_nulls_first()], "n")
    last = _tiers(groups.select(F.lit(0).alias("tree"), "n", "digest", F.struct("tree", "tier", "digest").alias("row")))
    root = _tops(last).select("tree", "tier", F.struct(F.col("digest").alias("root")).alias("ends"),
                              F.array().cast(_PATH).alias("path"))
    tops = _paths(last, root).select(
        "row.tree", "row.tier", F.struct(F.col("row.digest").alias("subroot"), "ends.root").alias("ends"), "path")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _paths(tiers, _few(stored_table(tops, "manifest-tops"))).select(*kept, "ends.*", F.col("path").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(
        F.when(s["left"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256))
