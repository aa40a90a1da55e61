"""Merkle manifests: one root digest for a dataset, and a proof for each of its rows.

Rows are leaves of one tree per group; the groups' roots are the leaves of a last tree. Every
``FANOUT`` consecutive nodes have one parent, the SHA-256 of their digests as hex text, until
one node is left.

A block of ``BLOCK`` aligned leaves is a whole subtree. It keeps each of its levels as one string
of digests, 64 characters each: parents are hashes of fixed-width pieces of the level below,
and the siblings of a node are the pieces to its left and right. Block roots are the leaves of
the next, smaller round, so no tree is ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.llm.storage import store

FANOUT = 3
LEVELS = 5
BLOCK = FANOUT ** LEVELS
DIGEST = 64
STEPS = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; '-' for NULL."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _piece(level: Column, first: Column, count: Column) -> Column:
    """Digests ``first`` to ``first + count`` of a level."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), (count * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FANOUT * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(_piece(level, run * FANOUT, F.lit(FANOUT)), 256)), "").cast("binary")


def _siblings(level: Column, node: Column) -> Column:
    place = node % FANOUT
    return F.struct(_piece(level, node - place, place).cast("string").alias("left"),
                    _piece(level, node + 1, FANOUT - 1 - place).cast("string").alias("right"))


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``position`` (from 0, by ``rank`` in each tree) and ``size`` (leaves of the tree).

    Leaves are dealt out by range and sorted there. Only one figure per range and tree is
    needed to number them all, so a tree that holds most leaves is spread like any other.
    """
    order = ["tree", "rank", "digest", "tie"]
    leaves = store(leaves, "leaves").withColumn("tie", F.monotonically_increasing_id())
    ranges = store(leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                   .withColumn("line", F.monotonically_increasing_id()), "sorted-leaves")
    ranges = ranges.withColumn("range", F.shiftright("line", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = store(ranges.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
                   .select(F.col("tree").alias("of"), F.col("range").alias("at"), "first",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")),
                   "range-starts")
    return (ranges.join(starts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
            .select("tree", "digest", "row", (F.col("before") + F.col("line") - F.col("first")).alias("position"), "size"))


def subtrees(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (tree, position, size, digest, row): its members, levels, the
    steps from its root to that of the tree, and that root."""
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "row")),
                           lambda a, b: (a["position"] - b["position"]).cast("int"))
    height = sum((F.col("size") > FANOUT ** k).cast("int") for k in range(LEVELS))
    bottom = F.array_join(F.col("members")["digest"], "").cast("binary")
    levels = F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), height), F.array(bottom),
                         lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    blocks = store(nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                   .agg(F.first("size").alias("size"), members.alias("members")).withColumn("levels", levels), "subtrees")
    top = F.element_at("levels", -1).cast("string")
    if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return blocks.withColumn("steps", F.array().cast(STEPS)).withColumn("root", top)
    upper = subtrees(blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                   top.alias("digest"), F.lit(None).cast("int").alias("row")))
    paths = spread(upper).select(F.col("tree").alias("of"), F.col("position").alias("at"), "steps", "root")
    return blocks.join(paths, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def spread(blocks: DataFrame) -> DataFrame:
    """One row per member of each block, with all steps from it to the root of its tree."""
    powers = F.array(*(F.lit(FANOUT ** k) for k in range(LEVELS + 1)))

    def path(member: Column, place: Column) -> Column:
        own = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1),
                          lambda level, k: _siblings(level, F.floor(place / F.get(powers, k)).cast("int")))
        return F.struct(member["position"].alias("position"), member["digest"].alias("digest"), member["row"].alias("row"),
                        F.concat(own, F.col("steps")).alias("steps"))

    return blocks.select("tree", "root", F.inline(F.transform("members", path)))


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The given rows with a column ``proof``: subroot, root, and the siblings (left, right) of
    every step from the row's leaf through the root of its group to the root of all.

    ``leaf`` names the column with each row's digest (``row_digest``). Leaves ascend by ``order``
    in their group, groups by their bytes, NULL first; equal rows follow each other. A single
    row is its own root and has no steps; an empty table gives no rows. A column already named
    ``proof`` is replaced.
    """
    kept = F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != "proof"))
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), kept.alias("row"))
    groups = store(subtrees(number_leaves(leaves)), "group-trees")
    tops = (groups.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("digest"))
            .withColumn("row", F.struct(F.col("rank").alias("group"))))
    over = store(spread(subtrees(number_leaves(tops))).select(
        F.col("row")["group"].alias("of"), F.col("digest").alias("subroot"), F.col("root").alias("top"),
        F.col("steps").alias("last_steps")), "group-paths")
    joined = (groups.join(over, F.col("tree").eqNullSafe(F.col("of")))
              .withColumn("steps", F.concat("steps", "last_steps"))
              .withColumn("root", F.struct("subroot", F.col("top").alias("root"))))
    return spread(joined).select("row.*", F.struct("root.subroot", "root.root", "steps").alias("proof"))
