"""A Merkle manifest of a dataset: proves that a document belongs to it unchanged.

Every row is a leaf, the SHA-256 of its fields.  Per group (a language), leaves stand
in id order and two neighbours at a time are hashed together until one digest
is left; the groups' digests are joined in the same way to the root.  Whoever
holds the root can check one document with the few digests beside its path.

A tree is cut into aligned subtrees of ``LEVELS`` levels, and only the nodes at
the cuts are stored.  A proof needs nodes in between: those of one subtree are
made again from its stored descendants, read off and dropped.  A subtree has at
most ``2 ** LEVELS`` leaves, so a task never holds a whole group, however large.

NULL fields count as ``-``, any other as its length in bytes, a colon and its
value.  Rows that share an id are ordered by their digest; rows without an id
come first in their group, and a NULL group comes before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.storage import stored

LEVELS = 10
_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """The digest of a row's fields."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _placed(nodes: DataFrame) -> DataFrame:
    """Adds ``place``, each node's position in its ``tree`` by (``at``, ``node``), and ``height``, the number of levels above the nodes.

    Nodes are sorted over the whole table, so a large tree is spread over many
    tasks; a node's place is its row in its task plus the tree's rows before that task.
    """
    ordered = nodes.repartitionByRange("tree", "at", "node").sortWithinPartitions("tree", "at", "node")
    numbered = stored(ordered.withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}))
    runs = numbered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(tree)
    height = F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0)
    shifts = stored(runs.select("tree", "part", (before - F.col("first")).alias("shift"), height.alias("height")))
    return numbered.join(shifts, ["tree", "part"]).select("tree", "at", "node", (F.col("row") + F.col("shift")).alias("place"), "height")


def _parents(nodes: Column) -> Column:
    """The nodes one level up; a last one without a neighbour is hashed alone."""
    firsts = F.filter(nodes, lambda _, i: i % 2 == 0)
    return F.transform(firsts, lambda node, i: digest(node, F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """(tree, place, height, nodes, levels): the aligned subtrees above ``nodes``, with all their levels up to their root."""
    found = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("place")).agg(
        F.max("height").alias("height"), F.sort_array(F.collect_list(F.struct(F.col("place").alias("i"), "node", "at"))).alias("nodes")
    )
    bottom = F.array(F.transform("nodes", lambda n: F.coalesce(n["node"], F.lit(""))))
    steps = F.array_repeat(F.lit(0), F.least("height", F.lit(LEVELS)))
    return found.withColumn("levels", F.aggregate(steps, bottom, lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1))))))


def _strata(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the stored nodes above them, every ``LEVELS`` levels, up to the roots of the trees."""
    strata = [nodes]
    for _ in range(-(-(nodes.agg(F.max("height")).first()[0] or 0) // LEVELS)):
        top = _subtrees(strata[-1]).select(
            "tree", F.lit(None).cast("string").alias("at"), F.get(F.element_at("levels", -1), 0).alias("node"), "place", F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height")
        )
        strata.append(stored(top))
    return strata


def _beside(levels: Column, place: Column) -> Column:
    """The digests before and after the path from the node at ``place`` to its subtree's root, level by level."""

    def step(level: Column, up: Column) -> Column:
        at = F.call_function("shiftright", place, up)
        left = F.when(at % 2 == 1, F.get(level, at - 1)).otherwise("")
        right = F.when(at % 2 == 0, F.coalesce(F.get(level, at + 1), F.lit(""))).otherwise("")
        return F.struct(left.alias("before"), right.alias("after"))

    return F.transform(levels, step)


def _proofs(strata: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, at, node, above, proof) of the lowest nodes; ``tops`` has (tree, above, proof) of the trees' roots."""
    known = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(strata[:-1]):
        both = _subtrees(nodes).join(known, ["tree", "place"])
        # The topmost level is the subtree's root, whose own proof is known.
        inner = F.slice("levels", 1, F.size("levels") - 1)
        each = F.transform("nodes", lambda n, i: F.struct("tree", n["i"].alias("place"), n["at"].alias("at"), n["node"].alias("node"), "above", F.concat(_beside(inner, i), "proof").alias("proof")))
        known = both.select(F.inline(each))
        if nodes is not strata[0]:
            known = stored(known.drop("at", "node"))
    if len(strata) == 1:
        known = strata[0].join(known, ["tree", "place"])
    return known.drop("place", "height")


def manifest(leaves: DataFrame, order: str = "doc_id", group: str = "lang", node: str = "leaf") -> DataFrame:
    """Adds subroot, root and proof to ``leaves``.

    ``node`` has a row's digest.  ``proof`` lists, from the leaf up, the digests that
    stand before and after the path's at each level (see ``folded``).  All
    columns of ``leaves`` must be orderable, as equal ids are told apart by them.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    rows = leaves.select(key.alias("tree"), F.struct(F.col(order).alias("first"), F.struct("*").alias("row")).alias("at"), F.col(node).alias("node"))
    strata = _strata(_placed(rows))
    groups = strata[-1].select(F.lit("").alias("tree"), F.col("tree").alias("at"), "node")
    upper = _strata(_placed(groups))
    root = upper[-1].select("tree", F.col("node").alias("above"), F.array().cast(_STEPS).alias("proof"))
    tops = stored(_proofs(upper, root).select(F.col("at").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("above").alias("root")).alias("above"), "proof"))
    return _proofs(strata, tops).select("at.row.*", "above.subroot", "above.root", "proof")


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, node, lambda made, step: digest(step["before"], made, step["after"]))
