"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a group (say, of a language) are the lowest
level of a tree in which each run of ``fanout`` neighbouring nodes is hashed into
one parent; the roots of the groups are the leaves of one more tree.

All levels of a block of leaves are computed in one window.  The row of a node's
first leaf holds the node, so its siblings stand at fixed distances before and
after it, and ``lag`` and ``lead`` fetch them.  The tops of the blocks are the
leaves of the next round, which is a thousand times smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordered import number_rows
from .storage import Stored

FANOUT = 2
#: Most leaves of a tree that one window sorts and hashes together.
BLOCK = 1024


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: of each field its length in bytes, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Hash ``levels`` levels of the trees: adds ``block``, ``steps`` and, on the first row of each block, ``top``."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / fanout**levels)).withColumn("top", F.col("digest"))
    for level in range(levels):
        width = fanout**level
        count = F.ceil(F.col("size") / width)
        node = F.floor(F.col("place") / width)
        slot = node % fanout
        run = F.least(F.lit(fanout), count - node + slot)
        before = [F.when(slot >= i, F.lag("top", i * width).over(block)) for i in range(fanout - 1, 0, -1)]
        after = [F.when(slot + i < run, F.lead("top", i * width).over(block)) for i in range(1, fanout)]
        step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        nodes = nodes.withColumn(f"step{level}", F.when((count > 1) & F.col("top").isNotNull(), step))
        parent = F.when(slot == 0, F.sha2(F.concat("top", f"step{level}.after"), 256))
        nodes = nodes.withColumn("top", F.when(count > 1, parent).otherwise(F.col("top")))
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array(*[F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(levels)])
    return nodes.withColumn("steps", F.filter(steps, lambda step: step.isNotNull())).drop(*[f"step{level}" for level in range(levels)])


def _grow(leaves: DataFrame, fanout: int, block: int) -> tuple[DataFrame, DataFrame]:
    """The root of each tree (``tree``, ``digest``), and the leaves with ``path``: their siblings on the way to it.

    ``leaves`` is a stored table with ``tree``, ``place`` (from 0), ``size`` (leaves of the tree) and ``digest``.
    """
    levels = 1
    while fanout ** (levels + 1) <= block:
        levels += 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, climbed = leaves, []
    while largest > 1:
        climbed.append(_climb(nodes, fanout, levels))
        tops = climbed[-1].where(F.col("place") % fanout**levels == 0)
        nodes = Stored(tops.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / fanout**levels).alias("size"),
                                   F.col("top").alias("digest")), "manifest").df
        largest = -(-largest // fanout**levels)
    paths = nodes.withColumn("path", F.array().cast("array<struct<before string, after string>>"))
    for level in reversed(climbed):
        above = paths.select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
        paths = level.join(above, ["tree", "block"]).withColumn("path", F.concat("steps", "above")).drop("block", "top", "steps", "above")
    return nodes.select("tree", "digest"), paths


def dataset_manifest(rows: DataFrame, fields: list[str], *, group: str = "lang", order: str = "doc_id", keep: list[str] = (),
                     fanout: int = FANOUT, block: int = BLOCK) -> DataFrame:
    """One row for each of ``rows``: the columns ``keep``, then ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the :func:`leaf_digest` of ``fields``, ``subroot`` the root of the
    row's group, and ``root`` that of the whole table.  ``path`` lists for each
    level the digests of the siblings ``before`` and ``after`` the row's own node.

    Leaves ascend by ``order``, groups by their name; nulls come first, and null
    is a group of its own.  Rows that tie in ``order`` ascend by their digests,
    so equal rows are neighbours and the root does not depend on how the table
    is stored.  An empty table has no rows and no root.
    """
    name = F.col(group).cast("string")
    tree = F.coalesce(F.concat(F.lit(":"), name), F.lit("-"))
    kept = F.struct(F.lit(0).alias("_"), *[F.col(column) for column in keep]).alias("kept")
    leaves = rows.select(tree.alias("tree"), name.alias("name"), F.col(order).alias("order"), leaf_digest(*map(F.col, fields)).alias("digest"), kept)
    leaves = Stored(leaves, "leaves").df
    sizes = leaves.groupBy("tree", "name").agg(F.count("*").alias("size"))
    leaves = number_rows(leaves, ["tree"], [F.col("order").asc_nulls_first(), F.col("digest")], "place")
    leaves = Stored(leaves.join(sizes.drop("name"), "tree").withColumn("place", F.col("place") - 1).drop("name", "order"), "leaves").df
    subroots, paths = _grow(leaves, fanout, block)

    named = subroots.join(sizes.select("tree", "name"), "tree").select(F.lit("all").alias("tree"), "name", "digest", F.col("tree").alias("group"))
    named = number_rows(named, ["tree"], [F.col("name").asc_nulls_first()], "place").withColumn("place", F.col("place") - 1)
    named = Stored(named.withColumn("size", F.lit(sizes.count())), "subroots").df
    root, above = _grow(named, fanout, block)
    above = above.join(root.select("tree", F.col("digest").alias("root")), "tree")
    above = above.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above"))
    return paths.join(above, "tree").select(*[F.col("kept")[column].alias(column) for column in keep], F.col("digest").alias("leaf"), "subroot", "root",
                                            F.concat("path", "above").alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from left to right and from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the manifest's if the row was altered."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
