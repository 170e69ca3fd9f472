"""Near-duplicate vectors with a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projections
on a random direction.  Vectors close to a split go to both sides, so that
near neighbours part only by rare chance, and hardly ever in every tree.  All
vectors of a leaf are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shipping import send_package
from .storage import Stored
from .vectors import usable

TREES = 5
LEAF_ROWS = 1000
SAMPLE_ROWS = 8192
#: Vectors this close to a split go to both sides, as a share of how far apart a random direction usually shows the
#: least similar vectors that still link: the more dimensions, the closer.
SPILL = 0.75
#: Vectors compared in one go; a larger leaf is dealt into parts, and all pairs of parts are compared.
PART = 2048


def spill_margin(similarity: float, dimensions: int) -> float:
    """How close to a split a vector of length one must lie to go to both sides."""
    return SPILL * math.sqrt((2 - 2 * similarity) / dimensions)


class Forest:
    """Directions and split points, by tree and node; node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, sample: np.ndarray, depth: int, margin: float, seed: int = 7):
        random = np.random.default_rng(seed)
        nodes = 2**depth - 1
        self.depth, self.margin = depth, margin
        self.directions = random.normal(size=(TREES, nodes, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((TREES, nodes))
        for tree in range(TREES):
            held = {0: sample}
            for node in range(nodes):
                own = held.pop(node)
                at = own @ self.directions[tree, node]
                split = self.splits[tree, node] = np.median(at) if len(at) else 0.0
                held[2 * node + 1], held[2 * node + 2] = own[at < split], own[at >= split]

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """Numbers of all leaves that each vector falls into, in ascending order."""
        found: list[list[int]] = [[] for _ in vectors]
        size = 2 ** (self.depth + 1)
        for tree in range(TREES):
            held = {0: np.arange(len(vectors))}
            for node in range(2**self.depth - 1):
                own = held.pop(node)
                at = vectors[own] @ self.directions[tree, node] - self.splits[tree, node]
                held[2 * node + 1], held[2 * node + 2] = own[at < self.margin], own[at >= -self.margin]
            for leaf, own in sorted(held.items()):
                for i in own.tolist():
                    found[i].append(tree * size + leaf)
        return found


def _link_leaf(ids: np.ndarray, vectors: np.ndarray, leaves: list[list[int]], leaf: int, side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier leaf holds, and the smallest id it reaches inside this one."""
    norms = np.linalg.norm(vectors, axis=1)
    earlier = np.full((len(ids), max(map(len, leaves))), -1)
    for i, own in enumerate(leaves):
        own = [other for other in own if other < leaf]
        earlier[i, : len(own)] = own
    across = side.min() != side.max()
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    pairs = []
    for start in range(0, len(ids), 256):
        rows = slice(start, start + 256)
        near = vectors[rows] @ vectors.T / (norms[rows, None] * norms) >= similarity
        if across:
            near &= side[rows, None] != side
        a, b = np.nonzero(near)
        a += start
        a, b = a[a < b], b[a < b]
        if len(a):
            met = np.zeros(len(a), bool)
            for column in range(earlier.shape[1]):
                own = earlier[a, column]
                met |= (own >= 0) & (earlier[b] == own[:, None]).any(axis=1)
            a, b = a[~met], b[~met]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            pairs.append((a, b))
    order = np.argsort(ids, kind="stable")
    group[order] = np.arange(len(ids))  # labels by rank of id
    while pairs:
        before = group.copy()
        for a, b in pairs:
            least = np.minimum(group[a], group[b])
            np.minimum.at(group, a, least)
            np.minimum.at(group, b, least)
        if np.array_equal(before, group):
            break
    return links, ids[order][group]


def link_vectors(vectors: DataFrame, *, similarity: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``, and join linked ones.

    Returns for each vector its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id it can reach) and ``kept`` (it is that id).
    Ids are unique integers.  Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing, nor do those without a label or
    of different lengths.  An empty table gives an empty result.

    The trees are fitted on at most ``SAMPLE_ROWS`` vectors; every vector goes
    through them.  Their depth follows from the size of the largest label.
    """
    send_package(vectors.sparkSession)
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].alias("label"),
                          vectors[vector_column].cast("array<double>").alias("vector"))
    some = F.exists("vector", lambda x: x != 0)
    valid = rows.where(usable(F.col("vector")) & some & F.col("label").isNotNull() & F.col("id").isNotNull()).withColumn("length", F.size("vector"))
    sizes = valid.groupBy("length", "label").agg(F.count("*").alias("n")).groupBy("length").agg(F.sum("n").alias("n"), F.max("n").alias("largest"))
    usual = sizes.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = valid.where(F.col("length") == usual["length"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"]
    points = _directions(sample.combine_chunks(), usual["length"])
    depth = max(0, min(math.ceil(math.log2(usual["largest"] / LEAF_ROWS)), int(math.log2(len(points))) - 3))
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(points, depth, spill_margin(similarity, points.shape[1])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            length = table["length"].to_numpy()
            leaves: list[list[int]] = [[0] for _ in length]  # vectors of an unusual length share one leaf
            usual_rows = np.flatnonzero(length == usual["length"])
            own = table["vector"].combine_chunks().take(pa.array(usual_rows))
            for i, found in zip(usual_rows.tolist(), forest.value.leaves(_directions(own, usual["length"])) if len(own) else []):
                leaves[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=[*batch.schema.names, "leaves"])

    placed = Stored(valid.mapInArrow(place, f"id long, label {dict(rows.dtypes)['label']}, vector array<double>, length int, leaves array<long>"), "leaves").df
    entries = placed.withColumn("leaf", F.explode("leaves"))
    large = entries.groupBy("length", "label", "leaf").agg(F.count("*").alias("size")).where(F.col("size") > PART)
    parts = F.coalesce(F.ceil(F.col("size") / PART), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(other, mine).alias("low"), F.greatest(other, mine).alias("high"), (mine > other).cast("int").alias("side")))
    cells = entries.join(large, ["length", "label", "leaf"], "left").withColumn("pair", F.explode(pairs))
    cells = cells.select("length", "label", "leaf", "pair.*", "id", "vector", "leaves")

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        numbers = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, reached = _link_leaf(ids, numbers, table["leaves"].to_pylist(), table["leaf"][0].as_py(), table["side"].to_numpy(), similarity)
        linked = (links > 0) | (reached != ids)
        return pa.table({"id": ids[linked], "links": links[linked], "reached": reached[linked]})

    found = Stored(cells.groupBy("length", "label", "leaf", "low", "high").applyInArrow(link, "id long, links long, reached long"), "links").df
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = rows.select("id").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _directions(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors as rows of length one."""
    numbers = vectors.flatten().to_numpy().reshape(-1, length)
    numbers = numbers / np.abs(numbers).max(axis=1, keepdims=True)
    return numbers / np.linalg.norm(numbers, axis=1, keepdims=True)
