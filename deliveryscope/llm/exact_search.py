"""Exact search for the vectors with the highest inner products.

Candidates are held in vertical layout: one row of numbers for each dimension.
Scores build up one block of dimensions after the other.  What the remaining
dimensions can still add to a score, or take from it, is at most the product of
the remaining lengths of both vectors.  A candidate leaves as soon as its best
possible score lies below the worst possible score of enough others, and the
survivors are packed together before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shipping import send_package
from .vectors import usable

#: Rows of one cell of the comparison; more rows give more cells, not larger ones.
CELL_CANDIDATES = 8192
CELL_QUERIES = 2048
BLOCK = 16
FOUND = "query_id long, vec_id long, score long"


def _remaining(vectors: np.ndarray, cuts: range) -> np.ndarray:
    """Length of each column from each cut on, rounded up a little."""
    return np.array([np.sqrt(np.square(vectors[cut:]).sum(axis=0)) * (1 + 1e-9) for cut in cuts])


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best candidates of each query; vectors are the columns, and hold whole numbers."""
    if queries.size and candidates.size and np.abs(queries).max() * np.abs(candidates).max() * len(queries) >= 2**53:
        queries, candidates = (np.array([[int(x) for x in row] for row in m], object) for m in (queries, candidates))
        exact = True
    else:
        exact = False
    found, cuts = [], range(BLOCK, len(candidates), BLOCK)
    query_rest, candidate_rest = (None, None) if exact else (_remaining(queries, cuts), _remaining(candidates, cuts))
    for q, query_id in enumerate(query_ids.tolist()):
        query = queries[:, q]
        left = np.flatnonzero(ids != query_id)
        if exact:  # products beyond the exact range of doubles: whole-number arithmetic, without bounds
            score = query @ candidates[:, left]
        else:
            score = np.zeros(len(left))
            for b, at in enumerate(range(0, len(candidates), BLOCK)):
                block = candidates[at : at + BLOCK]
                score = score + query[at : at + BLOCK] @ (block if len(left) == block.shape[1] else block[:, left])
                if b < len(cuts) and len(left) > k:
                    slack = query_rest[b, q] * candidate_rest[b, left]
                    enough = np.partition(score - slack, len(left) - k)[len(left) - k]
                    stay = score + slack >= enough
                    left, score = left[stay], score[stay]
        best = np.lexsort((ids[left], -score))[:k]
        found += [(query_id, int(ids[left[i]]), int(score[i])) for i in best]
    return found


def top_inner_products(candidates: DataFrame, queries: DataFrame, *, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """For each query, its ``k`` highest inner products with candidates of other ids.

    Components are turned into ``floor(scale * x)`` first, so scores are whole
    numbers.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores rank by smaller id, and a query with fewer candidates returns
    them all.  Vectors that are null, empty or hold null or non-finite
    components take no part; vectors meet only others of the same length.  A
    repeated row counts as often as it occurs.  An empty table gives an empty
    result.

    Both sides are dealt into cells of bounded size, and every cell of queries
    meets every cell of candidates once.
    """
    def ready(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_column].cast("long").alias("id"), df[vector_column].cast("array<double>").alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("length", F.size("vector"))

    send_package(candidates.sparkSession)
    candidates, queries = ready(candidates), ready(queries)
    rows, columns = (max(1, math.ceil(side.count() / size)) for side, size in ((queries, CELL_QUERIES), (candidates, CELL_CANDIDATES)))
    cell = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    cells = queries.select("length", cell(rows, "query").alias("row"), every(columns).alias("column"), F.lit(True).alias("asks"), "id", "vector").union(
        candidates.select("length", every(rows).alias("row"), cell(columns, "candidate").alias("column"), F.lit(False).alias("asks"), "id", "vector"))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        numbers = np.floor(scale * table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)).T
        found = best_in_cell(ids[asks], np.ascontiguousarray(numbers[:, asks]), ids[~asks], np.ascontiguousarray(numbers[:, ~asks]), k)
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * 3,
                        names=["query_id", "vec_id", "score"])

    found = cells.groupBy("length", "row", "column").applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
