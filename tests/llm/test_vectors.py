"""Search and linking of vectors, against brute force."""

import numpy as np
import pytest

from deliveryscope.llm.exact_search import top_inner_products
from deliveryscope.llm.vector_duplicates import Forest, link_vectors, spill_margin

VECTORS = "vec_id long, embedding array<float>, label int, score string"
ODD = [(9001, None, 1, "x"), (9002, [], 1, "x"), (9003, [1.0, None, 0.0], 1, "x"), (9004, [float("nan")] * 24, 1, "x"),
       (9005, [float("inf")] * 24, 1, "x"), (9006, [1.0, 2.0], 1, "x"), (9008, [2.0, 4.0], 1, "x")]


def made(n, seed):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(n // 6, 24))
    vectors = centres[random.integers(0, len(centres), n)] + random.normal(size=(n, 24)) * random.choice([0.02, 0.13, 1.0], (n, 1))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_highest_inner_products_with_ties(spark):
    vectors = made(700, 1)
    vectors[100:130] = vectors[100]  # equal vectors tie
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + ODD, VECTORS)
    found = {}
    for row in top_inner_products(df, df.where("vec_id % 20 = 0 or vec_id > 9000"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    for q in range(0, 700, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert found.pop(q) == [(r, i, -s) for r, (s, i) in enumerate(best, 1)]
    score = 256 * 512 + 512 * 1024
    assert found == {9006: [(1, 9008, score)], 9008: [(1, 9006, score)]}
    assert top_inner_products(df.where("false"), df.where("false")).collect() == []


def test_linked_vectors_equal_brute_force(spark):
    vectors = made(2600, 2) * np.float32(3)
    vectors[0] = 0
    labels = [None if i % 50 == 3 else i % 2 for i in range(2600)]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + ODD, VECTORS)).collect()}
    assert len(found) == len(rows) + len(ODD)
    numbers = vectors.astype(np.float64)
    norms = np.maximum(np.linalg.norm(numbers, axis=1), 1e-9)
    near = numbers @ numbers.T / np.outer(norms, norms) >= 0.98
    known = np.array([-1 - i if label is None else label for i, label in enumerate(labels)])
    near &= known[:, None] == known
    np.fill_diagonal(near, False)
    assert near.sum() > 1000
    component = np.arange(len(vectors))
    while True:
        least = np.minimum(component, np.where(near, component, len(vectors)).min(axis=1))
        if np.array_equal(least, component):
            break
        component = least
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum(), component[i], component[i] == i)
    assert found[9006].n_links == found[9008].n_links == 1 and found[9008].component_id == 9006
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9006))


@pytest.mark.parametrize(("dimensions", "depth"), [(64, 5), (64, 9), (384, 9)])
def test_deep_trees_keep_near_vectors_together_with_few_copies(dimensions, depth):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(8192, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    apart = random.normal(size=(500, dimensions))
    apart -= (apart * vectors[:500]).sum(axis=1, keepdims=True) * vectors[:500]
    near = 0.98 * vectors[:500] + np.sqrt(1 - 0.98**2) * apart / np.linalg.norm(apart, axis=1, keepdims=True)
    forest = Forest(vectors, depth, spill_margin(0.98, dimensions))
    leaves, others = forest.leaves(vectors), forest.leaves(near)
    assert np.mean([len(own) for own in leaves]) < 20
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(leaves, others)]) > 0.99


def test_no_vectors_have_no_links(spark):
    assert link_vectors(spark.createDataFrame([], VECTORS)).collect() == []
