"""Vector searches against brute force, with odd rows."""

import numpy as np
import pytest

from sluice.llm import hnsw, kdtree


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with many equal ones, and rows that take no part."""
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(8, 16))[rng.integers(0, 8, 900)] + 0.3 * rng.normal(size=(900, 16))
    rows[100:400] = rows[100]
    good = [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(rows)]
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16), (None, good[0][1]), good[7]]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    return table, np.array([r for _, r in good])


def test_largest_products_are_exact(vectors):
    table, rows = vectors
    whole = np.floor(rows * 64).astype(np.int64)
    want = []
    for q in range(0, 900, 20):
        scores, ids = np.delete(whole @ whole[q], q), np.delete(np.arange(900), q)
        want += [(q, i + 1, ids[j], scores[j]) for i, j in enumerate(np.lexsort((ids, -scores))[:20])]
    found = kdtree.largest_products(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_graph_search_finds_nearest(vectors):
    table, rows = vectors
    found = hnsw.nearest_by_cosine(table, table.where("vec_id % 50 = 0")).collect()
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        scores = np.delete(units @ units[q], q)
        mine = [r.score for r in found if r.query_id == q]
        assert len(mine) == 5 and q not in [r.vec_id for r in found if r.query_id == q]
        hits += sum(s >= np.sort(scores)[-5] - 1e-9 for s in mine)
    assert hits >= 0.9 * len(found)


def test_few_or_no_vectors(vectors):
    table, _ = vectors
    few = table.where("vec_id < 3")
    assert kdtree.largest_products(few, few).count() == 6
    assert hnsw.nearest_by_cosine(few, few).count() == 6
    assert kdtree.largest_products(table.where("false"), few).count() == 0
    assert hnsw.nearest_by_cosine(few, table.where("false")).count() == 0


def test_rows_that_share_an_id_all_count(spark):
    """Every row but the query's own is a candidate; the same row given twice counts once."""
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (20, [2.0, 0.0]), (20, [0.0, 3.0]), (50, [1.0, 0.0]), (51, [4.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = kdtree.largest_products(table, table.where("embedding = array(1.0D, 0.0D) and vec_id = 20")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 51, 16384), (2, 20, 8192), (3, 50, 4096), (4, 20, 0)]
    near = hnsw.nearest_by_cosine(table, table.where("vec_id = 50")).collect()
    assert sorted((r["rank"], r.vec_id, round(r.score, 3)) for r in near) == [(1, 20, 1.0), (2, 20, 1.0), (3, 51, 0.97), (4, 20, 0.0)]
