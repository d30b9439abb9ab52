"""Nearest vectors against brute force. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfold.llm import nearest_vectors as nearest

SCHEMA = "vec_id long, embedding array<double>, rank int, shard string, least double, is_query int"


def _table(spark, rows):
    made = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", None, 0) for i, v in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(5)


def _brute_force(vectors, asked, n):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    found = {}
    for query in asked:
        scores = np.where(ids == query, -np.inf, (matrix * vectors[query]).sum(axis=1))
        best = np.lexsort((ids, -scores))[: min(n, len(ids) - 1)]
        found[query] = list(zip(ids[best].tolist(), scores[best].tolist(), strict=True))
    return found


def _collected(result):
    found = {}
    for row in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 100)
    monkeypatch.setattr(nearest, "MOST_VECTORS", 150)
    monkeypatch.setattr(nearest, "SAMPLE_VECTORS", 200)


def test_without_extra_pruning_all_neighbours_are_found(spark, small_shards):
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=5) * rng.choice([0.1, 1, 3]) for i in range(0, 1200, 2)}
    hot = rng.normal(size=5)
    vectors |= {i: hot for i in range(1, 1000, 2)}  # almost half of all rows are equal
    odd = [(2001, None), (2002, [0] * 5), (2003, [1, None, 1, 1, 1]), (2004, [1, np.nan, 1, 1, 1])]
    odd += [(2005, [1, np.inf, 1, 1, 1]), (2006, [9, 9]), (2007, []), (None, [1] * 5)]
    rows = [*vectors.items(), *odd, *list(vectors.items())[:50], *[(8, vectors[8])] * 300]
    found = _collected(nearest.nearest_vectors(_table(spark, rows), F.col("vec_id") % 20 < 2, 7, pruning=1))
    assert found == _brute_force(vectors, [i for i in vectors if i % 20 < 2], 7)


def test_pruning_keeps_most_neighbours(spark, small_shards):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(8, 32))
    vectors = {i: centres[i % 8] * 0.3 + rng.normal(size=32) for i in range(3000)}
    asked = [i for i in vectors if i % 20 == 0]
    found = _collected(nearest.nearest_vectors(_table(spark, vectors.items()), F.col("vec_id") % 20 == 0))
    wanted = _brute_force(vectors, asked, nearest.NEIGHBOURS)
    assert all(len(found[i]) == nearest.NEIGHBOURS for i in asked)
    hits = sum(len({v for v, _ in found[i]} & {v for v, _ in wanted[i]}) for i in asked)
    assert hits >= 0.9 * nearest.NEIGHBOURS * len(asked)


def test_few_vectors(spark):
    always = F.lit(True)
    table = _table(spark, [(1, [1, 0]), (2, [2, 0]), (3, None)])
    assert _collected(nearest.nearest_vectors(table, always)) == {1: [(2, 2.0)], 2: [(1, 2.0)]}
    assert nearest.nearest_vectors(table.where("vec_id = 1"), always).count() == 0
    assert nearest.nearest_vectors(table.where("vec_id = 3"), always).count() == 0
