"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.neighbours import nearest


def brute_force(vectors: dict[int, list], queries: dict[int, list], k: int) -> dict[int, list[tuple[int, float]]]:
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    found = {}
    for q, vector in queries.items():
        scores = matrix @ np.array(vector, float)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def found_by_query(rows) -> dict[int, list[tuple[int, float]]]:
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_exactly(spark):
    vectors = {i: [i % 3 - 1.0, i % 5 - 2.0, float(i * 7 % 4)] for i in range(60)}
    usable = {i: v for i, v in vectors.items() if any(v)}
    odd = [(100, None), (101, []), (102, [0.0, 0.0, 0.0]), (103, [1.0, None, 1.0]), (104, [1.0, float("nan"), 1.0]), (None, [1.0, 1.0, 1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("query_id", F.lit("x"))
    queries = rows.drop("query_id").withColumnRenamed("vec_id", "query_id")
    found = found_by_query(nearest(rows, queries, 4).collect())
    assert found == brute_force(usable, usable, 4)
    assert len(found_by_query(nearest(rows, queries, 200).collect())[1]) == len(usable) - 1
    assert nearest(rows.limit(0), queries).count() == 0
    assert nearest(rows, queries.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 100.0])
def test_recall_on_many_lists(spark, spread):
    """Both in clusters and without any; lengths differ, and one vector has 300 copies."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    matrix = centres[rng.integers(40, size=6000)] + spread * rng.normal(size=(6000, 24))
    matrix *= rng.uniform(0.5, 2, size=(6000, 1))
    matrix[1000:1300] = matrix[1000]
    vectors = dict(enumerate(matrix.tolist()))
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(3)
    queries = {i: v for i, v in vectors.items() if i % 20 == 0}
    found = found_by_query(nearest(rows, rows.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")).collect())
    truth = brute_force(vectors, queries, 20)
    hits = 0
    for q, expected in truth.items():
        assert len(found[q]) == 20
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(np.dot(matrix[v], matrix[q]), rel=1e-12) for v, s in found[q])
        hits += len({v for v, _ in found[q]} & {v for v, _ in expected})
    assert hits >= 0.93 * 20 * len(truth)
    assert [v for v, _ in found[1000]] == [v for v, _ in truth[1000]]
