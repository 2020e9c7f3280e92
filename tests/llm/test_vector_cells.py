"""Exact search by cells where bounds are wide, tied or saturated, and rows are odd."""

import numpy as np

from tickwise.llm.curve_search import curve_keys
from tickwise.llm.exact_search import exact_top_k

LONG = 2**63


def brute_force(rows, asked, count):
    vectors = {i: x for i, x in rows if i is not None and x}
    found = []
    for own in asked:
        scores = [
            (max(-LONG, min(LONG - 1, sum(a * b for a, b in zip(vectors[own], x)))), i) for i, x in vectors.items() if i != own and len(x) == len(vectors[own])
        ]
        found += [(own, k + 1, i, score) for k, (score, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:count])]
    return sorted(found)


def test_cells_lose_no_best_vector(spark):
    draw = np.random.default_rng(11)
    rows = [(i, [int(x) for x in draw.normal(0, 10_000, 8)]) for i in range(400)]  # cells of many values each
    rows += [(i, rows[7][1]) for i in range(400, 500)]  # equal vectors
    rows += [(i, [x + int(draw.integers(0, 3)) for x in rows[8][1]]) for i in range(500, 600)]  # nearly equal ones
    rows += [(600, [0] * 8), (601, [LONG - 1] * 8), (602, [-LONG] * 8), (603, [LONG - 1, -LONG] * 4)]
    rows += [(604, [3]), (605, [-3]), (606, []), (607, None), (None, [1] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = [*range(0, 600, 20), 7, 8, 600, 601, 602, 603, 604]
    found = exact_top_k(table.union(table.where("vec_id < 30")), table.where(table.vec_id.isin([*asked, 606, 607])), 5)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, asked, 5)


def test_curve_keys_of_long_and_short_vectors():
    long = np.random.default_rng(1).normal(size=(50, 3072))
    assert len(np.unique(curve_keys(long)[:, 0])) > 40
    assert curve_keys(np.array([[1.0], [-2.0]])).shape == curve_keys(np.eye(2)).shape
