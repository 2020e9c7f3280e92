"""Vectors of a length that few others have find all their neighbours."""

import numpy as np

from tickwise.llm.curve_search import curve_neighbours


def test_few_vectors_of_a_length_all_meet(spark):
    draw = np.random.default_rng(3)
    sizes = {8: 400, 5: 4, 6: 6, 7: 12, 3: 1}
    rows = [(n, draw.normal(size=n).tolist()) for n, many in sizes.items() for _ in range(many)]
    table = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)], "vec_id long, vector array<double>")
    found = {r.query_id: r["count"] for r in curve_neighbours(table, "true").groupBy("query_id").count().collect()}
    assert found == {i: min(5, sizes[n] - 1) for i, (n, _) in enumerate(rows) if sizes[n] > 1}
