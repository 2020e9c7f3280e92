"""The order of a mix holds across partitions."""

import numpy as np

from tickwise.llm.mixing import mix_sources


def test_sources_in_partitions_of_their_own_are_mixed(spark):
    # Too many rows to broadcast, so that they are not shuffled on the way.
    table = spark.range(0, 400_000, 1, 4).selectExpr("id AS doc_id", "id div 100000 AS source", "'some words' AS text")
    rows = mix_sources(table, repeats=2.0).select("doc_id", "source", "mix_position").toPandas()
    assert rows.doc_id.nunique() == 400_000
    assert rows.mix_position.is_monotonic_increasing
    changes = np.flatnonzero(np.diff(rows.source))
    assert np.diff(changes).max() < 40
