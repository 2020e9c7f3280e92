"""Meet query vectors with candidate vectors in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries in one group, at most about this many.
CANDIDATES, QUERIES = 8192, 1024

FOUND = "query_id long, vec_id long, score {kind}"


def finite(vector: str) -> str:
    """SQL condition: the array holds numbers only."""
    bad = f"exists({vector}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return f"{vector} IS NOT NULL AND size({vector}) > 0 AND NOT {bad}"


def matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Rows of an array column of one length."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def best_in_groups(candidates: DataFrame, queries: DataFrame, keys: list[str], best: Callable, kind: str, count: int) -> DataFrame:
    """The ``count`` best candidates of each query: ``query_id, rank, vec_id, score``.

    ``candidates`` (``vec_id, vector``) and ``queries`` (``query_id, vector``)
    meet where all ``keys`` agree.  ``best(ids, vectors, query_ids, queries)``
    returns, for one group, rows of query id, vector id and score that include
    each query's best.  Ties go to the smaller ``vec_id``.
    """

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [np.empty(0, dtype=np.int64)] * 2 + [np.empty(0, dtype=np.float64 if kind == "double" else np.int64)]
        if left.num_rows and right.num_rows:
            inner = "f8" if kind == "double" else "i8"
            rows = best(
                left.column("vec_id").to_numpy(), matrix(left.column("vector"), inner), right.column("query_id").to_numpy(), matrix(right.column("vector"), inner)
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), rows)))

    met = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, FOUND.format(kind=kind))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def groups_of(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def in_group(row_id: str, groups: int) -> F.Column:
    return F.pmod(F.xxhash64(row_id), F.lit(groups)).cast("int")
