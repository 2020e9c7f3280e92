"""Exact search for the largest inner products with a vector-approximation file.

The file holds every component as one of 256 cells between the vector's least
and largest one, an eighth of the vector's size.  A scan of the cells alone
gives each candidate bounds on its score, and few can be among a query's best.
Exact vectors are then read for these only, in the order of their bounds: first
as many as are asked for, then those whose bound still reaches the last of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import written
from tickwise.llm.vector_groups import CANDIDATES, QUERIES, groups_of, in_group, matrix

CELLS = 256
_EXACT = 1 << 52  # sums of integers up to here are exact as doubles
_LONG = 1 << 63

_FILE = "vec_id long, length int, digest long, low long, step long, cells binary"
_BOUNDS = "query_id long, vec_id long, digest long, bound double"


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components of a column of arrays, and where each array starts."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype("i8"), np.concatenate(([0], np.cumsum(lengths)))


def _approximated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        flat, starts = _flat(batch.column("vector"))
        lengths = np.diff(starts)
        low, high = (f.reduceat(flat, starts[:-1]) for f in (np.minimum, np.maximum))
        # Unsigned, since a difference of two longs may not fit a long.
        step = (high.astype("u8") - low.astype("u8")) // CELLS + 1
        cells = (flat.astype("u8") - np.repeat(low, lengths).astype("u8")) // np.repeat(step, lengths)
        packed = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(starts.astype("i4")), pa.py_buffer(cells.astype("u1"))])
        columns = [batch.column("vec_id"), pa.array(lengths.astype("i4")), batch.column("digest"), pa.array(low), pa.array(step.astype("i8")), packed]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "length", "digest", "low", "step", "cells"])


def score_bounds(low: np.ndarray, step: np.ndarray, cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each query with any vector in each candidate's cells."""
    queries = queries.astype("f8")
    sums = queries.sum(axis=1)[:, None]
    near = sums * low + (queries @ cells.T) * step
    below, above = np.minimum(queries, 0).sum(axis=1)[:, None], np.maximum(queries, 0).sum(axis=1)[:, None]
    size = (above - below) * (np.abs(low) + CELLS * step)
    slack = np.where(size < _EXACT, 0, size * 1e-12)  # rounding must not tighten a bound
    return np.clip(near + below * (step - 1) - slack, -_LONG, _LONG), np.clip(near + above * (step - 1) + slack, -_LONG, _LONG)


def _possible(count: int):
    """Candidates of one group that may be among a query's ``count`` best."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[pd.DataFrame] = []
        if left.num_rows and right.num_rows:
            rows = left.to_pandas().sort_values(["vec_id", "digest"]).drop_duplicates("vec_id")
            ids, digests = rows.vec_id.to_numpy(), rows.digest.to_numpy()
            cells = np.frombuffer(b"".join(rows.cells), dtype="u1").reshape(len(rows), -1).astype("f8")
            edges = rows.low.to_numpy("f8"), rows.step.to_numpy("f8")
            owners, queries = right.column("query_id").to_numpy(), matrix(right.column("vector"), "i8")
            for start in range(0, len(queries), 64):
                for own, least, most in zip(owners[start:], *score_bounds(*edges, cells, queries[start : start + 64])):
                    kept = ids != own
                    if kept.sum() > count:
                        least[~kept] = -np.inf
                        last = np.partition(least, len(least) - count)[len(least) - count]
                        # Of equal scores the smaller ids win, and these rows are in the order of ids.
                        ties = np.flatnonzero(least == last)[count - (least > last).sum() - 1]
                        kept &= (most > last) | ((most == last) & (np.arange(len(ids)) <= ties))
                    part = pd.DataFrame({"query_id": own, "vec_id": ids[kept], "digest": digests[kept], "bound": most[kept]})
                    # Of equal vectors, too, only the smallest ids can win.
                    found.append(part[part.groupby("digest").cumcount() < count] if len(part) > count else part)
        rows = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "digest": [], "bound": []})
        return pa.table({name: pa.array(rows[name], pa.float64() if name == "bound" else pa.int64()) for name in rows})

    return run


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer inner products of pairs of vectors, clipped to 64 bits."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (left, starts), (right, _) = _flat(batch.column("vector")), _flat(batch.column("query"))
        largest = [float(np.abs(x.astype("f8")).max()) for x in (left, right)]
        if largest[0] * largest[1] * np.diff(starts).max() < _EXACT:
            scores = np.add.reduceat(left * right, starts[:-1])
        else:
            scores = np.add.reduceat(left.astype(object) * right.astype(object), starts[:-1])
            scores = np.array([max(-_LONG, min(_LONG - 1, x)) for x in scores], dtype="i8")
        yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array(scores)], names=["query_id", "vec_id", "score"])


def exact_top_k(candidates: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``count`` largest integer inner products.

    Both tables have ``vec_id`` and ``vector`` (an array of longs without
    NULLs); rows where either is NULL or the array is empty take no part, and
    rows that repeat an id count as one of them.  A query's own id is no
    candidate, ties go to the smaller id, and vectors meet only those of their
    own length.

    Cells and queries are hashed into groups of bounded size and every two
    groups meet once, so no task grows with either table.  Exact vectors are
    moved at most twice, to meet the pairs that the cells leave.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0"
    digest = F.xxhash64("vector").alias("digest")
    exact = candidates.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), digest)
    cells = written(exact.mapInArrow(_approximated, _FILE), "vector-cells")
    asked = queries.where(usable).select(F.col("vec_id").cast("long").alias("query_id"), F.col("vector").cast("array<long>").alias("query"))
    asked = written(asked.groupBy("query_id").agg(F.min("query").alias("query")), "vector-queries")

    sides = groups_of(cells.count(), CANDIDATES), groups_of(asked.count(), QUERIES)
    left = cells.select("*", in_group("vec_id", sides[0]).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(sides[1] - 1))).alias("j"))
    right = asked.select(
        "query_id",
        F.col("query").alias("vector"),
        F.size("query").alias("length"),
        in_group("query_id", sides[1]).alias("j"),
        F.explode(F.sequence(F.lit(0), F.lit(sides[0] - 1))).alias("i"),
    )
    keys = ["length", "i", "j"]
    possible = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_possible(count), _BOUNDS)
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "vec_id")
    possible = written(possible.withColumn("place", F.row_number().over(order)), "vector-bounds")

    def scores(pairs: DataFrame) -> DataFrame:
        met = pairs.join(exact, ["vec_id", "digest"]).join(asked, "query_id").select("query_id", "vec_id", "vector", "query")
        return met.mapInArrow(_scored, "query_id long, vec_id long, score long").distinct()

    first = written(scores(possible.where(F.col("place") <= count)), "vector-scores")
    least = first.groupBy("query_id").agg(F.min("score").alias("least"))
    rest = possible.where(F.col("place") > count).join(least, "query_id").where("bound >= least").drop("least")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(scores(rest)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
