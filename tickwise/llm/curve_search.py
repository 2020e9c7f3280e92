"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected on a few random directions and ordered along a Hilbert
curve through the projected space, once per curve with its own directions and
shift.  For each vector length, each order is cut into key ranges of equal size.
A query is compared with the ranges around its own on every curve, by exact
cosine, and the results merge.  Where these hold too few vectors, it reaches
further.

How many neighbours are found depends on the vectors: those with clusters need
few ranges.  For vectors spread evenly over 64 dimensions nothing short of most
of the table finds nine in ten, and the defaults are set for that case.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import written
from tickwise.llm.vector_groups import CANDIDATES, QUERIES, best_in_groups, matrix

CURVES, RANGES, REACH = 4, 20, 4
_AXES, _BITS = 3, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of small integers along the Hilbert curve through their grid."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations, from the coarsest level down
        low = bit - 1
        for i, axis in enumerate(axes):
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
        bit >>= 1
    for i in range(1, len(axes)):  # Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(cells), dtype=np.int64)
    bit = 1 << (bits - 1)
    while bit > 1:
        flip = np.where((axes[-1] & bit) > 0, flip ^ (bit - 1), flip)
        bit >>= 1
    key = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


@lru_cache(maxsize=64)
def curve_axes(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Directions at right angles, and the shift along them, of each curve."""
    drawn = np.random.default_rng(length)
    count = min(_AXES, length)
    return [(np.linalg.qr(drawn.normal(size=(length, count)))[0], drawn.uniform(-0.1, 0.1, count)) for _ in range(CURVES)]


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Key of every vector on each curve, one column per curve."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    length = vectors.shape[1]
    keys = []
    for axes, shift in curve_axes(length):
        # Unit vectors project to a bell of this width: four widths fill the grid.
        place = unit @ axes * np.sqrt(length) / 8 + 0.5 + shift
        keys.append(hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << _BITS)).astype(np.int64), _BITS))
    return np.stack(keys, axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for length in np.unique(lengths):
            part = pa.Table.from_batches([batch]).filter(pa.array(lengths == length))
            keys = curve_keys(matrix(part.column("vector"), "f8"))
            part = part.append_column("keys", pa.array(keys.tolist(), pa.list_(pa.int64())))
            yield from part.combine_chunks().to_batches()


def _nearest(count: int):
    def run(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        found: list[tuple] = []
        for start in range(0, len(queries), 128):
            rough = (queries[start : start + 128] @ vectors.T) / norms
            for own, query, near in zip(query_ids[start:], queries[start:], rough):
                near[ids == own] = -np.inf
                least = np.partition(near, len(near) - count)[len(near) - count] if len(near) > count else -np.inf
                chosen = np.flatnonzero((near >= least - abs(least) * 1e-9) & (near > -np.inf)) if np.isfinite(least) else np.flatnonzero(near > -np.inf)
                # Row by row, so that equal vectors score the same in every group.
                scores = (vectors[chosen] * query).sum(axis=1) / (norms[chosen] * np.sqrt((query * query).sum()))
                order = np.lexsort((ids[chosen], -scores))[:count]
                found.append((np.full(len(order), own), ids[chosen][order], scores[order]))
        return tuple(map(np.concatenate, zip(*found)))

    return run


def _edges_below(edges: F.Column, key: F.Column) -> F.Column:
    return F.size(F.filter(edges, lambda edge: edge < key))


def _groups(rows: F.Column, size: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(rows, F.lit(0)) / size)).cast("int")


def _windows(placed: DataFrame, count: int, reach: int) -> DataFrame:
    """``length, curve, place, first, last``: the ranges that a query in each range is compared with.

    They are ``reach`` on either side, or as many more as hold ``count`` vectors besides the query.
    """
    held = placed.groupBy("length", "at.curve", "at.place").agg(F.count("*").alias("held"))
    held = held.groupBy("length", "curve").agg(F.map_from_entries(F.collect_list(F.struct("place", "held"))).alias("held"))

    def first(reached: F.Column) -> F.Column:
        return F.least(F.greatest(F.col("place") - reached, F.lit(0)), F.greatest(RANGES - 1 - 2 * reached, F.lit(0)))

    def enough(reached: F.Column) -> F.Column:
        near = F.slice("sizes", first(reached) + 1, 2 * reached + 1)
        return F.aggregate(near, F.lit(0).cast("long"), lambda total, size: total + size) > count

    everything = F.array(F.lit(RANGES - 1))
    reaches = F.filter(F.sequence(F.lit(min(reach, RANGES - 1)), F.lit(RANGES - 1)), enough)
    sizes = F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda place: F.coalesce(F.try_element_at("held", place), F.lit(0).cast("long")))
    return (
        held.select("length", "curve", sizes.alias("sizes"), F.explode(F.map_keys("held")).alias("place"))
        .withColumn("reached", F.concat(reaches, everything)[0])
        .select("length", "curve", "place", first(F.col("reached")).alias("first"), F.least(first(F.col("reached")) + 2 * F.col("reached"), F.lit(RANGES - 1)).alias("last"))
    )


def curve_neighbours(vectors: DataFrame, is_query: str, count: int = 5, reach: int = REACH) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``count`` vectors of largest cosine found for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of finite numbers that
    are not all 0; ``is_query`` is an SQL condition on its rows.  ``reach`` is
    how many of the `RANGES` ranges on either side of a query's own are
    compared, at least: a query finds ``count`` vectors, or all if there are
    fewer.  A query's own id is no candidate, ties go to the smaller id,
    and vectors meet only those of their own length.  Large ranges are hashed
    into groups of bounded size, also when most vectors are equal.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("length"), F.expr(is_query).alias("asks")
    )
    keyed = written(rows.mapInArrow(_keyed, "vec_id long, vector array<double>, length int, asks boolean, keys array<long>"), "curve-keys")
    shares = F.array(*(F.lit(k / RANGES) for k in range(1, RANGES)))
    ranges = keyed.groupBy("length").agg(
        _groups(F.count("*") / RANGES, CANDIDATES).alias("candidate_groups"),
        _groups(F.sum(F.col("asks").cast("int")), QUERIES).alias("query_groups"),
        F.array(*(F.percentile_approx(F.col("keys")[c], shares, F.lit(10_000)) for c in range(CURVES))).alias("edges"),
    )
    # One row for each vector length.
    keyed = keyed.join(F.broadcast(written(ranges, "curve-ranges")), "length")
    places = F.array(*(F.struct(F.lit(c).alias("curve"), _edges_below(F.col("edges")[c], F.col("keys")[c]).alias("place")) for c in range(CURVES)))
    placed = keyed.withColumn("at", F.explode(places)).drop("edges", "keys")
    own_group = F.xxhash64("vec_id")
    left = placed.select(
        "vec_id",
        "vector",
        "length",
        "at.curve",
        "at.place",
        F.pmod(own_group, "candidate_groups").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("query_groups") - 1)).alias("j"),
    )
    right = (
        placed.where("asks")
        .select(F.col("vec_id").alias("query_id"), "vector", "length", "at.curve", "at.place", "candidate_groups", F.pmod(own_group, "query_groups").cast("int").alias("j"))
        .join(F.broadcast(_windows(placed, count, reach)), ["length", "curve", "place"])
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .select("query_id", "vector", "length", "curve", "place", "j", F.explode(F.sequence(F.lit(0), F.col("candidate_groups") - 1)).alias("i"))
    )
    right = right.toDF(*right.columns)  # columns of its own, apart from those of the candidates
    return best_in_groups(left, right, ["length", "curve", "place", "i", "j"], _nearest(count), "double", count)
