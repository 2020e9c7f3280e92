"""Find what connects the members of clusters, without comparing all of them with all.

A cluster that fits one task is compared there as a whole.  A larger one is
cut into blocks, and its members are first compared with a few of them, the
hubs.  That connects most of a group of near copies.  Then only members
outside the largest connected part are compared with the rest, so the work of
a group grows with its size times the number of those left over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.shingles import U64, shingle_sets, short_batches
from tickwise.llm.storage import dealt, written

HUBS = 4
#: Where a row is compared: the group ``i, j`` of its cluster, on one side or on both.
SEATS = "array<struct<i: int, j: int, left: boolean, right: boolean>>"
#: Shingles, and documents however short, whose whole sets one task compares.
TASK_SHINGLES, TASK_SETS = 500_000, 1500
#: Columns of the intersection matrix that are held at once.
_COLUMNS = 4096


def links_in_clusters(members: DataFrame, attach: Callable[[DataFrame], DataFrame], linked: Callable) -> DataFrame:
    """Edges ``a, b`` that connect those members of each cluster whom a chain of links connects.

    ``members`` has ``cluster, doc_id`` and ``share``, the part of one task's
    room that the row takes.  ``attach`` gets rows ``cluster, doc_id, seats``
    and adds ``content``.  ``linked(left, right)`` tells for two columns of
    contents which pairs link, as a matrix; for two of the same column the
    diagonal does not matter.
    """
    hubs = F.array_distinct(F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(HUBS)]))
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("share")).cast("int").alias("blocks"), hubs.alias("hubs"))
    placed = written(members.join(dealt(sizes), "cluster").withColumn("own", F.expr("int(pmod(xxhash64(doc_id), blocks))")), "cluster-members")
    whole = "array(struct(0 AS i, 0 AS j, true AS left, true AS right))"
    in_own = "array(struct(0 AS i, own AS j, false AS left, true AS right))"
    as_hub = "transform(sequence(0, blocks - 1), b -> struct(0 AS i, b AS j, true AS left, false AS right))"
    seats = f"CASE WHEN blocks = 1 THEN {whole} WHEN array_contains(hubs, doc_id) THEN concat({in_own}, {as_hub}) ELSE {in_own} END AS seats"
    edges = written(_compared(attach(placed.selectExpr("cluster", "doc_id", seats)), linked), "cluster-links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return edges

    roots = connected_components(edges).toDF("doc_id", "root")
    parts = written(large.join(dealt(roots), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")), "cluster-parts")
    totals = parts.groupBy("cluster", "root").agg(F.sum("share").alias("share"))
    rest = totals.groupBy("cluster").agg(
        F.max_by("root", "share").alias("largest"), F.ceil(F.sum("share") - F.max("share")).cast("int").alias("rest"), F.count("*").alias("parts")
    )
    unlike = parts.join(dealt(rest.where("parts > 1").withColumn("rest", F.greatest("rest", F.lit(1)))), "cluster")
    with_rest = "transform(sequence(0, rest - 1), r -> struct(r AS i, own AS j, false AS left, true AS right))"
    left_over = "transform(sequence(0, blocks - 1), b -> struct(int(pmod(xxhash64(doc_id, 1), rest)) AS i, b AS j, true AS left, false AS right))"
    seats = f"CASE WHEN root = largest THEN {with_rest} ELSE concat({with_rest}, {left_over}) END AS seats"
    return edges.union(_compared(attach(unlike.selectExpr("cluster", "doc_id", seats)), linked))


def _compared(rows: DataFrame, linked: Callable) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        sides = [table.filter(table.column(x)) for x in ("left", "right")]
        if not all(x.num_rows for x in sides):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        contents = [x.column("content") for x in sides]
        if table.column("left").equals(table.column("right")):
            contents[1] = contents[0]
        return _forest(*[x.column("doc_id").to_numpy() for x in sides], linked(*contents))

    seated = rows.select("cluster", "doc_id", "content", F.explode("seats").alias("seat")).select("cluster", "doc_id", "content", "seat.*")
    # Dealt by the whole key: rows joined by cluster would else stay in one task.
    return seated.repartition("cluster", "i", "j").groupBy("cluster", "i", "j").applyInArrow(run, "a long, b long")


def _forest(left: np.ndarray, right: np.ndarray, link: np.ndarray) -> pa.Table:
    """Each document that links connect to another, with the smallest id it is connected to."""
    ids, place = np.unique(np.concatenate((left, right)), return_inverse=True)
    rows, columns = place[: len(left)], place[len(left) :]
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, columns, np.where(link, label[rows][:, None], len(ids)).min(axis=0))
        np.minimum.at(label, rows, np.where(link, label[columns][None, :], len(ids)).min(axis=1))
        label = label[label]
        if (label == before).all():
            break
    tied = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": ids[tied], "b": ids[label[tied]]})


def set_share(shingles: str) -> Column:
    """The part of one task's room that a document's whole set takes."""
    return F.greatest(F.col(shingles) / TASK_SHINGLES, F.lit(1 / TASK_SETS)).alias("share")


def with_sets(texts: DataFrame, width: int) -> Callable[[DataFrame], DataFrame]:
    """Attach to rows the whole shingle sets of their documents, made from ``texts`` again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            found = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.select(["cluster", "doc_id", "seats"]).columns, found], names=["cluster", "doc_id", "seats", "content"])

    return lambda rows: rows.join(texts, "doc_id").mapInArrow(run, f"cluster long, doc_id long, seats {SEATS}, content binary")


def linked_sets(percent: int) -> Callable:
    """Link sets (sorted 64-bit values as bytes) that share ``percent`` of their union; empty ones link with nothing."""

    def run(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        one = [np.frombuffer(x, dtype=U64) for x in left.to_pylist()]
        two = one if right is left else [np.frombuffer(x, dtype=U64) for x in right.to_pylist()]
        known, times = np.unique(np.concatenate(one), return_counts=True)
        if right is left:
            known = known[times > 1]  # others are in no intersection of two sets
        cells = []
        for sets in (one, two) if two is not one else (one,):
            values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            column = np.searchsorted(known, values)
            held = column < len(known)
            held[held] = known[column[held]] == values[held]
            order = np.argsort(column[held], kind="stable")
            cells.append((column[held][order], owners[held][order], len(sets)))
        both = np.zeros((len(one), len(two)), dtype=np.float32)
        for start in range(0, len(known), _COLUMNS):
            slices = []
            for column, owner, size in cells:
                a, b = np.searchsorted(column, (start, start + _COLUMNS))
                slices.append(np.zeros((size, min(_COLUMNS, len(known) - start)), dtype=np.float32))
                slices[-1][owner[a:b], column[a:b] - start] = 1
            both += slices[0] @ slices[-1].T
        either = np.array([len(x) for x in one])[:, None] + np.array([len(x) for x in two])[None, :] - both
        return (both > 0) & (100.0 * both >= percent * either)

    return run
