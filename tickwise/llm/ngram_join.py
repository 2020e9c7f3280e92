"""Exact similarity join of documents on their word shingles.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct ``width``-word shingles.  The join is size-aware:

* **Light** (small) sets enumerate their fixed-size subsets.  Linked sets
  share at least ``ceil(percent * larger / 100)`` shingles, so they share a
  subset of exactly that size.
* **Heavy** (large) sets go to inverted lists.  The hash range is cut into
  more segments than two linked sets can differ in, so they agree on a whole
  segment, which names the list both are in.
* The boundary between the two is the largest size for which writing the
  subsets costs less than writing and scanning the lists (`light_limit`).

Members of one list are only candidates.  Pairs that counts per hash bucket
prove too different are discarded, the rest form clusters, and within each
cluster the real sets are compared in blocks.  Equal sets are one class with
one representative throughout, and clusters return a spanning forest of
links, so a group of n copies costs n rows, never n squared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.cluster_links import linked_sets, links_in_clusters, set_share, with_sets
from tickwise.llm.components import connected_components
from tickwise.llm.shingles import U64, mix, shingle_sets, short_batches
from tickwise.llm.storage import dealt, written
from tickwise.session import spread

#: Writing, sorting and scanning one entry of an inverted list, and comparing
#: what meets there, against writing one subset key.
LIST_COST = 8
#: Heavy sets are grouped in size bands, each this much wider than the last.
BAND_RATIO = 1.25
#: Lists up to this length give all their pairs; longer ones join one cluster.
PAIRED_LIST = 32
#: Hash buckets of the profile that rules out candidates.
BUCKETS = 256
#: Profiles that one task compares.
TASK_PROFILES = 1024


def most_different(total: int, percent: int) -> int:
    """Most shingles that only one of two linked sets holds, for sizes that sum to ``total``."""
    return (100 - percent) * total // (100 + percent)


@lru_cache
def light_limit(percent: int) -> int:
    """Largest set size for which subset keys cost less than inverted lists."""
    size = 1
    while _subset_count(size + 1, percent) <= LIST_COST * (most_different(2 * size + 2, percent) + 1):
        size += 1
    return size


def _subset_count(size: int, percent: int) -> int:
    return math.comb(size, -(-percent * size // 100))


@lru_cache
def _band(number: int, percent: int) -> tuple[int, int, int]:
    """Sizes from, up to (exclusive), and number of segments of a heavy band."""
    start = light_limit(percent) + 1
    for _ in range(number):
        start = max(start + 1, int(start * BAND_RATIO))
    end = max(start + 1, int(start * BAND_RATIO))
    apart = most_different(2 * (end - 1), percent) + 1
    return start, end, apart + apart // 16 + 1  # some segments may be empty


def list_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one document's set; sets that link share at least one.

    ``found`` is the sorted set.  The scheme of a pair follows from the size
    of its larger set, so a set writes keys for its own size and for those of
    all partners that can be larger.
    """
    size = len(found)
    if not size:
        return found
    largest = 100 * size // percent
    limit = light_limit(percent)
    keys = []
    mixed = mix(found)
    if size <= limit:
        total = mixed.sum()
        for kept in sorted({-(-percent * n // 100) for n in range(size, min(limit, largest) + 1)}):
            if kept <= size:
                gone = np.array([sum(map(int, x)) & (2**64 - 1) for x in combinations(mixed, size - kept)], dtype=U64)
                keys.append(mix(total - gone + U64(kept)))
    number = 0
    while largest > limit and _band(number, percent)[0] <= largest:
        start, end, segments = _band(number, percent)
        number += 1
        if end <= size:
            continue
        segment = ((found >> U64(32)) * U64(segments)) >> U64(32)
        edges = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        tag = U64(number << 40)
        keys.append(mix(np.add.reduceat(mixed, edges) + mix(segment[edges] + tag)))
        if len(edges) <= most_different(size + min(largest, end - 1), percent):
            # Too many empty segments for a sure match: any two linked sets
            # also share one of their first shingles in hash order.
            first = size - -(-percent * size // 100) + 1
            keys.append(mix(mixed[:first] + tag))
    return np.concatenate(keys)


def _profiles(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, counts = [], [], []
            for found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest())
                counts.append(np.bincount((found & U64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "counts"],
            )

    return run


def _entries(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # equal sets have equal keys: once a task is enough
        for batch in short_batches(batches):
            keys, owners = [], []
            for doc, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), width)):
                digest = hashlib.blake2b(found, digest_size=16).digest()
                if doc is None or digest in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(digest)
                keys.append(list_keys(found, percent))
                owners.append(np.full(len(keys[-1]), doc, dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], names=["key", "doc_id"]
                )

    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by key; a list may span batches."""
    rest_keys = rest_docs = np.empty(0, dtype=np.int64)

    def found(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        spans = np.diff(np.append(starts, len(keys)))
        place = np.arange(len(keys)) - np.repeat(starts, spans)
        span = np.repeat(spans, spans)
        left, right, sure = [], [], []
        at, back = np.flatnonzero((place > 0) & (span <= PAIRED_LIST)), 1
        while len(at):
            left.append(docs[at - back])
            right.append(docs[at])
            sure.append(np.zeros(len(at), dtype=bool))
            back += 1
            at = at[place[at] >= back]
        at = np.flatnonzero((place > 0) & (span > PAIRED_LIST))
        left.append(docs[at - place[at]])
        right.append(docs[at])
        sure.append(np.ones(len(at), dtype=bool))
        a, b, kept = map(np.concatenate, (left, right, sure))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b), kept.astype(np.int64)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(pairs[2] > 0)], names=["a", "b", "kept"])

    for batch in batches:
        keys = np.concatenate((rest_keys, batch.column("key").to_numpy()))
        docs = np.concatenate((rest_docs, batch.column("doc_id").to_numpy()))
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and len(keys) > PAIRED_LIST:
            # One long list: tie what has come so far to its first member.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(docs) - 1, docs[0])), pa.array(docs[1:]), pa.array(np.ones(len(docs) - 1, dtype=bool))],
                names=["a", "b", "kept"],
            )
            last = len(keys) - PAIRED_LIST - 1
            keys, docs = np.delete(keys, np.s_[1 : last + 1]), np.delete(docs, np.s_[1 : last + 1])
            last = 0
        if last:
            yield found(keys[:last], docs[:last])
        rest_keys, rest_docs = keys[last:], docs[last:]
    if len(rest_keys):
        yield found(rest_keys, rest_docs)


def _possible(percent: int):
    """Keep pairs whose sizes and bucket counts allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, m = (batch.column(x).to_numpy() for x in ("n_a", "n_b"))
            one, two = (
                np.frombuffer(b"".join(batch.column(x).to_pylist()), dtype=np.uint8).reshape(-1, BUCKETS) for x in ("counts_a", "counts_b")
            )
            gap = one - two  # counts are kept modulo 256
            apart = np.minimum(gap, -gap).sum(axis=1, dtype=np.int64)
            fits = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (apart <= (100 - percent) * (n + m) // (100 + percent))
            fits |= batch.column("kept").to_numpy(zero_copy_only=False)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return run


def _plausible(percent: int):
    """Which pairs of profiles (sizes and bucket counts) allow a link, as a matrix."""

    def parts(profiles: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        counts = b"".join(pc.struct_field(profiles, "counts").to_pylist())
        return pc.struct_field(profiles, "n").to_numpy(), np.frombuffer(counts, dtype=np.uint8).reshape(-1, BUCKETS)

    def run(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        (n, one), (m, two) = parts(left), parts(right)
        link = np.zeros((len(n), len(m)), dtype=bool)
        rows, columns = np.argsort(n), np.argsort(m)
        for at in range(0, len(rows), 32):
            own = rows[at : at + 32]
            start = np.searchsorted(m[columns], -(-percent * n[own[0]] // 100))
            near = columns[start : np.searchsorted(m[columns], 100 * n[own[-1]] // percent, side="right")]
            gap = one[own][:, None, :] - two[near][None, :, :]
            apart = np.minimum(gap, -gap).sum(axis=2, dtype=np.int64)
            link[np.ix_(own, near)] = apart <= (100 - percent) * (n[own][:, None] + m[near][None, :]) // (100 + percent)
        return link

    return run


def ngram_jaccard_join(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  NULL and empty texts, and texts of white space only, have
    no shingles and link with nothing.  Rows that repeat an id count as one
    document for links and all come back; a NULL id links with nothing and has
    a NULL component.  Other columns are ignored.
    """
    texts = spread(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    profiles = written(
        texts.mapInArrow(_profiles(percent, width), "doc_id long, n_shingles long, digest binary, counts binary"), "shingle-profiles"
    )
    filled = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    members = written(filled.join(dealt(classes), "digest").select("doc_id", "rep", F.col("n_shingles").alias("n"), "counts"), "shingle-classes")

    entries = texts.mapInArrow(_entries(percent, width), "key long, doc_id long")
    lists = entries.repartition("key").sortWithinPartitions("key")
    pairs = lists.mapInArrow(_pairs, "a long, b long, kept boolean").groupBy("a", "b").agg(F.max("kept").alias("kept"))
    for side in ("a", "b"):
        ends = members.select(F.col("doc_id").alias(side), F.col("rep").alias(f"rep_{side}"), F.col("n").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}"))
        pairs = pairs.join(dealt(ends), side)
    pairs = pairs.where("rep_a <> rep_b").select(
        F.col("rep_a").alias("a"), F.col("rep_b").alias("b"), "kept", "n_a", "n_b", "counts_a", "counts_b"
    )
    clusters = _clusters(pairs.mapInArrow(_possible(percent), "a long, b long"))
    # Long lists tied members that were not compared: compare their profiles
    # before any whole set is sent.
    profiles_of = members.select("doc_id", F.struct("n", "counts").alias("content"))
    placed = clusters.select("cluster", "doc_id", F.lit(1 / TASK_PROFILES).alias("share"))
    clusters = _clusters(links_in_clusters(placed, lambda rows: rows.join(dealt(profiles_of), "doc_id"), _plausible(percent)))
    sized = clusters.join(dealt(members.groupBy("doc_id").agg(F.max("n").alias("n"))), "doc_id").select("cluster", "doc_id", set_share("n"))
    roots = connected_components(links_in_clusters(sized, with_sets(texts, width), linked_sets(percent)))

    found = (
        members.select("doc_id", "rep")
        .distinct()
        .join(dealt(roots.withColumnRenamed("node", "rep")), "rep", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("root", "rep")).alias("component_id"))
    )
    return profiles.select("doc_id", "n_shingles").join(dealt(found), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _clusters(edges: DataFrame) -> DataFrame:
    """``doc_id, cluster`` of every document that an edge connects to another."""
    found = connected_components(edges)
    return written(found.union(found.select("root", "root").distinct()).toDF("doc_id", "cluster"), "shingle-clusters")
