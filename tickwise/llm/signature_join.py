"""Near copies by an inverted join of MinHash signatures, confirmed on whole sets.

Every document gets a signature: for each of `COORDINATES` hash functions the
smallest value over its word shingles.  Two sets agree in a coordinate as often
as their shingles overlap.  Documents are posted in a list for each pair of
coordinate and value, and candidates are those that meet in at least
`least_matches` lists:

* *Prefix.*  A document is posted only in its shortest lists, as many as leave
  fewer than the needed matches.  Candidates surely meet in one of them, and
  what many documents share stays out.  Lists of one document count as no
  match, so most documents are not posted at all.
* *Skip.*  Short lists are merged pair by pair.  Long ones are skipped over:
  their members are compared with a few hubs, then only those left over.

Candidates form clusters, in which whole shingle sets decide about links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.cluster_links import linked_sets, links_in_clusters, set_share, with_sets
from tickwise.llm.components import connected_components
from tickwise.llm.shingles import U64, shingle_sets
from tickwise.llm.storage import written
from tickwise.session import spread

COORDINATES = 48
#: Chance to miss a pair of documents that share just enough.
MISSED = 5e-4
#: Lists up to this length are merged pair by pair.
SHORT_LIST = 32
#: Signatures that one task compares.
TASK_SIGNATURES = 1024

_rng = np.random.default_rng(48)
_TURNS = _rng.integers(0, 1 << 63, (COORDINATES, 1), dtype=U64)
_FACTORS = _rng.integers(0, 1 << 62, (COORDINATES, 1), dtype=U64) * U64(2) + U64(1)


@lru_cache
def least_matches(percent: int) -> int:
    """Coordinates in which two sets that share ``percent`` of their union agree, but for `MISSED` of such pairs."""
    below, matches, share = 0.0, 0, percent / 100
    while True:
        below += math.comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if below > MISSED or matches == COORDINATES:
            return max(matches, 1)
        matches += 1


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of a set under each hash function."""
    least = np.full(COORDINATES, 0xFFFFFFFF, dtype=U64)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, (((found[None, start : start + 4096] ^ _TURNS) * _FACTORS) >> U64(32)).min(axis=1))
    return least.astype(np.uint32)


def _signed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest())
                signatures.append(signature(found))
            flat = np.concatenate(signatures).view(np.int32) if signatures else np.empty(0, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    return run


def _matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy() for x in getattr(signatures, "chunks", [signatures])]).reshape(-1, COORDINATES)


def _merged(matches: int):
    """Candidate pairs of short lists, from rows sorted by list; a list may span batches."""

    def pairs(keys: np.ndarray, docs: np.ndarray, signed: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        at = np.arange(1, len(keys))
        for back in range(1, SHORT_LIST):
            at = at[at >= back]
            at = at[keys[at] == keys[at - back]]
            if not len(at):
                break
            alike = at[(signed[at] == signed[at - back]).sum(axis=1) >= matches]
            left.append(docs[alike - back])
            right.append(docs[alike])
        ends = [np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (left, right)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, dtype=np.int64)] * 2 + [np.empty((0, COORDINATES), dtype=np.int32)]
        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy(), _matrix(batch.column("signature"))
            rows = [np.concatenate(x) for x in zip(kept, new)]
            last = int(np.flatnonzero(rows[0] == rows[0][-1])[0])
            yield pairs(*[x[:last] for x in rows])
            kept = [x[last:] for x in rows]
        yield pairs(*kept)

    return run


def _alike(matches: int):
    def run(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        one, two = _matrix(left), _matrix(right)
        agree = np.zeros((len(one), len(two)), dtype=np.uint8)
        for k in range(COORDINATES):
            agree += one[:, None, k] == two[None, :, k]
        return agree >= matches

    return run


def _candidates(signed: DataFrame, matches: int) -> DataFrame:
    """Edges ``a, b`` between documents whose signatures agree in at least ``matches`` coordinates."""
    entries = signed.select("doc_id", F.posexplode("signature").alias("k", "value")).selectExpr("doc_id", "k * 4294967296L + value AS key")
    lengths = entries.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    lists = F.array_sort(F.collect_list(F.struct("length", "key")))
    held = entries.join(lengths, "key").groupBy("doc_id").agg(lists.alias("lists")).where(F.size("lists") >= matches)
    shortest = F.explode(F.expr(f"slice(lists, 1, size(lists) - {matches - 1})")).alias("list")
    posted = written(held.select("doc_id", shortest).select("doc_id", "list.key", "list.length"), "signature-lists")
    short = posted.where(f"length <= {SHORT_LIST}").join(signed, "doc_id").select("key", "doc_id", "signature")
    edges = short.repartition("key").sortWithinPartitions("key").mapInArrow(_merged(matches), "a long, b long")
    long = posted.where(f"length > {SHORT_LIST}").selectExpr("key AS cluster", "doc_id", f"1 / {TASK_SIGNATURES} AS share")
    return edges.union(links_in_clusters(long, lambda rows: rows.join(signed.withColumnRenamed("signature", "content"), "doc_id"), _alike(matches)))


def signature_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Two documents link if they share ``percent`` of the union of their distinct
    ``width``-word shingles; `MISSED` of the pairs that just reach it may
    be overlooked.  ``component_id`` is the smallest id reachable over links,
    the document's own included, and ``kept`` marks that document.  NULL
    texts and texts of white space link with nothing.  Rows that repeat an id
    count as one document for links and all come back; a NULL id links with
    nothing, has a NULL component and is kept.  Other columns are ignored.
    """
    texts = spread(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    signed = written(texts.mapInArrow(_signed(width), "doc_id long, n_shingles long, digest binary, signature array<int>"), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, and only its first document is compared.
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("rep"))
    members = written(filled.select("doc_id", "digest", "n_shingles", "signature").join(classes, "digest").drop("digest"), "signature-classes")
    first = members.where("doc_id = rep")

    clusters = connected_components(_candidates(first.select("doc_id", "signature"), least_matches(percent))).toDF("doc_id", "cluster")
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())
    sized = clusters.join(first.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    links = links_in_clusters(sized.select("cluster", "doc_id", set_share("n")), with_sets(texts, width), linked_sets(percent))
    roots = connected_components(links).toDF("rep", "root")
    found = members.select("doc_id", "rep").distinct().join(roots, "rep", "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "rep")).alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
