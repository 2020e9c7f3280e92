"""Pack documents into training sequences with cuts at natural boundaries.

Documents keep their order and are laid end to end.  A dynamic programme picks
the cuts: a window between two cuts holds at most ``window`` tokens and costs
a fixed amount, so that few are made, and its padding (none at ``window``
tokens or at a power of two).  A cut costs more the worse the place: nothing at
a document's end, a little at a sentence's end, more between words, most inside
a word.  The best start for
each possible end is the least entry of a monotone queue over the window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.encoding import TextEncoder, encoder

#: What a cut costs, in padding tokens.
SENTENCE_CUT, WORD_CUT, INNER_CUT = 1.0, 3.0, 6.0
#: What each window costs, whatever it holds.
WINDOW_COST = 64.0
#: A stretch without a sentence's end offers a cut about every so many tokens.
CUT_EVERY = 16

#: Tokens whose cuts are planned at once.
PLANNED_TOKENS = 2_000_000

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_places(ids: np.ndarray, finals: np.ndarray, encode: TextEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a stream of documents where it may be cut, and what each costs.

    ``finals`` has the end of each document.
    """
    cost = np.full(len(ids) + 1, np.inf)
    grid = np.arange(CUT_EVERY, len(ids), CUT_EVERY)
    words = np.flatnonzero(encode.opens[ids])
    if len(words):
        snapped = words[np.minimum(np.searchsorted(words, grid), len(words) - 1)]
        near = np.abs(snapped - grid) < CUT_EVERY
        cost[snapped[near]] = WORD_CUT
        grid = grid[~near]
    cost[grid] = INNER_CUT
    cost[np.flatnonzero(encode.closes[ids]) + 1] = SENTENCE_CUT
    cost[finals] = cost[0] = 0
    places = np.flatnonzero(np.isfinite(cost))
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> np.ndarray:
    """Cheapest cuts up to the last place; ``places`` starts at 0 and has no gap over ``window``."""
    count = len(places)
    # Windows of exactly a power of two, as (end, start) by end.
    ends, starts = [], []
    span = 1
    while span < window:
        at = np.searchsorted(places, places - span)
        hit = np.flatnonzero(places[at] == places - span)
        ends.append(hit)
        starts.append(at[hit])
        span *= 2
    if ends:
        end, start = np.concatenate(ends), np.concatenate(starts)
        order = np.argsort(end, kind="stable")
        exact = start[order].tolist()
        bounds = np.searchsorted(end[order], np.arange(count + 1)).tolist()
    else:
        exact, bounds = [], [0] * (count + 1)
    at, cost = places.tolist(), costs.tolist()
    best, came = [0.0] * count, [0] * count
    queue = deque([(0.0, 0, 0)])  # (cost so far + place, place, index), increasing
    for j in range(1, count):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        value, _, origin = queue[0]
        value += window - here
        for i in exact[bounds[j] : bounds[j + 1]]:
            if best[i] < value:
                value, origin = best[i], i
        value += cost[j] + WINDOW_COST
        best[j], came[j] = value, origin
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    path = [count - 1]
    while path[-1]:
        path.append(came[path[-1]])
    return places[path[::-1]]


def _packed(path: str, end_id: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []  # (doc_id, ids, tokens before these)
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rest.append((doc, np.append(encode.ids(text.as_py()), np.uint32(end_id)), 0))
                held += len(rest[-1][1])
                if held >= PLANNED_TOKENS:
                    found, rest, sequence = _cut(rest, encode, window, sequence, last=False)
                    held = sum(len(x[1]) for x in rest)
                    yield found
        if rest:
            yield _cut(rest, encode, window, sequence, last=True)[0]

    return run


def _cut(docs: list[tuple], encode: TextEncoder, window: int, sequence: int, last: bool) -> tuple[pa.RecordBatch, list[tuple], int]:
    """Pieces of all windows but an unfinished last one, whose documents come back."""
    starts = np.concatenate(([0], np.cumsum([len(x[1]) for x in docs])))
    ids = np.concatenate([x[1] for x in docs]).astype("<u4")
    cuts = best_cuts(*cut_places(ids, starts[1:], encode), window)
    if not last:
        cuts = cuts[:-1]
    stop = int(cuts[-1])
    bounds = np.unique(np.concatenate((starts[starts < stop], cuts)))
    begin, length = bounds[:-1], np.diff(bounds)
    owner = np.searchsorted(starts, begin, side="right") - 1
    held = np.searchsorted(cuts, begin, side="right") - 1
    names, before = np.array([-1 if x[0] is None else x[0] for x in docs]), np.array([x[2] for x in docs])
    missing = np.array([x[0] is None for x in docs])
    found = pa.RecordBatch.from_arrays(
        [
            pa.array(names[owner], mask=missing[owner]),
            pa.array(begin - starts[owner] + before[owner]),
            pa.array(length),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)]).cast(pa.binary()),
            pa.array((np.diff(starts) + before)[owner]),
            pa.array(sequence + held),
            pa.array(begin - cuts[held]),
        ],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
    rest = []
    for (doc, own, gone), at in zip(docs, starts.tolist()):
        if at + len(own) > stop:
            cut = max(0, stop - at)
            rest.append((doc, own[cut:], gone + cut))
    return found, rest, sequence + len(cuts) - 1


def _spread_in_order(df: DataFrame) -> DataFrame:
    """At least one partition per task slot, each with one stretch of the table."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    return placed.repartitionByRange(slots, "_place").sortWithinPartitions("_place").drop("_place")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024) -> DataFrame:
    """Pieces of ``documents`` (``doc_id, text``) placed in sequences of at most ``window`` tokens.

    Each document is its text's ids and then ``end_id``; a NULL or empty text
    is ``end_id`` alone.  One row per piece: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (little-endian
    32-bit), ``doc_tokens`` (the whole document's ids), ``sequence_id`` and
    ``offset`` (the piece's place in its sequence, without gaps).  Pad a
    sequence to ``window``, unless its length is a power of two.

    Documents are packed in table order within each partition, so a lost task
    repeats with the same ids; each partition leaves at most one sequence
    unfilled.  Only an input with fewer partitions than task slots is shuffled,
    into one stretch of the table per slot.  Rows that repeat an id are packed as
    they come.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _spread_in_order(texts).mapInArrow(_packed(tokenizer, end_id, window), PACKED)
