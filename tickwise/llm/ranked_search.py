"""Ranked lexical search with partly summed accumulators and skipping.

The words that the queries hold are looked up in every document once and
written as postings.  Each task then searches its own documents, in windows,
for all queries:

* the gains of a query's short lists are summed into accumulators, term at a
  time; these become one iterator with one upper bound;
* this iterator and the long lists are merged document at a time.  Lists whose
  bounds together cannot lift a document among the best are not walked, only
  probed for the documents that the others bring.

A task keeps the best documents of each query while it goes on, so what it
returns does not grow with its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shingles import find_words, text_chunks, word_bytes
from tickwise.llm.storage import written
from tickwise.session import spread

#: Words are runs of ASCII letters, digits and everything beyond ASCII.
_TERMS = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Queries that are searched in one pass over the documents.
QUERY_BLOCK = 2000
#: Documents in a window; a list that holds one in so many of them is long.
WINDOW, LONG_SHARE = 2048, 16
_LAST = np.iinfo(np.int64).max  # stands for a NULL id, so that it ranks last


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted term hashes of all texts, and for each text the places of its own among them."""
    found: list[np.ndarray] = []
    for _, _, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        _, words, first = find_words(data, offsets, _TERMS)
        found += [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
    terms = np.unique(np.concatenate(found))
    return terms, [np.searchsorted(terms, x) for x in found]


def _postings(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_chunks(batch.column("text")):
                _, words, first = find_words(data, offsets, _TERMS)
                place = np.searchsorted(terms, words)
                place[place == len(terms)] = 0
                wanted = np.flatnonzero(terms[place] == words) if len(terms) else np.empty(0, dtype=np.int64)
                owner = np.searchsorted(first, wanted, side="right") - 1
                pairs, times = np.unique(owner * max(len(terms), 1) + place[wanted], return_counts=True)
                owner, term = np.divmod(pairs, max(len(terms), 1))
                ends = pa.array(np.searchsorted(owner, np.arange(to - at + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, to - at),
                        pa.array(np.diff(first), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                    ],
                    names=["doc_id", "words", "terms", "times"],
                )

    return run


def _holders(size: int):
    """Documents of this task that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "holders"])

    return run


class Best:
    """The best documents of one query so far, highest score first, then smallest id."""

    def __init__(self, count: int):
        self.count, self.least = count, 1
        self.docs, self.scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate((self.docs, docs)), np.concatenate((self.scores, scores))
        order = np.lexsort((docs, -scores))[: self.count]
        self.docs, self.scores = docs[order], scores[order]
        if len(order) == self.count:
            self.least = int(self.scores[-1])


def search_window(lists: list[tuple[int, np.ndarray, np.ndarray]], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a window that score at least ``least``, and their scores.

    ``lists`` has for each term its largest gain, its documents (ascending
    places in the window) and their gains.
    """
    score = np.zeros(size, dtype=np.int64)
    merged = [x for x in lists if len(x[1]) * LONG_SHARE > size]
    for _, docs, gains in lists:
        if len(docs) * LONG_SHARE <= size:
            score[docs] += gains
    held = np.flatnonzero(score)
    if len(held):
        merged.append((int(score[held].max()), held, score[held]))
        score = np.zeros(size, dtype=np.int64)
    merged.sort(key=lambda x: x[0])
    probed = rest = 0
    while probed < len(merged) and rest + merged[probed][0] < least:
        rest += merged[probed][0]
        probed += 1
    for _, docs, gains in merged[probed:]:
        score[docs] += gains
    found = np.flatnonzero(score)
    for bound, docs, gains in reversed(merged[:probed]):
        found = found[score[found] + rest >= least]
        place = np.searchsorted(docs, found)
        place[place == len(docs)] = 0
        hit = docs[place] == found
        score[found[hit]] += gains[place[hit]]
        rest -= bound
    found = found[score[found] >= least]
    return found, score[found]


def _gains(times: np.ndarray, words: np.ndarray, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What each posting adds to its document's score, in whole numbers."""
    if 50 * int(words.max(initial=0)) * documents >= 1 << 63:
        words = words.astype(object)
    damping = 100 - 50 + (50 * words * documents // length).astype(np.int64)
    return weights * (1_000_000_000 * times // (1000 * times + 20 * damping))


def _search(items: list[int], own: list[np.ndarray], weights: np.ndarray, documents: int, length: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in items]
        for batch in batches:
            for start in range(0, batch.num_rows, WINDOW):
                part = batch.slice(start, WINDOW)
                ids = part.column("doc_id").fill_null(_LAST).to_numpy()
                sizes = np.diff(part.column("terms").offsets.to_numpy())
                doc = np.repeat(np.arange(len(ids)), sizes)
                term, times = (part.column(x).flatten().to_numpy().astype(np.int64) for x in ("terms", "times"))
                gains = _gains(times, part.column("words").to_numpy()[doc], weights[term], documents, length)
                order = np.argsort(term, kind="stable")
                doc, gains = doc[order], gains[order]
                edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
                held = np.flatnonzero(np.diff(edges))
                largest = np.zeros(len(weights), dtype=np.int64)
                if len(held):
                    largest[held] = np.maximum.reduceat(gains, edges[held])
                for terms, kept in zip(own, best):
                    lists = [(int(largest[t]), doc[edges[t] : edges[t + 1]], gains[edges[t] : edges[t + 1]]) for t in terms if largest[t]]
                    found, scores = search_window(lists, len(ids), kept.least)
                    if len(found):
                        kept.add(ids[found], scores)
        for item, kept in zip(items, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kept.docs), item)), pa.array(kept.docs, mask=kept.docs == _LAST), pa.array(kept.scores)],
                names=["item_id", "doc_id", "score"],
            )

    return run


def _search_block(texts: DataFrame, items: list, count: int) -> DataFrame:
    ids = [row.item_id for row in items]
    terms, own = query_terms([row.text for row in items])
    postings = written(texts.mapInArrow(_postings(terms), "doc_id long, words long, terms array<int>, times array<int>"), "search-postings")
    documents, length = postings.where("words > 0").agg(F.count("*"), F.sum("words")).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    for row in postings.select("terms").mapInArrow(_holders(len(terms)), "term int, holders long").groupBy("term").agg(F.sum("holders").alias("n")).collect():
        weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.n + 1)))
    return postings.mapInArrow(_search(ids, own, weights, documents, length or 1, count), "item_id long, doc_id long, score long")


def ranked_search(documents: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``count`` best documents.

    ``documents`` has ``doc_id, text`` and ``items`` has ``item_id, text``;
    other columns are ignored.  Words are compared with A-Z lower-cased.  A
    rare word weighs more, a repeated one less each time, and long documents
    are damped; only scores above 0 count, and equal ones go to the smaller
    id.  NULL and empty texts hold no words.  Items without an id are left
    out, and rows that repeat an item's id add their words to it; every row of
    ``documents`` is a document of its own, one without an id ranks after its
    equals.  Items are searched in blocks of `QUERY_BLOCK`.
    """
    texts = spread(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    asked = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
    rows = asked.agg(F.concat_ws("\n", F.collect_list("text")).alias("text")).toLocalIterator()
    found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    while block := list(islice(rows, QUERY_BLOCK)):
        found = found.union(_search_block(texts, block, count))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
