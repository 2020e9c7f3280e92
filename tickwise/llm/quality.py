"""Quality scores from the votes of the most similar labelled documents.

Texts become counts of their words, weighted by how few labelled documents hold
them, of character-class runs and of repeats.  A latent semantic space is fitted on a bounded sample of labelled documents, and every
document is compared with all vectors of that sample by exact cosine, in
blocks.  Its nearest neighbours vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.llm.shingles import U64, find_words, mix
from tickwise.session import spread

#: Labelled documents per label that the space is fitted on and that vote.
SAMPLE_PER_LABEL = 1500
DIMENSIONS = 48
NEIGHBOURS = 15
_BLOCK = 512

_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".!?", ",;:", "'\"()-", "#$%&*@", "|/\\_<>[]{}=+~^`"]
_KINDS = len(_CLASSES) + 2  # and bytes of other letters, and the rest
_CLASS_OF = np.full(256, _KINDS - 1, dtype=np.int64)
_CLASS_OF[128:] = _KINDS - 2
for _number, _characters in enumerate(_CLASSES):
    _CLASS_OF[list(_characters.encode())] = _number
#: Repeats: a word again at once, again within the text, a line again.
_REPEATS = 3
_SHAPES = _KINDS**3 + _REPEATS
#: Words are hashed to so many terms.
_WORDS = 2048
TERMS = _SHAPES + _WORDS


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of the share of each term, so that long texts weigh as short ones."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    weights = np.zeros(TERMS, dtype=np.float32)
    if len(data) > 2:
        kinds = _CLASS_OF[data]
        runs = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
        weights[: _KINDS**3] = np.bincount(runs, minlength=_KINDS**3) / len(runs)
        _, words, _ = find_words(data, np.array([0, len(data)]))
        if len(words):
            weights[_SHAPES:] = np.bincount((mix(words) % U64(_WORDS)).astype(np.int64), minlength=_WORDS) / len(words)
        if len(words) > 1:
            weights[_SHAPES - 3] = np.count_nonzero(words[1:] == words[:-1]) / len(words)
            ordered = np.sort(words)
            weights[_SHAPES - 2] = np.count_nonzero(ordered[1:] == ordered[:-1]) / len(words) / 4
        lines = [x for x in text.split("\n") if x]
        weights[_SHAPES - 1] = 1 - len(set(lines)) / len(lines) if lines else 0
    return np.sqrt(weights)


def rarity(terms: np.ndarray) -> np.ndarray:
    """Factor of each term: 1 for shapes, for words from 0 (in every row) to 1 (in none)."""
    factors = np.ones(TERMS, dtype=np.float32)
    holding = np.count_nonzero(terms[:, _SHAPES:], axis=0)
    factors[_SHAPES:] = 1 - np.log1p(holding) / np.log1p(len(terms))
    return factors


def leading_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """Directions in which centred ``rows`` vary most, by subspace iteration."""
    axes = np.random.default_rng(0).normal(size=(rows.shape[1], 2 * count)).astype(np.float32)
    for _ in range(10):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    along = rows @ axes
    values, turned = np.linalg.eigh(along.T @ along)
    return axes @ turned[:, np.argsort(-values)[:count]]


@dataclass
class VotingClassifier:
    """Labelled vectors in a latent space, small enough to go to every task."""

    factors: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray  # 1 for a good document's label, else 0
    weights: np.ndarray  # undo the even sampling of the labels

    def project(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.factors - self.centre) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of good votes among the nearest labelled documents, 0 to 1."""
        near = self.project(terms) @ self.vectors.T
        count = min(NEIGHBOURS, near.shape[1])
        chosen = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(near, chosen, axis=1), 1e-6) * self.weights[chosen]
        return np.clip((weight * self.votes[chosen]).sum(axis=1) / weight.sum(axis=1), 0, 1).astype(np.float64)


def fit_classifier(documents: DataFrame, labels: DataFrame) -> VotingClassifier | None:
    """Fit on ``documents`` (``doc_id, text``) with ``labels`` (``doc_id, quality`` 0 or 1).

    Learns from at most `SAMPLE_PER_LABEL` documents of each label, chosen by a
    hash of their id.  Rows with a NULL id, text or label are not used.  None if
    no labelled document is left.
    """
    known = labels.where("quality in (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    share = {x.quality: x["count"] for x in known.groupBy("quality").count().collect()}
    if not share:
        return None
    order = F.xxhash64("doc_id")
    sample = None
    for label in sorted(share):
        part = known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(SAMPLE_PER_LABEL)
        sample = part if sample is None else sample.union(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([term_weights(x.as_py()).tobytes() for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), terms], names=["doc_id", "quality", "terms"])

    # The sample has a fixed bound, so it can go to every task.
    chosen = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    rows = chosen.selectExpr("cast(doc_id as long) doc_id", "cast(quality as int) quality", "text").mapInArrow(run, "doc_id long, quality int, terms binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda x: (x.doc_id, bytes(x.terms)))
    terms = np.frombuffer(b"".join(bytes(x.terms) for x in rows), dtype=np.float32).reshape(len(rows), TERMS)
    votes = np.array([x.quality for x in rows], dtype=np.float32)
    factors = rarity(terms)
    weighted = terms * factors
    centre = weighted.mean(axis=0)
    axes = leading_axes(weighted - centre, DIMENSIONS)
    drawn = {x: max(1, int((votes == x).sum())) for x in share}
    weights = np.array([share[int(x)] / drawn[int(x)] for x in votes], dtype=np.float32)
    found = VotingClassifier(factors, centre, axes, np.empty((0, 0), dtype=np.float32), votes, weights / weights.max())
    found.vectors = found.project(terms)
    return found


def score_quality(documents: DataFrame, classifier: VotingClassifier | None) -> DataFrame:
    """``documents`` with a last column ``quality_score``, 0 to 1, from each whole ``text``.

    NULL and empty texts score 0.  Without a classifier nothing speaks against
    any other text, so it scores 1.  All columns and rows stay; a column of
    that name is replaced.
    """
    names = [x for x in documents.columns if x.lower() != "quality_score"]
    if classifier is None:
        return documents.select(*names, F.when(F.length("text") > 0, 1.0).otherwise(0.0).alias("quality_score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                texts = part.column(text_at).to_pylist()
                scores = classifier.score(np.stack([term_weights(x) for x in texts]))
                scores[[not x for x in texts]] = 0.0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "quality_score"])

    text_at = names.index("text")
    chosen = documents.select(*names)
    schema = StructType([*chosen.schema.fields, StructField("quality_score", DoubleType())])
    return spread(chosen).mapInArrow(run, schema)
