"""How many pieces a unigram tokenizer cuts each text into, without the pieces.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming over the matches carries only the best score and its piece count.
Ties and unknown characters follow the ``tokenizers`` unigram model: of equal
scores the earliest start wins, a character without a piece of its own scores
10 below the lowest piece.  Where the model has a piece for every byte, an unknown
character is as many pieces as its UTF-8 bytes; else neighbouring unknown
characters are one piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import spread

_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts one Python worker keeps, each of at most `KEPT_LENGTH` characters.
KEPT_WORDS, KEPT_LENGTH = 500_000, 48
#: A text is split into words about so many characters at a time.
_STRETCH = 1_000_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log probabilities of a ``sentencepiece`` model file.

    A byte-pair model scores its pieces by merge rank (0, -1, -2, ...); they
    then get the log probability that Zipf's law gives that rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in plain]
    if all(x == int(x) for x in scores):
        scores = [-log(2.7 - x) for x in scores]
    return [(model.id_to_piece(i), x) for i, x in zip(plain, scores)]


def has_byte_pieces(path: str) -> bool:
    """Does the ``sentencepiece`` model file spell unknown characters in bytes?"""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return any(map(model.is_byte, range(model.get_piece_size())))


class PieceCounter(dict):
    """Piece counts by word; a word not seen yet is worked out on the first look."""

    def __init__(self, vocabulary: list[tuple[str, float]], byte_pieces: bool = False):
        super().__init__()
        self._byte_pieces = byte_pieces
        self._matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self._longest = max(len(piece) for piece, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        count = self.count(_SPACE + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Pieces of the best segmentation of one pre-token.

        Only the places that the longest piece can reach back to are kept.
        """
        # (best score, pieces, ends in an unknown character) of the text up to each place, the latest first.
        places = deque([(0.0, 0, False)], maxlen=self._longest)
        matches = self._matches.iter(text)  # by end, the longest piece first
        match = next(matches, None)
        for at, character in enumerate(text):
            top, own = None, False
            while match and match[0] == at:
                length, score = match[1]
                before = places[length - 1]
                score += before[0]
                if top is None or score > top[0]:
                    top = score, before[1] + 1, False
                own = length == 1
                match = next(matches, None)
            if not own:
                before = places[0]
                score = self._unknown + before[0]
                if top is None or score > top[0]:
                    pieces = len(character.encode()) if self._byte_pieces else not before[2]
                    top = score, before[1] + pieces, True
            places.appendleft(top)
        return places[0][1]

    def total(self, text: str | None) -> int:
        """Pieces of a whole text; every space starts a new pre-token."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _words(text)))


def _words(text: str) -> Iterator[str]:
    """What lies between the spaces of a text, less one space before it all."""
    start = int(text[0] in (" ", _SPACE))
    while True:
        stop = text.find(" ", start + _STRETCH)
        part = text[start:stop] if stop >= 0 else text[start:]
        yield from part.replace(" ", _SPACE).split(_SPACE)
        if stop < 0:
            return
        start = stop + 1


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path), has_byte_pieces(path))


def count_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_pieces`` for every row of ``documents`` (``doc_id, text``).

    ``vocabulary`` is the path of a ``sentencepiece`` model that every executor
    can read.  NULL and empty texts have 0 pieces; repeated rows and ids are
    counted each for itself; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = pa.array([counter.total(x.as_py()) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], names=["doc_id", "n_pieces"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return spread(texts).mapInArrow(run, f"doc_id {kind}, n_pieces long")
