"""Phrases whose words belong together, mined from a sample and its negative border.

A phrase can only be frequent if all its parts are.  So a sample proposes the
frequent words and pairs, and one pass over all texts counts, exactly, what
they propose and its negative border: every word, every pair of proposed words
and every triple of overlapping proposed pairs.  Where the full counts show a
frequent word or pair that the sample had missed, another pass counts the
phrases which that adds, until nothing is missing.  The result does not depend
on the sample, only the number of passes does.

Known words and pairs are kept as bits of a map of fixed size.  Phrases that
share a bit by chance are counted for nothing, never wrongly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.shingles import U64, find_words, mix, text_chunks, word_bytes
from tickwise.llm.storage import written
from tickwise.session import spread

#: Share of the documents in the sample, and how often a phrase must occur there.
SAMPLE, SAMPLE_LEAST = 1 / 8, 2
#: Bits in a map of known phrases (4 MB), and in each row that Spark builds it from.
MAP_BITS, ROW_BITS = 1 << 25, 1 << 15
#: Texts that are counted together before their counts leave for the shuffle.
COUNTED_BYTES = 1 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_WORDS = word_bytes(b" \t" + _BREAKS)
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_SECOND = U64(0xD6E8FEB86659FD93)

COUNTS = "size int, a long, b long, c long, n long"


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _SECOND + b)


@dataclass(frozen=True)
class Known:
    """Words and pairs that are taken for frequent, each as a map of bits."""

    words: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def of(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        place = keys & U64(MAP_BITS - 1)
        return (bits[place >> U64(3)] >> (place & U64(7)).astype(np.uint8)) & 1 > 0

    def allows(self, a: np.ndarray, b: np.ndarray, c: np.ndarray | None = None) -> np.ndarray:
        """Whether both parts of each pair, or triple, are known."""
        if c is None:
            return self.of(self.words, a) & self.of(self.words, b)
        return self.of(self.pairs, _pair_key(a, b)) & self.of(self.pairs, _pair_key(b, c))

    def __or__(self, other: Known) -> Known:
        return Known(self.words | other.words, self.pairs | other.pairs)

    def __reduce__(self) -> tuple:
        # Sent to every executor: maps that are nearly empty, or full, shrink to little.
        return _unpacked, tuple(zlib.compress(x.tobytes(), 1) for x in (self.words, self.pairs))


def _unpacked(*maps: bytes) -> Known:
    return Known(*[np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in maps])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of many texts at once.

    Gives the batch, each word's text in it, the bytes, where words start and
    their texts end, word hashes that differ by language, and each word's piece.
    """
    for batch in batches:
        languages = batch.column("language").to_numpy().view(U64)
        for at, to, data, offsets in text_chunks(batch.column("text"), COUNTED_BYTES):
            starts, words, first = find_words(data, offsets, _WORDS)
            owner = np.repeat(np.arange(at, to), np.diff(first))
            piece = np.cumsum(_BREAK[data])[starts] + owner if len(starts) else starts
            yield batch, owner, data, starts, offsets[owner - at + 1], mix(words ^ languages[owner]), piece


def _rows(size: int, keys: np.ndarray, parts: list[np.ndarray]) -> pa.RecordBatch:
    _, at, times = np.unique(keys, return_index=True, return_counts=True)
    columns = [pa.array(x[at].view(np.int64)) for x in parts] + [pa.array(np.zeros(len(at), dtype=np.int64))] * (3 - len(parts))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, dtype=np.int32)), *columns, pa.array(times)], names=["size", "a", "b", "c", "n"])


def _count(known: Known | None, counted: Known | None, longest: int):
    """Count phrases of known parts, but those that ``counted`` allowed in an earlier pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, owner, _, _, _, words, piece in _read(batches):
            if counted is None:
                languages = batch.column("language").to_numpy().view(U64)[owner]
                yield _rows(0, languages, [languages])
                yield _rows(1, words, [words, languages])
            for size in range(2, longest + 1):
                at = np.flatnonzero(piece[size - 1 :] == piece[: len(piece) - size + 1])
                parts = [words[at + k] for k in range(size)]
                if known is not None:
                    wanted = known.allows(*parts)
                    if counted is not None:
                        wanted &= ~counted.allows(*parts)
                    parts = [x[wanted] for x in parts]
                keys = _pair_key(*parts[:2])
                yield _rows(size, keys if size == 2 else _pair_key(keys, parts[2]), parts)

    return run


def _counted(texts: DataFrame, least: int, known: Known | None, counted: Known | None, longest: int = 3) -> DataFrame:
    rows = texts.mapInArrow(_count(known, counted, longest), COUNTS).groupBy("size", "a", "b", "c").agg(F.sum("n").alias("n"))
    return written(rows.where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place of each word and pair in its map."""
    for batch in batches:
        size, a, b = (batch.column(x).to_numpy() for x in ("size", "a", "b"))
        a, b = a.view(U64), b.view(U64)
        place = np.where(size == 1, a, _pair_key(a, b)) & U64(MAP_BITS - 1)
        yield pa.RecordBatch.from_arrays([batch.column("size"), pa.array(place.view(np.int64))], names=["size", "place"])


def _known(counts: DataFrame) -> Known:
    """Maps of the counted words and pairs; at most 4 MB each reach the driver, however many there are."""
    places = counts.where("size IN (1, 2)").select("size", "a", "b").mapInArrow(_keys, "size int, place long")
    rows = places.groupBy("size", F.expr(f"place div {ROW_BITS}").alias("row")).agg(F.expr(f"bitmap_construct_agg(place % {ROW_BITS})").alias("bits"))
    maps = np.zeros((2, MAP_BITS // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row in rows.toLocalIterator():
        maps[row.size - 1, row.row] = np.frombuffer(row.bits, dtype=np.uint8)
    return Known(maps[0].ravel(), maps[1].ravel())


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``size, a, b, c, n`` for all words, pairs and triples that occur ``least`` times, by word hashes.

    ``texts`` has ``language`` (a hash) and ``text``.  Size 0 gives the words
    of a language in all, under its hash; a word has its language in ``b``.
    """
    known = _known(_counted(texts.sample(SAMPLE, seed=7), SAMPLE_LEAST, None, None, longest=2))
    found = _counted(texts, least, known, None)
    while True:
        grown = known | _known(found)
        if (grown.words == known.words).all() and (grown.pairs == known.pairs).all():
            return found
        found = found.union(_counted(texts, least, grown, known))
        known = grown


def _spell(wanted: Known):
    """The text and language of wanted words, about once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch, owner, data, starts, limits, words, _ in _read(batches):
            words, at = np.unique(words, return_index=True)
            fresh = np.array([k for k in np.flatnonzero(Known.of(wanted.words, words)).tolist() if int(words[k]) not in seen], dtype=np.int64)
            if len(seen) > 1_000_000:
                seen.clear()
            seen.update(words[fresh].tolist())
            at = at[fresh]
            gaps = np.append(np.flatnonzero(_WORDS.separates[data]), len(data))
            ends = np.minimum(gaps[np.searchsorted(gaps, starts[at])], limits[at])
            texts = [data[a:b].tobytes().lower() for a, b in zip(starts[at].tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[fresh].view(np.int64)), batch.column("lang").take(pa.array(owner[at])), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["word", "lang", "spelling"],
            )

    return run


def _spelt(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``word, lang, spelling`` for every word of ``phrases``."""
    used = phrases.selectExpr("explode(words) AS a").distinct()
    wanted = _known(used.selectExpr("1 AS size", "a", "0L AS b"))
    return texts.mapInArrow(_spell(wanted), "word long, lang string, spelling string").distinct()


def _cut(left: str, right: str) -> str:
    """SQL for a phrase of ``n`` occurrences cut in two; products pass 64 bits, so they are decimals."""
    score = f"1000000 * cast(n AS decimal(38, 0)) * n div (cast({left} AS decimal(38, 0)) * {right})"
    return f"struct({score} AS score, {left} AS l, {right} AS r)"


def mine_phrases(documents: DataFrame, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two or three words in each language.

    ``documents`` has ``text`` and ``lang``; other columns are ignored, and a
    NULL language is ``und``.  A-Z count as lower case.  Phrases do not reach
    across ``. , ; : ! ?`` or line ends.  ``a`` is how often the phrase occurs,
    at least ``least`` times; ``l`` and ``r`` the same for its two parts, cut
    where ``score = floor(10^6 a^2 / (l r))`` is lowest; ``n`` counts the words
    of the language.  A pair is left out if a frequent triple holds it in
    ``covered`` percent of its occurrences.  Equal scores are ranked by ``a``,
    then by the bytes of the phrase.  Every row is a text of its own; NULL and
    empty texts hold no words.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = spread(documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col("text").cast("string").alias("text")))
    counts = frequent_phrases(texts, least)
    words = counts.where("size = 1")
    pairs = counts.where("size = 2").select("a", "b", "n")
    triples = counts.where("size = 3").select("a", "b", "c", "n")
    first = words.selectExpr("a", "b AS language", "n AS f_a")
    holding = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longest"))
    of_two = (
        pairs.join(holding, ["a", "b"], "left")
        .where(f"longest IS NULL OR 100 * longest < {covered} * n")
        .join(first, "a")
        .join(words.selectExpr("a AS b", "n AS f_b"), "b")
        .selectExpr("language", "array(a, b) AS words", "n AS a", f"array({_cut('f_a', 'f_b')}) AS cuts")
    )
    of_three = (
        triples.join(pairs.withColumnRenamed("n", "f_ab"), ["a", "b"])
        .join(pairs.toDF("b", "c", "f_bc"), ["b", "c"])
        .join(first, "a")
        .join(words.selectExpr("a AS c", "n AS f_c"), "c")
        .selectExpr("language", "array(a, b, c) AS words", "n AS a", f"array({_cut('f_a', 'f_bc')}, {_cut('f_ab', 'f_c')}) AS cuts")
    )
    lowest = F.expr("array_min(transform(cuts, (x, k) -> struct(x.score AS score, k AS k, x.l AS l, x.r AS r)))")
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"))
    # Only phrases that may be among the best are spelt; ties at the end are settled by their text.
    leading = of_two.union(of_three).withColumn("cut", lowest).withColumn("place", F.rank().over(order)).where(F.col("place") <= best)
    leading = written(leading.select("language", "words", "a", "cut"), "leading-phrases")
    spelt = leading.select("*", F.posexplode("words").alias("k", "word")).join(_spelt(texts, leading), "word")
    parts = spelt.groupBy("language", "words", "a", "cut").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("k", "spelling"))).alias("parts"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = parts.withColumn("phrase", F.array_join("parts.spelling", " ")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("size = 0").selectExpr("a AS language", "n")
    return ranked.join(totals, "language").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
