"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``,
after lower-casing A-Z.  A text's shingles are all runs of ``width`` words; a
text with fewer words has its whole sequence as its only shingle, and a text
without words (or NULL) has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text that are hashed at once; temporaries take about 40 bytes each.
CHUNK_BYTES = 4 << 20

_rng = np.random.default_rng(20240131)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=U64)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_STEP = U64(0x9E3779B97F4A7C15)  # odd, so that no power of it is zero
_powers = np.ones(1, dtype=U64)


class WordBytes(NamedTuple):
    """Which bytes separate words, and what each byte adds to the hash of its word."""

    separates: np.ndarray
    values: np.ndarray


def word_bytes(separators: bytes) -> WordBytes:
    separates = np.zeros(256, dtype=bool)
    separates[list(separators)] = True
    return WordBytes(separates, np.where(separates, U64(0), _BYTE_VALUE))


WHITE_SPACE = word_bytes(b" \t\n\v\f\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 1024), _STEP, dtype=U64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def find_words(data: np.ndarray, offsets: np.ndarray, kind: WordBytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data`` and, per text, the index of its first word.

    ``offsets`` has the start of each text in ``data`` and the end of the last.
    """
    space = kind.separates[data]
    fresh = np.ones(len(data), dtype=bool)
    fresh[1:] = space[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~space)
    first_word = np.searchsorted(starts, offsets)
    if not len(starts):
        return starts, np.empty(0, dtype=U64), first_word
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = kind.values[data[starts[0] :]] * _powers_to(int(spans.max()))[place]
    return starts, mix(np.add.reduceat(values, starts - starts[0])), first_word


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches of whole texts of about ``size`` bytes: first text, end, bytes, and offsets in these bytes.

    A NULL is an empty text.
    """
    if pa.types.is_large_string(texts.type) or pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size)) - 1)
        to = min(to, len(texts))
        part = offsets[at : to + 1]
        yield at, to, data[part[0] : part[-1]], part - part[0]
        at = to


def short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with about `CHUNK_BYTES` of ``text`` in each batch.

    What is made of a batch can be many times its text, and is held whole.
    """
    for batch in batches:
        for at, to, _, _ in text_chunks(batch.column("text")):
            yield batch.slice(at, to - at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, _, data, offsets in text_chunks(texts):
        _, words, first = find_words(data, offsets)
        runs = np.zeros(max(len(words) - width + 1, 0), dtype=U64)
        for k in range(width):
            runs *= _STEP
            runs += words[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                found = np.sort(runs[a : b - width + 1])
                keep = np.ones(len(found), dtype=bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                weights = _powers_to(b - a + 1)[1 : b - a + 1]
                yield mix(np.array([(words[a:b] * weights).sum() + U64(b - a)], dtype=U64))
            else:
                yield np.empty(0, dtype=U64)
