"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes other than space and tab to carriage return, by
default with A-Z lower-cased. Its 64-bit hash is a polynomial over random byte values, so
the hashes of all words of a batch come from one running sum instead of a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the scratch arrays whatever the text lengths.
PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte values (without and with A-Z as a-z), separator flags, powers of the base and of its inverse."""
    values = np.tile(mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)), (2, 1))
    values[1, 65:91] = values[1, 97:123]
    separator = np.zeros(256, bool)
    separator[[32, *range(9, 14)]] = True
    n = PIECE_BYTES + 1
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    inverse = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    return values, separator, powers, inverse


def _hash_piece(data: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; a word never crosses an offset in ``breaks``."""
    values, separator, powers, inverse = _tables()
    inside = ~separator[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[breaks[breaks < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    follows = np.ones_like(inside)
    follows[:-1] = ~(inside[1:] & before[1:])
    ends = np.flatnonzero(inside & follows)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[int(lower)][data] * powers[: len(data)], out=running[1:])
    hashes = (running[ends + 1] - running[starts]) * inverse[starts]
    return mix64(hashes + (ends - starts + 1).astype(np.uint64)), starts


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def _cut(data: np.ndarray, start: int, end: int) -> int:
    """End of the next piece of a row: after a separator, ``end`` when the rest fits, ``start`` before a longer word."""
    stop = min(end, start + PIECE_BYTES)
    if stop == end:
        return end
    at = np.flatnonzero(_tables()[1][data[start:stop]])
    return start + int(at[-1]) + 1 if len(at) else start


def _long_word(data: np.ndarray, start: int, end: int, lower: bool) -> tuple[np.ndarray, int]:
    """Hash of the word at ``start``, taken piece by piece, and the word's end."""
    values, separator, powers, inverse = _tables()
    total, factor, at, ended = 0, 1, start, False
    while at < end and not ended:
        piece = data[at : min(end, at + PIECE_BYTES)]
        stops = np.flatnonzero(separator[piece])
        ended = len(stops) > 0
        piece = piece[: stops[0]] if ended else piece
        if len(piece):
            part = (values[int(lower)][piece] * powers[: len(piece)]).sum(dtype=np.uint64)
            total += int(part) * int(inverse[0]) * factor
            factor = factor * int(powers[len(piece) - 1]) % (1 << 64)
            at += len(piece)
    return mix64(np.array([(total + at - start) % (1 << 64)], np.uint64)), at


def hash_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of a string column and the word offsets of its rows.

    Row ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``. With
    ``lower``, A-Z count as a-z.
    """
    data, rows = string_bytes(column)
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(rows), np.int64)
    row, at = 0, int(rows[0])
    while row < len(rows) - 1:
        last = int(np.searchsorted(rows, at + PIECE_BYTES, side="right")) - 1
        if last > row:  # whole rows
            stop, breaks = int(rows[last]), np.maximum(rows[row : last + 1] - at, 0)
        else:  # a part of one long row
            stop, breaks = _cut(data, at, int(rows[row + 1])), np.zeros(1, np.int64)
            if stop == at:
                word, at = _long_word(data, at, int(rows[row + 1]), lower)
                hashes.append(word)
                counts[row + 1] += 1
                stop = at
            last = row + (stop == rows[row + 1])
        if stop > at:
            words, starts = _hash_piece(data[at:stop], breaks, lower)
            hashes.append(words)
            owner = np.searchsorted(rows, starts + at, side="right")
            counts += np.bincount(owner, minlength=len(rows))[: len(rows)]
        row, at = last, stop
    return np.concatenate(hashes), np.cumsum(counts)


def row_runs(column: pa.Array, limit: int = 4 * PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows of at most ``limit`` bytes, or of one longer row."""
    _, rows = string_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(rows, rows[start] + limit, side="right")) - 1)
        yield column.slice(start, stop - start)
        start = stop


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield for every row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has one shingle, the whole sequence; a row without
    words has none.
    """
    for run in row_runs(column):
        yield from _run_sets(run, size)


def _run_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    words, offsets = hash_words(column)
    factors = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    windows = np.empty(0, np.uint64)
    if len(words) >= size:
        windows = words[: len(words) - size + 1] * factors[0]
        for j in range(1, size):
            windows = windows + words[j : len(words) - size + 1 + j] * factors[j]
        windows = mix64(windows)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            yield np.unique(windows[start : end - size + 1])
        elif end > start:
            short = (words[start:end] * factors[: end - start]).sum(dtype=np.uint64)
            yield mix64(np.array([short], np.uint64) + np.uint64(end - start))
        else:
            yield np.empty(0, np.uint64)
