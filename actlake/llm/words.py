"""Texts as bytes: lower-casing, word splitting and 64-bit hashes of whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = bytes(range(256)).lower()
_ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _LOWER)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, an empty string for each null."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_ALNUM).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class RangeHasher:
    """Hashes of any byte ranges of one buffer, each in constant time.

    A range's hash depends on its bytes alone, not on where it lies.
    """

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(_BASE, n), out=self._sums[1:])
        self._shifts = _powers(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts] + (ends - starts).astype(np.uint64))


def word_ranges(texts: list[bytes], alnum: bool = False) -> tuple[RangeHasher, np.ndarray, np.ndarray, np.ndarray]:
    """All words of many texts with A-Z in lower case: a hasher, their starts and ends, each text's first word.

    Words are separated by white space or, with ``alnum``, as in ``alnum_words``.  The last array has
    one entry more than there are texts, so text ``i`` has the words from ``first[i]`` to ``first[i + 1]``.
    """
    data = np.frombuffer(b"\n".join(texts).translate(_ALNUM if alnum else _LOWER) + b"\n", dtype=np.uint8)
    gap = np.concatenate(([True], _SPACE[data]))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
    return RangeHasher(data), starts, ends, np.searchsorted(starts, offsets)


#: For jobs that keep much else in memory beside the arrays over their texts.
SMALL_CHUNK = 1_000_000
SMALL_ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = SMALL_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that the texts of only a few are copied at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_chunks(texts: list[bytes], chunk_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Runs of texts, as first and end, of about ``chunk_bytes`` each, so that arrays over them stay small."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= chunk_bytes:
            yield first, at + 1
            first, size = at + 1, 0
    if first < len(texts):
        yield first, len(texts)
