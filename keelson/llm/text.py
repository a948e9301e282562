"""Vectorised word and shingle hashing of Arrow text columns.

A word is a run of characters other than space and U+0009 to U+000D, with A-Z
in lower case.  All functions work on the UTF-8 bytes of many texts at once, so
the cost per word is a few array operations and no Python object is made for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Byte classes: 0 separates tokens; a token is a run of bytes of one other class.
WORDS = np.ones(256, dtype=np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0

# The same, with runs of ASCII punctuation as tokens of their own.
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to the usual chunk size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 2 * _CHUNK_BYTES)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if size <= 8 * _CHUNK_BYTES:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offsets) of row ranges of about a megabyte.

    Null texts are empty.  One text longer than a megabyte is a range of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def token_hashes(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS,
                 beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all tokens, and where each text's tokens start and end among them.

    For each length in ``beginnings``, one more array has the hashes of the tokens cut to
    that many bytes, shorter tokens being whole.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[np.zeros(0, np.uint64)] * len(beginnings)
    kind = classes[data]
    change = np.empty(len(data) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)],
              out=total[1:])
    back = _power_table(_INVERSE, len(data))[starts]
    cut = [mix((total[np.minimum(ends, starts + n)] - total[starts]) * back + np.uint64(n)) for n in beginnings]
    return mix((total[ends] - total[starts]) * back), np.searchsorted(starts, offsets), *cut


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each text's bounds among them.

    A text with fewer words has its whole sequence as the only one; a text without words has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], per_text)
    left = np.repeat(bounds[1:], per_text) - at
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    weight = 1
    for k in range(size):
        weight = weight * 0xD1342543DE82EF95 % (1 << 64)
        total += np.where(left > k, padded[at + k], np.uint64(0)) * np.uint64(weight)
    return mix(total), out_bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, _, data, offsets in text_chunks(texts):
        hashes, bounds = shingle_hashes(*token_hashes(data, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            part = np.sort(hashes[a:b])
            yield part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part
