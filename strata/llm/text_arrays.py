"""Words and hashes of many texts at once, as numpy arrays over their bytes.

Hashes are 64-bit values of a polynomial over byte values, taken modulo 2**64, so the
hash of any stretch follows from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits; bytes of other letters stay in words.
PUNCTUATION = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
VALUES = np.random.default_rng(20240901).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Texts are taken together until they reach this size, which bounds the arrays' memory.
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]), dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers from 0 to ``size`` and their inverses."""
    held = max(SLICE_BYTES * 2, 1 << (size - 1).bit_length() if size > 1 else 1)
    return _powers(held, BASE)[:size + 1], _powers(held, INVERSE)[:size + 1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and row offsets of runs of texts; NULL counts as empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums that :func:`stretch_hash` reads; one more entry than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers(len(data))[0][:-1], out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal bytes give equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums) - 1)[1][starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one more
    entry than there are texts). ``breaks`` tells which bytes separate words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``size`` words in order, letters A-Z in lower
    case. Fewer words make one run; no words make none."""
    starts, ends, first = words(data, offsets)
    lowered = LOWER[data]
    tokens = stretch_hash(running_hash(lowered), starts, ends)
    runs = chain(tokens, size)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= size:
            yield runs[begin:end - size + 1]
        else:
            yield chain(tokens[begin:end], end - begin) if end > begin else tokens[:0]


def chain(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` successive values."""
    if len(tokens) < size or not size:
        return tokens[:0]
    count = len(tokens) - size + 1
    return chain_of([tokens[step:step + count] for step in range(size)])


def chain_of(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of each row of values; successive values hash as in :func:`chain`."""
    total = np.full(len(columns[0]), np.uint64(len(columns)))
    for column in columns:
        total = total * np.uint64(BASE) + column
    return mixed(total)
