"""Vectorised hashes over the bytes of many texts at once: substrings, words, runs of words.

A block joins several texts into one byte array. The hash of bytes s..e is
(S[e] - S[s]) * B**-s modulo 2**64, where S sums byte * B**position, so one running
sum answers for every substring of the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: Texts are joined up to this many bytes, so that the work arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """B**i and B**-i for i < n; the tables grow with the longest block seen."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        tables = []
        for base in (_BASE, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> _HALF)) * _FOLD
    return h ^ (h >> _HALF)


def running(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The running sum S of a block, and the table that moves a difference back to position 0."""
    up, down = powers(len(x) + 1)
    s = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x * up[:-1], out=s[1:])
    return s, down


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row begins (and the last ends); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[at[0]:at[-1]], at - at[0]


def blocks(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about BLOCK_BYTES: the first one's number, their bytes, and where each begins."""
    first, n = 0, len(at) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_spans(x: np.ndarray, at: np.ndarray, apart: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block's texts begin and end; `apart` marks the bytes between words."""
    inside = np.zeros(len(x) + 1, bool)
    np.logical_not(apart.take(x), out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cut = at[1:-1][at[1:-1] < len(x)]
    begins[cut] = inside[cut]
    ends = inside[:-1] & ~inside[1:]
    last = cut[cut > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(x: np.ndarray, at: np.ndarray, apart: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block's texts, A-Z lower-cased.

    Also returns how many words lie before each text's start, so words of text i are
    hashes[before[i]:before[i + 1]]. Words end where their text ends.
    """
    x = LOWER.take(x)
    s, e = word_spans(x, at, apart)
    total, down = running(x)
    return mix((total[e] - total[s]) * down[s]), np.searchsorted(s, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the ascending distinct hashes of its runs of `size` words.

    A text with fewer words has one run, all of it; a text without words has none.
    """
    odd = [np.uint64(pow(_BASE, 3 * i + 5, 2**64)) for i in range(size)]
    for _, x, at in blocks(data, at):
        if not len(x):
            yield from [np.zeros(0, np.uint64)] * (len(at) - 1)
            continue
        words, before = word_hashes(x, at)
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, np.uint64)
        for i, c in enumerate(odd):
            runs += words[i:i + n] * c
        runs = mix(runs)
        for b, e in zip(before[:-1].tolist(), before[1:].tolist()):
            if e - b >= size:
                r = np.sort(runs[b:e - size + 1])
                yield r[np.r_[True, r[1:] != r[:-1]]] if len(r) > 1 else r
            elif e > b:
                few = sum((words[b + i:b + i + 1] * odd[i] for i in range(e - b)), np.uint64(e - b))
                yield mix(few)
            else:
                yield np.zeros(0, np.uint64)
