"""Byte-level text helpers for Arrow batches.

Texts arrive as Arrow string arrays, whose UTF-8 bytes lie in one buffer. The helpers cut an array
into blocks of a few megabytes (one long text may exceed that), find the words of a block with numpy
and hash them, so memory follows the block and no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: odd multipliers for hashes modulo 2^64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: ASCII letters and digits, and every byte of a non-ASCII character
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[65:91] = WORD[128:] = True
#: everything but ASCII white space
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False

_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Consecutive rows ``first`` to ``last`` (exclusive): their bytes, and where each row begins and ends."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts an Arrow string array into blocks of about ``limit`` bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_null(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, n)
        yield Block(first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, b in enumerate((_BASE, _INVERSE)):
            step = np.full(max(n, 2 * BLOCK_BYTES), b, np.uint64)
            step[0] = 1
            _powers[i] = np.multiply.accumulate(step)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_STEP)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(32))


def word_spans(block: Block, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each maximal run of bytes of ``kind``; runs never cross rows."""
    inside = kind[block.data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, none
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(inside))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return start, end, np.searchsorted(block.bounds, start, "right") - 1


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash sums of all beginnings of ``data``, and the powers that make a difference of two independent of its place."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=total[1:])
    return total, down


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
    total, down = _sums(data)
    return mix((total[end] - total[start]) * down[start])


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hashes that ``span_hashes`` gives to all pieces of ``size`` bytes, from the first place to the last."""
    total, down = _sums(data)
    return mix((total[size:] - total[:-size]) * down[:len(total) - size])


def shingle_hashes(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` consecutive words of one row."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(_STEP) + words[k:k + n]
    at = np.flatnonzero(row[:n] == row[size - 1:])
    return at, mix(h[at])
