"""Vectorised work on the bytes of many texts at once.

An Arrow column of strings is one long byte buffer with offsets. Splitting it
into words and hashing every word are then a few NumPy passes over the buffer,
whatever the number of texts. Hashes are 64 bits wide.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on together; one longer text is worked on alone.
SLICE_BYTES = 1 << 21
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
#: Powers are kept for a multiple of this many bytes.
_STEP = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i in 0..n-1."""
    if len(_powers[base]) < n:
        steps = np.full(-(-n // _STEP) * _STEP, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and where each text starts and the last one ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, by default :data:`SLICE_BYTES`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // (size or SLICE_BYTES)
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def sums(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes; see :func:`between`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def between(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    return mixed((running[ends] - running[starts]) * _power(_INVERSE, len(running))[starts])


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end, for ranges in order.

    A long text takes little more memory than a short one, as some of its bytes
    are worked on at a time.
    """
    out = np.empty(len(starts), np.uint64)
    group = starts // SLICE_BYTES
    edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(starts))
    for a, b in zip(edges, edges[1:]):
        low = starts[a]
        out[a:b] = between(sums(data[low : ends[b - 1]]), starts[a:b] - low, ends[a:b] - low)
    return out


class Words:
    """Words of a column of texts: maximal runs of bytes outside ``gaps``.

    ``hashes`` has one value per word with A-Z lower-cased, ``first`` the index
    of each text's first word and, last, the number of words.
    """

    def __init__(self, column: pa.Array, gaps: np.ndarray = SPACES):
        data, texts = buffers(column)
        self.data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~gaps[self.data]
        edge = inside[1:] != inside[:-1]
        cut = texts[1:-1]
        cut = cut[inside[cut] & inside[cut + 1]]  # two texts meet inside a run
        at = np.flatnonzero(edge)
        if len(cut):
            at = np.sort(np.concatenate([at, np.repeat(np.unique(cut), 2)]))
        self.starts, self.ends = at[::2], at[1::2]
        self.first = np.searchsorted(self.starts, texts)
        self.hashes = hashed(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of ``n`` words from each word on, and whether they lie in one text."""
        return combined(self.hashes, n), np.arange(len(self.hashes)) + n <= np.repeat(self.first[1:], self.counts)


def combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each value with the n - 1 values after it; the last n - 1 are void."""
    total = hashes.copy()
    for k in range(1, n):
        total[: len(hashes) - k] += np.roll(hashes, -k)[: len(hashes) - k] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mixed(total)


def word_blocks(column: pa.Array, gaps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a column, some megabytes of text at a time, whatever a text's length.

    Yields the bytes with A-Z lower-cased, each word's start and end in them, and
    the number of its text. Long texts are cut between words.
    """
    whole, texts = buffers(column)
    at = 0
    while at < len(whole):
        end = min(at + SLICE_BYTES, len(whole))
        while end < len(whole) and not gaps[_LOWER[whole[end]]]:
            ahead = np.flatnonzero(gaps[_LOWER[whole[end : end + 4096]]])
            end = end + int(ahead[0]) if len(ahead) else min(end + 4096, len(whole))
        data = _LOWER[whole[at:end]]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~gaps[data]
        cut = texts[(texts > at) & (texts < end)] - at
        cut = np.unique(cut[inside[cut] & inside[cut + 1]])  # two texts meet inside a run
        edges = np.sort(np.concatenate([np.flatnonzero(inside[1:] != inside[:-1]), np.repeat(cut, 2)]))
        starts = edges[::2]
        yield data, starts, edges[1::2], np.searchsorted(texts, starts + at, side="right") - 1
        at = end


_CRC = np.array([zlib.crc32(bytes([255 - b])) ^ 0xFF000000 for b in range(256)], np.uint32)


def crc32s(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes from each start to its end.

    All words advance together, a byte at a time; the few long ones go by themselves.
    """
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    size = ends - starts
    active = np.flatnonzero(size <= 64)
    for k in range(65):
        active = active[size[active] > k]
        crc = out[active]
        out[active] = _CRC[(crc ^ data[starts[active] + k]) & np.uint32(255)] ^ (crc >> np.uint32(8))
    out = ~out
    for k in np.flatnonzero(size > 64):
        out[k] = zlib.crc32(data[starts[k] : ends[k]])
    return out
