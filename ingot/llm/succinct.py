"""Elias-Fano sequences and n-gram tries that are read from memory-mapped files."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np


def pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays as one block of bytes that ``unpack`` maps back without copying."""
    head = np.array([len(arrays), *(x for a in arrays for x in (ord(a.dtype.char), a.size))], np.int64)
    parts = [head.tobytes()]
    for a in arrays:
        data = a.tobytes()
        parts.append(data.ljust(-(-len(data) // 8) * 8, b"\0"))
    return b"".join(parts)


def unpack(data: np.ndarray) -> list[np.ndarray]:
    """Views of the arrays in ``data``, an array of bytes that may be longer."""
    count = int(data[:8].view(np.int64)[0])
    head = data[8:8 + 16 * count].view(np.int64).reshape(-1, 2)
    at, found = 8 + 16 * count, []
    for kind, size in head.tolist():
        dtype = np.dtype(chr(kind))
        found.append(data[at:at + size * dtype.itemsize].view(dtype))
        at += -(-size * dtype.itemsize // 8) * 8
    return found


@dataclass
class EliasFano:
    """A non-decreasing sequence: high parts in unary, low parts in whole bytes.

    ``before`` counts the ones ahead of each word of ``high``, to find the i-th.
    """

    high: np.ndarray
    before: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = -(-max(0, (top // max(1, n)).bit_length() - 1) // 8)
        at = (values >> np.uint64(8 * width)) + np.arange(n, dtype=np.uint64)
        bits = np.zeros((int(at[-1]) // 64 + 1 if n else 1) * 64, np.uint8)
        bits[at.astype(np.int64)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return cls(high, np.r_[0, ones[:-1]].astype(np.int64), np.ascontiguousarray(low).ravel())

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """Values at the positions ``i``."""
        block = np.searchsorted(self.before, i, side="right") - 1
        left, word = i - self.before[block], self.high[block]
        at = np.zeros(len(i), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count((word >> at) & np.uint64((1 << width) - 1)).astype(np.int64)
            later = left >= ones
            left -= ones * later
            at += np.uint64(width) * later.astype(np.uint64)
        value = block * 64 + at.astype(np.int64) - i
        width = len(self.low) // max(1, self.size)
        for b in reversed(range(width)):
            value = (value << 8) | self.low[i * width + b]
        return value

    @property
    def size(self) -> int:
        return int(self.before[-1]) + int(np.bitwise_count(self.high[-1]))

    def find(self, wanted: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position of each wanted value inside its range ``start`` to ``end``, or -1.

        Searches all successors at once, halving the ranges together.
        """
        low, high = start.copy(), end.copy()
        active = np.flatnonzero(low < high)
        while active.size:
            middle = (low[active] + high[active]) // 2
            less = self[middle] < wanted[active]
            low[active[less]] = middle[less] + 1
            high[active[~less]] = middle[~less]
            active = active[low[active] < high[active]]
        found = np.full(len(wanted), -1)
        inside = np.flatnonzero(low < end)
        hit = inside[self[low[inside]] == wanted[inside]]
        found[hit] = low[hit]
        return found


@dataclass
class Level:
    """Children of every node above: where they start, their words, and their quantised shares.

    Words are kept relative to their context: child ``w`` of node ``k`` is stored
    as ``k * vocabulary + w``, which makes the whole level one rising sequence.
    ``rest`` is what a context leaves to the shorter one.
    """

    starts: EliasFano
    words: EliasFano
    codes: np.ndarray
    rest: np.ndarray

    @classmethod
    def build(cls, parents: np.ndarray, words: np.ndarray, shares: np.ndarray, nodes: int, vocabulary: int) -> Level:
        """From children sorted by parent and word."""
        codes = quantise(shares)
        rest = 1 - np.bincount(parents, weights=dequantise(codes), minlength=nodes)
        starts = np.r_[0, np.cumsum(np.bincount(parents, minlength=nodes))]
        return cls(EliasFano.of(starts), EliasFano.of(parents * vocabulary + words), codes, rest.astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [x for part in (self.starts, self.words) for x in (getattr(part, f.name) for f in fields(part))] + [self.codes, self.rest]

    @classmethod
    def mapped(cls, arrays: list[np.ndarray]) -> Level:
        return cls(EliasFano(*arrays[:3]), EliasFano(*arrays[3:6]), *arrays[6:])

    def child(self, parents: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
        """Positions of the children, or -1; parents may be -1."""
        found = np.full(len(parents), -1)
        known = np.flatnonzero((parents >= 0) & (words >= 0))
        if known.size:
            p = parents[known]
            found[known] = self.words.find(p * vocabulary + words[known], self.starts[p], self.starts[p + 1])
        return found


STEPS_PER_DIGIT = 400


def quantise(shares: np.ndarray) -> np.ndarray:
    """Shares in (0, 1] in logarithmic steps of two bytes, rounded down so that sums stay below 1."""
    return np.ceil(-STEPS_PER_DIGIT * np.log10(shares)).astype(np.uint16)


def dequantise(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes.astype(np.float64) / -STEPS_PER_DIGIT)
