"""Wavelet matrices: sequences of token ids as searchable bit planes.

Plane by plane, from the highest bit down, the ids are split into those with a
0 and those with a 1, each in their former order.  The planes take no more room
than the ids themselves, yet answer what stands at a place, how often an id
occurs before a place, and where its occurrences are.
"""

from __future__ import annotations

import numpy as np

# Ones are counted up to every 512th bit of a plane; the rest is counted when asked.
BLOCK_BITS, BLOCK_BYTES = 512, 64


class BitPlane:
    """A row of bits with rank and select."""

    def __init__(self, packed: bytes, counts: np.ndarray, size: int):
        self._bytes = np.frombuffer(packed, dtype=np.uint8)
        self._words = self._bytes.view(np.uint64).reshape(-1, BLOCK_BITS // 64)
        self._counts = counts
        self._size = size

    @classmethod
    def pack(cls, bits: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of a plane, filled up to whole blocks, and the ones before each block."""
        packed = np.zeros(BLOCK_BYTES * max(1, -(-len(bits) // BLOCK_BITS)), dtype=np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1, dtype=np.int64)
        return packed.tobytes(), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)

    def bits(self) -> np.ndarray:
        return np.unpackbits(self._bytes, count=self._size, bitorder="little").view(bool)

    def get(self, places: np.ndarray) -> np.ndarray:
        return (self._bytes[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        block = np.minimum(places // BLOCK_BITS, len(self._words) - 1)
        left = (places - block * BLOCK_BITS)[:, None] - np.arange(0, BLOCK_BITS, 64)
        some = np.uint64(1) << np.clip(left, 0, 63).astype(np.uint64)
        mask = np.where(left >= 64, ~np.uint64(0), some - np.uint64(1))
        return self._counts[block] + np.bitwise_count(self._words[block] & mask).sum(axis=1, dtype=np.int64)

    def select(self, numbers: np.ndarray, one: bool) -> np.ndarray:
        """Where the ones (or zeros) with these numbers, from 0, stand."""
        before = self._counts if one else np.arange(len(self._counts)) * BLOCK_BITS - self._counts
        block = np.searchsorted(before, numbers, side="right") - 1
        found = np.empty(len(numbers), dtype=np.int64)
        for at in range(0, len(numbers), 4096):
            part = slice(at, at + 4096)
            bits = np.unpackbits(self._words[block[part]].view(np.uint8), axis=1, bitorder="little")
            seen = np.cumsum(bits == one, axis=1)
            found[part] = (seen > (numbers[part] - before[block[part]])[:, None]).argmax(axis=1)
        return block * BLOCK_BITS + found


class WaveletMatrix:
    """A sequence of ids; ``planes`` and ``counts`` are what a file keeps of it."""

    def __init__(self, size: int, planes: list[bytes], counts: list[np.ndarray]):
        self.size, self.planes, self.counts = size, planes, counts
        self._rows = [BitPlane(p, np.asarray(c), size) for p, c in zip(planes, counts, strict=True)]
        self._zeros = [size - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        width = max(1, int(ids.max(initial=0)).bit_length())
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            ones = (rest >> bit & 1).astype(bool)
            packed, before = BitPlane.pack(ones)
            planes.append(packed)
            counts.append(before)
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes, counts)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        ids = np.zeros(self.size, dtype="<u4")
        for bit, (row, zeros) in enumerate(zip(reversed(self._rows), reversed(self._zeros), strict=True)):
            ones = row.bits()
            above = np.empty_like(ids)
            above[ones] = ids[zeros:] | np.uint32(1 << bit)
            above[~ones] = ids[:zeros]
            ids = above
        return ids

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        places, ids = np.asarray(places, dtype=np.int64), np.zeros(len(places), dtype=np.int64)
        for row, zeros in zip(self._rows, self._zeros, strict=True):
            one, before = row.get(places), row.rank(places)
            ids = ids << 1 | one
            places = np.where(one, zeros + before, places - before)
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the lowest plane keeps the occurrences of ``token`` before ``end``."""
        ends = np.array([0, end])
        if token < 0 or token >> len(self._rows):
            return 0, 0
        for bit, row, zeros in zip(reversed(range(len(self._rows))), self._rows, self._zeros, strict=True):
            before = row.rank(ends)
            ends = zeros + before if token >> bit & 1 else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs, before place ``end`` if given."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of ``token`` in ascending order."""
        found = np.arange(*self._range(token, self.size))
        for bit, (row, zeros) in enumerate(zip(reversed(self._rows), reversed(self._zeros), strict=True)):
            one = bool(token >> bit & 1)
            found = row.select(found - zeros if one else found, one)
        return found
