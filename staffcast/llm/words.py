"""Vectorized words of UTF-8 text columns.

Arrow keeps a text column as one run of bytes.  The helpers here find and hash
the words of many rows at once with numpy, straight on those bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Rows are taken together up to about this many bytes of text, which bounds
# the memory of the temporary arrays; one longer text is taken alone.
BLOCK_BYTES = 1 << 20

# Byte classes: True where a byte belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)  # ASCII letters and digits, and all that is not ASCII
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finalizer of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed random 64-bit integers, the same on every machine."""
    with np.errstate(over="ignore"):
        step = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(step + np.uint64(seed) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random value for each byte; A-Z share those of a-z."""
    values = random_words(256, seed=1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=2)
def _place_values(n: int) -> np.ndarray:
    """A random odd factor for each place in a word."""
    return random_words(n, seed=2) | np.uint64(1)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` of a string column in blocks.

    Null rows are empty.  ``offsets`` has one entry more than the block has
    rows, relative to ``bytes``.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = len(column)
    if rows == 0:
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + rows + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        start, end = int(bounds[first]), int(bounds[last])
        yield first, raw[start:end], bounds[first : last + 1] - start
        first = last


def find_words(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a word never crosses rows."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = in_word[raw]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    starts[joined] = True
    ends[joined - 1] = True
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, blind to the case of A-Z."""
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    places = _place_values(1 << max(8, (longest - 1).bit_length()))
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = raw[place + np.repeat(starts, lengths)]
    with np.errstate(over="ignore"):
        return mix(np.add.reduceat(_byte_values()[letters] * places[place], first))


def hash_text(text: str) -> list[int]:
    """The hashes that ``hash_words`` gives the alphanumeric words of ``text``."""
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    starts, ends = find_words(raw, np.array([0, len(raw)]), ALPHANUMERIC)
    return hash_words(raw, starts, ends).tolist()
