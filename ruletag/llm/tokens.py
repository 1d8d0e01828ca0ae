"""Hashing the words and bytes of many texts at once.

Functions work on blocks: the UTF-8 bytes of several whole texts laid end to
end, with ``bounds`` marking where each text begins.  A hash of any stretch of
a block comes from prefix sums, so its cost doesn't depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 2**64)
#: Bytes of a block, unless a single text is longer.
BLOCK_BYTES = 1 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that makes every bit depend on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def text_blocks(text: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks: first row, end row, bytes, bounds.  A null is an empty text."""
    text = text.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of the word each text begins with."""
    inside = ~WHITE_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[edges]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


class Hasher:
    """Hashes of stretches ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.powers):
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                table = np.full(len(values) + 1, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=out[1:])
        return out

    def windows(self, sums: np.ndarray, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values."""
        n = max(0, len(sums) - size)
        return mixed((sums[size:] - sums[:n]) * self.inverses[:n]) if n else np.empty(0, np.uint64)

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


@dataclass
class Units:
    """The bytes or words of a block: their values, and where each text begins among them."""

    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None


def units(hasher: Hasher, data: np.ndarray, bounds: np.ndarray, words: bool) -> Units:
    if not words:
        return Units(BYTE_VALUES[data], bounds, None, None)
    starts, ends, first = word_spans(data, bounds)
    return Units(hasher.spans(hasher.sums(BYTE_VALUES[data]), starts, ends), first, starts, ends)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


LETTERS = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def plain_words(hasher: Hasher, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words without case and ASCII punctuation: hashes, first word of each text, holds a digit, has a capital."""
    keep = LETTERS[data] | WHITE_SPACE[data]
    kept = np.concatenate(([0], np.cumsum(keep)))
    data, bounds = data[keep], kept[bounds]
    starts, ends, first = word_spans(data, bounds)
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    capital = (data[starts] >= 65) & (data[starts] <= 90)
    hashes = hasher.spans(hasher.sums(BYTE_VALUES[LOWER[data]]), starts, ends)
    return hashes, first, digits[ends] > digits[starts], capital


def owners(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``size`` units: those that lie in one text, and that text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(owner) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    whole = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
    return whole, owner[whole]
