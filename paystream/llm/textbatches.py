"""Reading text columns of Arrow batches as bytes, and hashing them with numpy.

A text's bytes are hashed by a polynomial modulo 2**64 with an odd base, so the
hash of any stretch follows from two prefix sums, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are worked on together until they reach this many bytes, which keeps the arrays in the processor's caches.
GROUP_BYTES = 1 << 19
MAX_ROWS = 1 << 16


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after another, and the rows' n + 1 boundaries.  A null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = bounds.astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def groups(bounds: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about ``size`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = min(max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1), first + MAX_ROWS)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Polynomial:
    """Prefix sums of byte * BASE**position, with powers kept between calls."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * GROUP_BYTES)
            for name, base in (("powers", BASE), ("inverses", BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return sums

    def stretches(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches [start, end): equal bytes give equal hashes wherever they lie."""
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has so many."""
        n = len(sums) - length
        return mix((sums[length:] - sums[:n]) * self.inverses[:n]) if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, bounds: np.ndarray, polynomial: Polynomial) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every word, in order.  ASCII white space parts words, as do the rows' boundaries."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    starts = np.flatnonzero(inside & (edges[:-1] | np.append(True, ~inside[:-1])[:len(data)]))
    ends = np.flatnonzero(inside & (edges[1:] | np.append(~inside[1:], True)[:len(data)])) + 1
    return np.searchsorted(bounds, starts, "right") - 1, polynomial.stretches(polynomial.prefixes(data), starts, ends)


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, sorted.  Values are cut to their upper 48 bits; rows must be below 2**16."""
    both = np.unique((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)
