"""Words and characters of many texts at once, as numpy arrays inside Spark tasks.

Texts arrive as Arrow batches.  They are worked on in slices of about ``SLICE_BYTES``, so a
task's memory does not follow the batch size; a longer single text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Texts:
    """A slice of consecutive texts: their UTF-8 bytes with A-Z lower-cased, text ``i`` at ``starts[i]:starts[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def words(self) -> "Words":
        data, n = self.data, len(self.data)
        full = ~_SPACE[data]
        edge = np.zeros(n + 1, bool)
        edge[self.starts] = True
        begins, ends = full.copy(), full.copy()
        begins[1:] &= ~full[:-1] | edge[1:n]
        ends[:-1] &= ~full[1:] | edge[1:n]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return Words(self, first, last, np.searchsorted(first, self.starts))

    def prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums from which :func:`span_hashes` gets the hash of any span."""
        n = len(self.data)
        total = np.zeros(n + 1, _U)
        np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, n) if n else total[:0], out=total[1:])
        return total, _powers(_INVERSE, n + 1)


def span_hashes(sums: tuple[np.ndarray, np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``first:last``; equal bytes have equal hashes wherever they stand."""
    total, inverse = sums
    return mix((total[last] - total[first]) * inverse[first] + (last - first).astype(_U))


@dataclass
class Words:
    """The words of a slice: word ``j`` at bytes ``first[j]:last[j]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.texts.prefix_hashes(), self.first, self.last)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into slices; yields each slice's first row number and its texts.  NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        yield row, Texts(_LOWER[data[offsets[row] : offsets[stop]]], offsets[row : stop + 1] - offsets[row])
        row = stop

