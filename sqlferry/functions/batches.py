"""Cutting Arrow batches by bytes, so that Python's memory does not follow the number of rows Spark hands over."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

SLICE_BYTES = 1 << 20
FIELDS = pa.list_(pa.string())
RECORDS_AT_ONCE = 1024


class RecordLists:
    """An Arrow column with the records of one file per row.

    Records are stored a few at a time, as Python lists of texts take about twenty
    times the memory of the file that they come from.
    """

    def __init__(self) -> None:
        self._pieces = [pa.array([], FIELDS)]
        self._starts: list[int | None] = []
        self._n = 0

    def add(self, records: Iterable[list[str | None]] | None) -> None:
        self._starts.append(None if records is None else self._n)
        for piece in batched(records or (), RECORDS_AT_ONCE):
            self._pieces.append(pa.array(piece, FIELDS))
            self._n += len(piece)

    def column(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([*self._starts, self._n], pa.int32()), pa.concat_arrays(self._pieces))


def records_of(column: pa.Array, row: int) -> Iterator[list[str | None]] | None:
    """The records of one file in such a column."""
    records = column[row].values
    if records is None:
        return None
    return (r for start in range(0, len(records), RECORDS_AT_ONCE) for r in records.slice(start, RECORDS_AT_ONCE).to_pylist())


def byte_slices(rows: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Consecutive slices of up to ``SLICE_BYTES``; a larger single row is its own slice."""
    if len(rows) < 2 or rows.nbytes <= SLICE_BYTES:
        yield rows
        return
    half = len(rows) // 2
    yield from byte_slices(rows.slice(0, half))
    yield from byte_slices(rows.slice(half))
