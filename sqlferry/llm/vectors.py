"""Count vectors and bitmaps of fixed length, filled by tasks and added up by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64  # each vector travels in so many parts, and each part is added up by its own group
TASKS_PER_GROUP = 256
BITS = 1 << 25  # of the bitmaps that tell which rows or keys to fetch: 4 MB


def _add(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_py(), np.int64) for x in table["counts"]], axis=0)
    return pa.table({"part": table["part"][:1], "bin": table["bin"][:1], "counts": pa.array([total.tobytes()])})


def sum_vectors(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``count(batches)`` over all tasks of ``df``: ``length`` integers, a multiple of 64.

    What reaches one group or the driver has a fixed size, however many rows there are.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        cut = np.split(np.asarray(count(batches), np.int64), PARTS)
        own = TaskContext.get().partitionId() // TASKS_PER_GROUP
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array([own] * PARTS, pa.int32()), pa.array([c.tobytes() for c in cut])],
            ["part", "bin", "counts"],
        )

    schema = "part int, bin int, counts binary"
    sums = df.mapInArrow(parts, schema).groupBy("part", "bin").applyInArrow(_add, schema)
    out = np.zeros((PARTS, length // PARTS), np.int64)
    for row in sums.withColumn("bin", F.lit(0)).groupBy("part", "bin").applyInArrow(_add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)


def in_bitmap(marked: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def bitmap(df: DataFrame, column: str) -> np.ndarray:
    """The values of ``column``, modulo ``BITS``, as a bitmap of fixed size.

    Values that share a bit are fetched too and fall out in the next join.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bits = np.zeros(BITS, np.uint8)
        for batch in batches:
            bits[np.asarray(batch.column("slot"))] = 1
        return np.packbits(bits, bitorder="little").view(np.int64)

    # Equal slots go to one task, so adding up the tasks' bitmaps joins them.
    slots = df.select(F.pmod(column, F.lit(BITS)).alias("slot")).distinct()
    return sum_vectors(slots, count, BITS // 64).view(np.uint8)
