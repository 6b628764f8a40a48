"""Find, for every anchor vector and each of its best matches, the hardest vectors of other labels.

Vectors become integers, and a pair's score is their exact inner product.  Scores are looked up,
not multiplied (the method of four Russians): for every eight dimensions an anchor has a table
with the sums of all 256 subsets of its components.  The other vector is kept as bit planes, whose
bytes pick the subsets; the sums found are added up plane by plane, each worth twice the one below.

Anchors are scored against all rows.  Both are dealt to lanes of bounded size, and every pair of
lanes is one group of Spark's, so no task holds more than ``LANE`` rows of either kind, and a hot
label is spread over all lanes.  A first pass finds the positives.  The second looks for the
negatives, whose scores must lie in a range below that of their positive.  Each pass scores only the
labels that it needs.

Defined results: rows with a NULL label, a NULL vector or a component that is NULL, not finite or
``LARGEST`` or more in size take no part.  Shorter vectors count as padded with zeros.  Rows that
repeat an id are rows of their own; a copy of an anchor can be its positive.  Without anchors,
positives or negatives there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.session import materialize

SCALE = 256  # steps per unit of a component
LARGEST = 1 << 16  # components stay below it, so that scores fit 64 bits
LANE = 1 << 16  # rows of a lane
ANCHORS, ROWS = 128, 2048  # scored at a time: their sums stay in a core's cache


def _narrowest(bound: float) -> type:
    return next(t for t in (np.int16, np.int32, np.int64) if bound <= np.iinfo(t).max)


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of every subset of every eight dimensions."""
    groups = vectors.reshape(len(vectors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(vectors)), _narrowest(np.abs(vectors).sum(axis=1).max(initial=0)))
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, :, bit].T[:, None, :].astype(sums.dtype)
    return sums


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """``[row, plane, group]``: bit ``plane`` of eight components per byte, negative numbers as two's complements."""
    planes = (vectors[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: all scores, from ``subset_sums`` and ``bit_planes``."""
    bits = planes.shape[1]
    bound = float(np.abs(sums.astype(np.int64)).max(axis=(1, 2), initial=0).sum()) * 2**bits
    total = np.zeros((len(planes), sums.shape[2]), _narrowest(bound))
    found, layer = np.empty(total.shape, sums.dtype), np.empty(total.shape, sums.dtype)
    for plane in range(bits - 1, -1, -1):
        layer[:] = 0
        for group in range(len(sums)):
            np.take(sums[group], planes[:, plane, group], axis=0, out=found, mode="clip")
            layer += found
        total <<= 1
        if plane == bits - 1:  # the sign's plane counts negative
            total -= layer
        else:
            total += layer
    return total


class Best:
    """The ``keep`` highest scores within ``[low, high]`` for every anchor and range, smaller row numbers first among equals.

    Rows must come in ascending order.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.entries = [np.zeros(0, np.int64)] * 3  # anchor and range as one number, score, row

    def offer(self, scores: np.ndarray, anchors: np.ndarray, rows: np.ndarray) -> None:
        found = [self.entries]
        for k in range(self.low.shape[1]):
            row, anchor = np.nonzero((scores >= self.low[anchors, k]) & (scores <= self.high[anchors, k]))
            found.append([anchors[anchor] * self.low.shape[1] + k, scores[row, anchor].astype(np.int64), rows[row]])
        slot, score, row = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.entries = [c[rank < self.keep] for c in (slot, score, row)]
        full = rank == self.keep - 1  # from now on only higher scores matter
        self.low.reshape(-1)[slot[full]] = score[full] + 1


def _pack(dims: int, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        bounds = np.asarray(lists.offsets)
        size = np.diff(bounds)
        vectors = np.zeros((len(lists), dims), np.int64)
        vectors[np.arange(dims) < size[:, None]] = np.floor(np.asarray(lists.values)[bounds[0] : bounds[-1]].astype(np.float64) * SCALE)
        anchor = np.asarray(batch.column("anchor").to_numpy(zero_copy_only=False), bool)
        planes = pa.array([p.tobytes() for p in bit_planes(vectors, bits)], pa.binary())
        own = pa.array([v.tobytes() if a else None for v, a in zip(vectors.astype(np.int32), anchor)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("number", "id", "label", "anchor")), planes, own], ["number", "id", "label", "anchor", "planes", "vector"])


def _search(dims: int, bits: int, keep: int, same: bool, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """One pair of lanes: the best rows of the anchor's own label (``same``) or of the others, per anchor and range."""
    anchors, rows = anchors.sort_by("label"), rows.sort_by([("id", "ascending"), ("number", "ascending")])
    if not len(anchors) or not len(rows):
        return pa.table({"anchor": [], "place": [], "score": [], "id": [], "number": []}, _FOUND)
    number, row_number = np.asarray(anchors["number"]), np.asarray(rows["number"])
    vectors = np.frombuffer(b"".join(anchors["vector"].to_pylist()), np.int32).reshape(-1, dims).astype(np.int64)
    planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(-1, bits, dims // 8)
    low, high = (np.array(anchors[c].to_pylist(), np.int64) for c in ("low", "high"))
    best = Best(low, high, keep + same)  # an anchor may find itself
    label, of_row = anchors["label"].to_numpy(), rows["label"].to_numpy()
    for value in np.unique(label):
        fitting = np.flatnonzero((of_row == value) == same)
        own = np.flatnonzero(label == value)
        for a in range(0, len(own), ANCHORS):
            some = own[a : a + ANCHORS]
            sums = subset_sums(vectors[some])
            for r in range(0, len(fitting), ROWS):
                at = fitting[r : r + ROWS]
                best.offer(inner_products(sums, planes[at]), some, at)
    slot, score, row = best.entries
    anchor, place = slot // low.shape[1], slot % low.shape[1]
    other = number[anchor] != row_number[row]
    columns = [number[anchor], place.astype(np.int32), score, np.asarray(rows["id"].take(pa.array(row))), row_number[row]]
    return pa.table([pa.array(c[other]) for c in columns], _FOUND)


_FOUND = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("score", pa.int64()), ("id", pa.int64()), ("number", pa.int64())])


def hard_negatives(
    rows: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchor`` says which rows are anchors.  Their positives are the ``positives`` best-scored other rows
    of their label; a positive's negatives are the ``negatives`` best-scored rows of other labels among
    those with ``lowest`` to ``highest`` percent of its score.
    """
    spark = rows.sparkSession
    valid = F.forall(f"`{vector}`", lambda x: F.abs(x.cast("double")) < LARGEST) & F.col(f"`{label}`").isNotNull()
    taken = rows.where(valid).select(
        F.monotonically_increasing_id().alias("number"), F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
    )
    size = taken.agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dims"),
        F.coalesce(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.lit(0.0)).alias("largest"),
    ).first()
    dims, bits = max(-(-size.dims // 8) * 8, 8), int(np.ceil(size.largest * SCALE)).bit_length() + 1
    packed = materialize(
        taken.mapInArrow(partial(_pack, dims, bits), "number long, id long, label long, anchor boolean, planes binary, vector binary"), "bit-planes"
    )
    anchor_lanes = max(-(-size.anchors // LANE), 1)
    row_lanes = max(-(-size.rows // LANE), min(spark.sparkContext.defaultParallelism, -(-size.rows // ROWS)), 1)

    def best(wanted: DataFrame, keep: int, same: bool) -> DataFrame:
        """The ``keep`` best rows per anchor and range, over all lanes."""
        left = wanted.withColumn("a", F.pmod(F.hash("number"), F.lit(anchor_lanes))).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_lanes - 1))))
        right = packed.toDF(*packed.columns).select("number", "id", "label", "planes", F.pmod(F.hash("number"), F.lit(row_lanes)).alias("r"))
        right = right.withColumn("a", F.explode(F.sequence(F.lit(0), F.lit(anchor_lanes - 1))))

        def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return _search(dims, bits, keep, same, anchors, rows)

        found = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(search, "anchor long, place int, score long, id long, number long")
        order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "number")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    anchors = packed.where("anchor").select("number", "label", "vector")
    everything = [F.array(F.lit(b).cast("long")).alias(n) for n, b in (("low", -(2**62)), ("high", 2**62))]
    matches = materialize(best(anchors.select("*", *everything), positives, True), "positives")
    # Positive scores only: below zero the range is empty, as its lower end is above its upper.
    ranges = matches.where("score >= 0").withColumns({
        "low": F.expr(f"-((-{lowest} * score) div 100)") + F.when(F.expr(f"{lowest} * score % 100 > 0"), 1).otherwise(0),
        "high": F.expr(f"({highest} * score) div 100"),
    })
    places = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda p: F.col("ranges")[p])
    per_anchor = ranges.groupBy(F.col("anchor").alias("number")).agg(F.map_from_entries(F.collect_list(F.struct("rank", F.struct("low", "high")))).alias("ranges"))
    wanted = anchors.join(per_anchor, "number").select(
        "number", "label", "vector",
        F.transform(places, lambda p: F.coalesce(p["low"], F.lit(1))).alias("low"), F.transform(places, lambda p: F.coalesce(p["high"], F.lit(0))).alias("high"),
    )
    found = best(wanted, negatives, False).select("anchor", (F.col("place") + 1).alias("of"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    ids = packed.where("anchor").select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))
    of = matches.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "of"]).join(ids, "anchor").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
