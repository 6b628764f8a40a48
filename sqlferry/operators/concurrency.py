"""How many queries ran at the same time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.operators.polls import latest_query_status
from sqlferry.session import materialize

RANGE_QUERIES = 100_000
_COUNTED = "query_id string, overlapping long, peak long"


def _range_maxima(values: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The largest of ``values[first:stop]`` for every pair; 0 where it is empty."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.maximum(levels[-1][:-step], levels[-1][step:]))
    out, length = np.zeros(len(first), np.int64), stop - first
    for k, level in enumerate(levels):
        own = np.flatnonzero((length >= 1 << k) & (length < 2 << k))
        out[own] = np.maximum(level[first[own]], level[stop[own] - (1 << k)])
    return out


def _count(table: pa.Table) -> pa.Table:
    """Within one range of time: who starts while a query runs, and the most queries at one of these starts.

    The table holds every query that runs in the range at all; ``own`` ones start in it.
    """
    start, end, own = (table[c].to_numpy() for c in ("start", "end", "own"))
    starts, ends, own_starts = np.sort(start), np.sort(end), np.sort(start[own])

    def running(at: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, at, "right") - np.searchsorted(ends, at, "left")

    after, until = np.searchsorted(own_starts, start, "right"), np.searchsorted(own_starts, end, "right")
    overlapping = until - after + np.where(own, running(start) - 1, 0)
    # More can only run at an instant where one starts.
    peak = _range_maxima(running(own_starts), np.searchsorted(own_starts, start, "left"), until)
    return pa.table({"query_id": table["query_id"], "overlapping": overlapping, "peak": peak})


def query_concurrency(polls: DataFrame, range_queries: int = RANGE_QUERIES) -> DataFrame:
    """Per query of the log, how many others of its target overlap it, and the most that ran at one instant meanwhile.

    No pairs are listed.  Time is cut into ranges in which about ``range_queries`` queries start.  A query
    takes part in every range that it runs in, and the counts of its ranges are put together.
    """
    spans = latest_query_status(polls).select("query_id", "target", F.col("first_polled_at").alias("started_at"), F.col("last_polled_at").alias("ended_at"))
    spans = materialize(spans, "query-spans")
    start, end = F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end")
    n = -(-spans.count() // range_queries)
    cuts = F.array(*[F.lit(i / n) for i in range(1, n)]).cast("array<double>")
    borders = spans.groupBy("target").agg((F.percentile_approx(start, cuts, 100 * n) if n > 1 else F.array().cast("array<bigint>")).alias("borders"))
    # One short row per target.
    placed = spans.select("query_id", "target", start, end).join(F.broadcast(borders), "target")

    def range_of(time: str):
        return F.size(F.filter("borders", lambda b: b < F.col(time)))

    placed = placed.withColumn("first", range_of("start")).withColumn("range", F.explode(F.sequence("first", range_of("end"))))
    counted = placed.select("query_id", "target", "range", "start", "end", (F.col("range") == F.col("first")).alias("own")).groupBy("target", "range").applyInArrow(_count, _COUNTED)
    totals = counted.groupBy("query_id").agg(F.sum("overlapping").alias("overlapping"), F.max("peak").alias("peak"))
    return spans.join(totals, "query_id").select("query_id", "target", "started_at", "ended_at", "overlapping", "peak")
