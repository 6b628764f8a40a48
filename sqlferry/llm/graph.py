"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``); equal roots mean connected.

    Each round every node takes the smallest root among its neighbours and then that root's own
    root, so labels cover twice the distance each time.  It ends when no label changes.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        )
        closer = materialize(roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")), "roots")
        ahead = closer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = materialize(closer.join(ahead, "root").select("node", "old", F.least("root", "next").alias("root")), "roots")
        roots = jumped.select("node", "root")
        if jumped.where("old <> root").isEmpty():
            return roots
