"""Mix sources to target weights, as shards with exact quotas that need no coordination.

Sizes are words.  Every source gets a share of the total by its weight, but no more than
``max_repeats`` times its own size; what a source cannot take goes to the others by weight.

A source's documents are dealt into blocks by a hash of their id.  The mix takes whole passes
over a source, then whole blocks, then as many documents of one last block as still fit, so
each source comes within a document of its target.

The blocks are dealt to output shards by a splitting tree.  At its root stand the blocks that
the mix takes from each source.  A node splits them between the two halves of its shards by a
multivariate hypergeometric draw, and so on down to single shards.  The draws of a node depend on
the seed and the node only, so every task can walk down to its own shards and all agree.  Within
a shard, the rows are shuffled by a hash.

Defined results: NULL is a source of its own, after all others.  NULL and empty texts have size
0 and are not taken.  Rows that repeat an id count with their size and are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.llm.words import carry_row, word_count
from sqlferry.session import materialize


def share_out(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Targets that add up to ``sizes.sum()`` where the limits allow it."""
    target = np.zeros(len(sizes))
    limit = max_repeats * sizes
    free = sizes > 0
    while free.any():
        left = sizes.sum() - target[~free].sum()
        target[free] = left * weights[free] / weights[free].sum()
        over = free & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        free &= ~over
    return target


def deal(shards: Iterator[pd.DataFrame], quotas: np.ndarray, n_shards: int, seed: int) -> Iterator[pd.DataFrame]:
    """For every shard, which of each source's blocks it gets: ``first`` up to ``last``, without the end."""
    for batch in shards:
        rows = []
        for shard in batch["shard"]:
            low, high, node = 0, n_shards, 1
            first, held = np.zeros(len(quotas), np.int64), quotas.copy()
            while high - low > 1:
                middle = (low + high) // 2
                rng = np.random.default_rng([seed, node])
                n_left = int(round(held.sum() * (middle - low) / (high - low)))
                left = rng.multivariate_hypergeometric(held, n_left, method="marginals")
                if shard < middle:
                    held, high, node = left, middle, 2 * node
                else:
                    first, held, low, node = first + left, held - left, middle, 2 * node + 1
            rows.append(pd.DataFrame({"shard": shard, "source_no": np.arange(len(quotas)), "first": first, "last": first + held}))
        yield pd.concat(rows)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3, block_words: int = 100_000, shard_words: int = 20_000_000, seed: int = 1,
) -> DataFrame:
    """One row per document and copy in the mix, and one for each document that is not taken.

    Returns ``row`` (the columns of ``docs``), ``size``, ``source_size``, ``target`` and ``shard``;
    ``shard`` is NULL for documents that are not taken.  ``weights`` repeat over the sources in
    order of their names' code points.
    """
    base = carry_row(docs).select("row", F.col(f"row.`{doc_id}`").alias("id"), F.col(f"row.`{source}`").alias("source"), word_count(F.col(f"row.`{text}`")).alias("size"))
    # One row per source reaches the driver.
    totals = base.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    if not totals:
        return base.select("row", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(None).cast("int").alias("shard"), F.lit(None).cast("int").alias("pass"))
    sizes = np.array([r.n for r in totals], np.int64)
    target = share_out(sizes, np.resize(np.array(weights, float), len(sizes)), max_repeats)
    passes = np.where(sizes > 0, target // np.maximum(sizes, 1), 0).astype(np.int64)
    rest = target - passes * sizes
    blocks = np.maximum(1, -(-sizes // block_words))
    spark = docs.sparkSession
    table = pd.DataFrame({"name": [r.source for r in totals], "source_no": range(len(totals)), "source_size": sizes, "target": target, "passes": passes, "rest": rest, "blocks": blocks})
    table = spark.createDataFrame(table.astype({"name": object}), "name string, source_no int, source_size bigint, target double, passes bigint, rest double, blocks bigint")

    order = F.xxhash64(F.lit(seed), "id")
    # Sent to all tasks, as a shuffle by source would move every text.
    placed = base.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name").withColumn("block", F.pmod(order, "blocks"))

    # The last pass over a source: whole blocks while they fit, then documents of the next one.
    up_to = Window.partitionBy("source_no").orderBy("block")
    filled = materialize(
        placed.groupBy("source_no", "block", "rest", "passes", "blocks").agg(F.sum("size").alias("words"))
        .withColumn("after", F.sum("words").over(up_to)), "blocks",
    )
    edge = filled.where("after > rest AND after - words <= rest").select("source_no", "block", (F.col("rest") - F.col("after") + F.col("words")).alias("room"))
    one_by_one = Window.partitionBy("source_no").orderBy(order, "id").rowsBetween(Window.unboundedPreceding, 0)
    by_size = Window.partitionBy("source_no").orderBy("size", order, "id").rowsBetween(Window.unboundedPreceding, 0)
    in_edge = placed.where("size > 0").select("id", "size", "source_no", "block").join(edge, ["source_no", "block"])
    in_edge = in_edge.withColumn("fits", F.sum("size").over(one_by_one) <= F.col("room"))
    # What a long document left open is filled with the shortest ones behind it.
    open_room = F.col("room") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(Window.partitionBy("source_no"))
    in_edge = in_edge.withColumn("open", open_room).withColumn("short", F.sum(F.when(~F.col("fits"), F.col("size")).otherwise(0)).over(by_size))
    last_docs = materialize(in_edge.where("fits OR short <= open").select("id", F.lit(True).alias("taken_last")).distinct(), "last-documents")
    edges = edge.select("source_no", F.col("block").alias("edge"))

    per_source = {r.source_no: r.edge for r in edges.collect()}
    whole = np.array([per_source.get(i, blocks[i] if rest[i] > 0 else 0) for i in range(len(sizes))], np.int64)
    quotas = np.where(sizes > 0, passes * blocks + np.minimum(whole + 1, blocks) * (rest > 0), 0)
    n_shards = max(1, int(np.ceil(target.sum() / shard_words)))
    shards = spark.range(n_shards).selectExpr("cast(id AS int) AS shard").mapInPandas(
        lambda it: deal(it, quotas, n_shards, seed), "shard int, source_no int, first bigint, last bigint"
    )
    dealt = materialize(shards.where("first < last").select("shard", "source_no", F.explode(F.sequence("first", F.col("last") - 1)).alias("draw")), "shards")

    copies = (
        placed.join(last_docs, "id", "left").join(edges, "source_no", "left")
        .withColumn("last_pass", (F.col("rest") > 0) & (F.col("size") > 0) & (F.coalesce(F.col("block") < F.col("edge"), F.lit(True)) | F.coalesce("taken_last", F.lit(False))))
        .withColumn("n", F.when(F.col("size") > 0, F.col("passes") + F.col("last_pass").cast("int")).otherwise(0))
        .withColumn("pass", F.explode_outer(F.when(F.col("n") > 0, F.sequence(F.lit(0), (F.col("n") - 1).cast("int")))))
        # Whole passes each have their own order of blocks.
        .withColumn("draw", F.col("pass") * F.col("blocks") + F.when(F.col("pass") < F.col("passes"), F.pmod(F.col("block") + F.col("pass") * 7919, "blocks")).otherwise(F.col("block")))
    )
    return copies.join(dealt, ["source_no", "draw"], "left").select("row", "size", "source_size", "target", "shard", "pass")


def shuffled(mixed: DataFrame, seed: int = 1) -> DataFrame:
    """The rows that the mix takes, each shard together and in random order.

    Columns as in the input, then ``shard`` and ``place``, which give the order to later steps.
    Copies of a document have places of their own.  Columns of the input with these names are replaced.
    """
    taken = mixed.where("shard IS NOT NULL").withColumn("place", F.xxhash64(F.lit(seed), "row", "pass")).repartition("shard")
    row = F.col("row").dropFields("shard", "place").alias("row")
    return taken.sortWithinPartitions("shard", "place").select(row, "shard", "place").select("row.*", "shard", "place")
