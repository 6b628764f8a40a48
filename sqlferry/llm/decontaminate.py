"""Find benchmark passages inside documents by fingerprints of item-sized windows.

For every benchmark item, document windows with as many words as the item get a SimHash
fingerprint of their five-word shingles.  Windows and items of one size meet when any of
``radius + 1`` blocks of their fingerprints is equal, which guarantees that no fingerprint
within Hamming distance ``radius`` is missed.  What meets is verified exactly: the shared
weight of the two shingle sets over the weight of their union must reach ``min_similarity``.
A shingle that several items share weighs less, so that a stock opening is not a leak; one that
only the window has weighs as much as the item's own do on average.

Items are told apart by their words, not by their ids: a text that several rows hold is one item
and counts once for the weights.  The ids of its rows are attached to what is found.

Only windows that can pass are fingerprinted.  A window without shingles of the benchmark has
similarity zero, so documents are first filtered by a bitmap of all item shingles (of fixed
size), and windows start where a shared shingle puts the item's first word.

Defined results: texts and items are compared in lower case; NULL, empty and shorter texts
and items of fewer than five words match nothing.  Documents with a NULL id are skipped, and rows
that repeat an id count as one document.  Items may repeat an id or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.words import let, text_or_empty, words
from sqlferry.session import materialize

BITMAP_BITS = 1 << 20  # 128 KB whatever the benchmark's size
SHINGLE = 5


def shingles(text: Column) -> Column:
    """64-bit hashes of the five-word shingles of ``text``, in order."""

    def windows(w: Column) -> Column:
        return F.when(
            F.size(w) >= SHINGLE,
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE)])),
        ).otherwise(F.array().cast("array<bigint>"))

    return let(words(F.lower(text_or_empty(text))), windows)


def fingerprint(shingles: str) -> Column:
    """64-bit SimHash of an array of hashes: each bit takes the majority."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (fp, b) -> fp | CASE WHEN
            2 * size(filter({shingles}, x -> getbit(x, b) = 1)) > size({shingles}) THEN shiftleft(1L, b) ELSE 0L END)"""
    )


def blocks(fp: str, radius: int) -> Column:
    """``radius + 1`` disjoint blocks of the fingerprint, as (number, bits)."""
    n = radius + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return F.array(
        *[
            F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned({fp}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]
    )


def item_rows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id``, shingles ``h`` and their hash ``item`` of every row that is long enough."""
    df = items.select(F.col(f"`{item_id}`").alias("item_id"), shingles(F.col(f"`{text}`")).alias("h"))
    return df.where("size(h) > 0").withColumn("item", F.xxhash64("h"))


def item_table(rows: DataFrame) -> DataFrame:
    """``item``, ``h``, ``size`` (in shingles), ``weighted`` shingles and fingerprint ``fp`` of every distinct text."""
    df = rows.select("item", "h").dropDuplicates(["item"])
    each = df.select("item", F.explode(F.array_distinct("h")).alias("x"))
    shared = each.groupBy("x").agg((1 / F.count("*")).alias("weight"))
    weighted = each.join(shared, "x").groupBy("item").agg(F.collect_set(F.struct("x", "weight")).alias("weighted"))
    return df.join(weighted, "item").withColumn("size", F.size("h")).withColumn("fp", fingerprint("h"))


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", min_similarity: float = 0.8, radius: int = 20,
) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    ``first_word`` counts from 0 and belongs to the most similar window.  Different texts with one
    ``item_id`` are different items.
    """
    rows = materialize(item_rows(items, item_id, item_text), "benchmark-rows")
    table = materialize(item_table(rows), "benchmark-items")
    bits = (
        table.select(F.explode("h").alias("x")).select(F.expr(f"pmod(x, {BITMAP_BITS})").alias("b"))
        .groupBy(F.expr("cast(b div 64 AS int)").alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(b % 64 AS int)))").alias("bits"))
    )
    filled = {r.slot: r.bits for r in bits.collect()}
    # A window that passes holds at least this many of its item's shingles, and no window is longer than the longest item.
    weights = F.transform("weighted", lambda s: s.weight)
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    bound = table.agg(F.min(F.ceil(min_similarity * total / F.array_max(weights) - 1e-9)), F.max("size")).first()
    needed, longest = max(1, int(bound[0] or 1)), bound[1] or 1

    bitmap = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(BITMAP_BITS // 64))), ",").cast("array<bigint>")

    def in_benchmark(x: Column) -> Column:
        bit = F.pmod(x, F.lit(BITMAP_BITS))
        return F.getbit(F.get(bitmap, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

    def places(h: Column) -> Column:
        return F.array_compact(F.transform(h, lambda x, i: F.when(in_benchmark(x), i)))

    def dense(at: Column) -> Column:
        return F.exists(F.transform(at, lambda p, k: F.get(at, k + (needed - 1)) - p < longest), lambda x: F.coalesce(x, F.lit(False)))

    suspect = let(
        shingles(F.col("text")),
        lambda h: let(places(h), lambda at: F.when(dense(at), F.struct(h.alias("h"), at.alias("at")))),
    )
    suspects = materialize(
        docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
        .select("doc_id", F.explode_outer(F.array(suspect)).alias("s"))
        .where("doc_id IS NOT NULL AND s IS NOT NULL")
        .select("doc_id", "s.h", "s.at"),
        "benchmark-suspects",
    )

    origin = table.select("size", F.posexplode("h").alias("offset", "x"))
    starts = (
        suspects.select("doc_id", F.explode("at").alias("p"), "h").select("doc_id", "p", F.expr("h[p]").alias("x"))
        .join(origin, "x")
        .select("doc_id", F.greatest(F.col("p") - F.col("offset"), F.lit(0)).alias("start"), "size")
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("starts"))
    )
    windows = (
        suspects.join(starts, "doc_id").select("doc_id", "h", F.inline("starts"))
        .select("doc_id", "start", "size", F.expr("slice(h, start + 1, size)").alias("part"))
        .withColumn("window_fp", fingerprint("part"))
    )
    keyed = windows.withColumn("b", F.explode(blocks("window_fp", radius)))
    wanted = table.select("item", "size", "weighted", "fp", F.explode(blocks("fp", radius)).alias("b"))
    met = keyed.join(wanted, ["size", "b"]).where(F.bit_count(F.expr("window_fp ^ fp")) <= radius)
    similarity = F.expr(
        """aggregate(weighted, struct(0D AS both, 0D AS item), (a, s) -> struct(
               a.both + CASE WHEN array_contains(part, s.x) THEN s.weight ELSE 0D END AS both, a.item + s.weight AS item),
           a -> a.both / (a.item * (1 + size(array_except(part, transform(weighted, s -> s.x))) / size(weighted))))"""
    )
    found = (
        met.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best"))
        .join(rows.select("item", "item_id").distinct(), "item")
    )
    return found.select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), (F.col("best.size") + SHINGLE - 1).alias("n_words"), F.col("best.similarity").alias("similarity")
    )
