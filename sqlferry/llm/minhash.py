"""Near duplicates by b-bit MinHash: documents whose sets of two-word shingles overlap by 80% or more.

Each of 128 hash functions gives a set its smallest value.  Two sets agree in each with a probability
equal to their Jaccard similarity.  The smallest values serve twice:

* four at a time they form 32 bands; documents that share a band's key are candidates.  Sets with a
  similarity of 0.8 share none with a probability of 5 in 100 million;
* the lowest four bits of each are packed into 64 bytes.  Counting the bits in which two signatures
  differ estimates the similarity, corrected for values that agree by chance.  Pairs whose estimate
  lies five standard deviations below the limit are passed over, and so are pairs that certainly
  differ too much (by the parities of their shingles).  All others are confirmed on their full sets.

A group of copies may hold a third of all documents, so pairs are not listed within it.  Equal sets
are one node.  A band's centre is the node that meets the most others in all its bands: among edited
copies, the least edited.  First every node is compared only with the centre that it shares the most
bands with, which joins most of a group.  Then nodes of different components that share a band are
compared, so no link that would join anything is left out.

Defined results: a text with one word is one shingle; a text without words (NULL, empty, white
space) has none and is linked with nothing.  Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.arrays import Texts, mix, slices
from sqlferry.llm.graph import components
from sqlferry.llm.ngram_join import signatures as parities
from sqlferry.llm.vectors import BITS, bitmap, in_bitmap
from sqlferry.session import materialize

PERCENT = 80
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
LOW_BITS = 4
LEAST_ESTIMATE = 0.61
SHARE = 1000  # pairs that one copy of a set is compared in
_U = np.uint64
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=_U)) | _U(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct two-word shingles as sorted hashes, and their bounds."""
    words = texts.words()
    h, bounds = words.hashes(), words.bounds
    last = np.zeros(len(h), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    alone = last.copy()
    alone[1:] &= last[:-1]  # the only word of its text
    after = np.append(h[1:], _U(0))[: len(h)]
    key = np.where(alone, mix(h + _U(1)), mix(mix(h + _U(2)) + after))[~last | alone]
    bounds = np.concatenate([[0], np.cumsum(~last | alone)])[bounds]
    for a, b in zip(bounds[:-1], bounds[1:]):
        key[a:b].sort()
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    new[bounds[:-1][bounds[:-1] < len(key)]] = True
    return key[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_ids(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Equal sets have equal ids."""
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(key), dtype=_U)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(_U)).view(np.int64)


def minima(key: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``[hash function, set]``: the smallest values; sets begin at ``starts`` and are not empty."""
    out = np.empty((HASHES, len(starts)), _U)
    for i, factor in enumerate(_FACTORS):
        x = key * factor
        x ^= x >> _U(32)
        x *= _FACTORS[i - 1]
        out[i] = np.minimum.reduceat(x, starts)
    return mix(out)  # so that the lowest bits of different values agree by chance only


def band_keys(low: np.ndarray) -> np.ndarray:
    """``[set, band]``"""
    key = np.arange(BANDS, dtype=_U)[:, None]
    for row in range(ROWS):
        key = mix(key + low[row::ROWS])
    return key.T.view(np.int64)


def signatures(low: np.ndarray) -> np.ndarray:
    """``[set, word]``: the lowest bits of all minima, one bit plane after the other, as 64-bit words."""
    planes = (low.T[:, None, :] >> np.arange(LOW_BITS, dtype=_U)[:, None]) & _U(1)
    return np.packbits(planes.astype(np.uint8), axis=2).reshape(len(planes), -1).view(np.int64)


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets by their signatures."""
    words = HASHES // 64
    differing = F.lit(0)
    for word in range(words):
        planes = [a[p * words + word].bitwiseXOR(b[p * words + word]) for p in range(LOW_BITS)]
        any_plane = planes[0]
        for plane in planes[1:]:
            any_plane = any_plane.bitwiseOR(plane)
        differing = differing + F.bit_count(any_plane)
    chance = 2.0**-LOW_BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _rows(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            key, bounds = shingle_sets(texts)
            n = np.diff(bounds)
            full = n > 0
            bands, packed = np.zeros((len(n), BANDS), np.int64), np.zeros((len(n), LOW_BITS * HASHES // 64), np.int64)
            parity = parities(key, bounds).reshape(len(n), -1)
            if full.any():
                low = minima(key, bounds[:-1][full])
                bands[full], packed[full] = band_keys(low), signatures(low)
            columns = [batch.column("doc_id").slice(row, len(texts)), pa.array(set_ids(key, bounds), mask=~full), pa.array(n), _rows(bands), _rows(packed), _rows(parity)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n", "bands", "signature", "parity"])


def _sets(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets of the wanted rows."""
    for batch in batches:
        hit = in_bitmap(wanted, np.asarray(batch.column("slot")))
        for _, texts in slices(batch.column("text").filter(pa.array(hit))):
            key, bounds = shingle_sets(texts)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(key.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(key, bounds)), lists], ["node", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets overlap enough."""
    # A set that many others are compared with is copied, so that no task gets all of its pairs.
    copies = pairs.groupBy("b").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("copies"))
    left = pairs.join(copies, "b").join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    left = left.withColumn("copy", F.pmod(F.hash("a"), "copies")).drop("copies")
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")).join(copies, "b")
    right = right.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    both = F.size(F.array_intersect("set_a", "set_b"))
    sizes = left.join(right, ["b", "copy"]).select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return sizes.where(f"100 * both >= {PERCENT} * (sizes - both)").select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id) for every row."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)).alias("slot")
    sketches = materialize(rows.mapInArrow(_sketch, f"doc_id {id_type}, node bigint, n bigint, bands array<bigint>, signature array<bigint>, parity array<bigint>"), "sketches")

    in_bands = sketches.where("n > 0").select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).where("low <> high")
    members = materialize(in_bands.join(shared.select("band", "size"), "band").distinct(), "band-members")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    centres = members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    signed = sketches.where("n > 0").groupBy("node").agg(F.min("signature").alias("signature"), F.min("parity").alias("parity"), F.min("n").alias("n"))

    def close(a: str, b: str) -> Column:
        """The sizes and signatures of ``a`` and ``b`` allow a link."""
        sizes = f"100 * least({a}.n, {b}.n) >= {PERCENT} * greatest({a}.n, {b}.n)"
        odd = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
        differing = (100 + PERCENT) * odd <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
        return F.expr(sizes) & (estimate(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= LEAST_ESTIMATE) & differing

    def confirmed(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        one = sketches.select("node", slot).join(nodes, "node").groupBy("node").agg(F.min("slot").alias("slot"))
        sets = rows.select("text", slot).mapInArrow(partial(_sets, bitmap(one, "slot")), "node bigint, shingles array<bigint>")
        return materialize(_confirmed(pairs, materialize(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")), "links")

    def side(name: str) -> DataFrame:
        return signed.select(F.col("node").alias(name), F.struct("n", "signature", "parity").alias(f"of_{name}"))

    with_centre = members.join(centres, "band").where("node <> centre").groupBy(F.col("node").alias("a"), F.col("centre").alias("b")).agg(F.count("*").alias("bands"))
    nearest = with_centre.groupBy("a").agg(F.max(F.struct("bands", "b"))["b"].alias("b"))
    pairs = nearest.join(side("a"), "a").join(side("b"), "b").where(close("of_a", "of_b")).select("a", "b")
    links = confirmed(materialize(pairs, "pairs"))

    roots = components(links)
    placed = members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = materialize(placed.join(signed, "node"), "placed")
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band", "low")
    # Of two components that meet in a band, at least one is not the lowest.
    x = placed.join(split, "band").where("root <> low").alias("x")
    y = placed.join(split, "band").alias("y")
    once = "x.band = y.band AND x.root <> y.root AND (y.root = y.low OR x.root < y.root)"
    rest = x.join(y, F.expr(once) & close("x", "y")).selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b").distinct()
    more = confirmed(materialize(rest, "pairs"))
    if not more.isEmpty():
        roots = components(links.union(more))

    whole = materialize(sketches.select("doc_id", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    lowest = whole.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    found = whole.join(lowest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
