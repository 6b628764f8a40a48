"""Link documents whose sets of five-word shingles overlap by 80% or more, without missing a link.

The shingles have one global order, rare ones first.  Two sets that overlap enough must share a
shingle among the first fifth of each (their prefixes), so only documents that meet there are
compared.  For the comparison the order is cut into fragments: the overlap of a pair is counted
fragment by fragment and added up.

A passage or a group of copies may hold a third of all documents, so pairs are never listed
within a group that already hangs together:

* documents with equal sets are one node from the start;
* pairs whose short signatures already differ too much are passed over;
* a shingle's centre is the node with the fewest rarer shingles, which among edited copies is the
  least edited.  Every node is first compared with the centre that it meets at the most shingles;
* the links found so far are joined to components, and then only nodes of different components
  that meet at a shingle are compared.

Every pair that could be linked is thus compared or connected already, and the components are
exact.  How frequent a shingle is comes from a table of counters of fixed size; it settles the
order, and any order gives the same links.

Defined results: a text with fewer than five words is one shingle, a text without words (NULL,
empty, white space) has none and is linked with nothing.  Repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.arrays import Texts, mix, slices
from sqlferry.llm.graph import components
from sqlferry.llm.vectors import BITS, bitmap, in_bitmap, sum_vectors
from sqlferry.session import materialize

WORDS = 5
PERCENT = 80
COUNTERS = 1 << 18
FRAGMENTS = 8
_U = np.uint64


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles in order, repeats included, and their bounds."""
    words = texts.words()
    h, bounds = words.hashes(), words.bounds
    count = np.diff(bounds)
    total = np.zeros(len(h), _U)
    for i in range(min(WORDS, len(h))):
        total[: len(h) - i] = mix(total[: len(h) - i] + h[i:] + _U(1))
    whole = np.repeat(count >= WORDS, count) & (np.arange(len(h)) <= np.repeat(bounds[1:], count) - WORDS)
    for text in np.flatnonzero((count > 0) & (count < WORDS)):
        key = np.zeros(1, _U)
        for word in h[bounds[text] : bounds[text + 1]]:
            key = mix(key + word + _U(1))
        total[bounds[text]] = mix(key + _U(count[text]))[0]
        whole[bounds[text]] = True
    return total[whole], np.concatenate([[0], np.cumsum(whole)])[bounds]


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            counts += np.bincount((shingles(texts)[0] & _U(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    return counts


def levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of 16 bits."""
    return np.minimum(np.log2(counts + 1.0) * 1024, 65535).astype(_U)


def cuts(counts: np.ndarray) -> np.ndarray:
    """Where to cut the global order, so that each fragment gets about as many shingles."""
    level = levels(counts)
    weight = np.bincount(level.astype(np.int64), counts, 65536)
    passed = np.concatenate([[0], np.cumsum(weight)])
    out = []
    for k in range(1, FRAGMENTS):
        goal = passed[-1] * k / FRAGMENTS
        at = min(max(int(np.searchsorted(passed, goal, "right")) - 1, 0), 65535)
        inside = (goal - passed[at]) / max(weight[at], 1)
        out.append((at << 48) + min(int(inside * (1 << 48)), (1 << 48) - 1))
    return np.array(out, _U)


def ordered(texts: Texts, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct shingles as keys (frequency level, 48-bit hash) in global order; their bounds; the sets' ids."""
    h, bounds = shingles(texts)
    key = (level[(h & _U(COUNTERS - 1)).astype(np.int64)] << _U(48)) | (h >> _U(16))
    for a, b in zip(bounds[:-1], bounds[1:]):
        key[a:b].sort()
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    new[bounds[:-1][bounds[:-1] < len(key)]] = True
    key, bounds = key[new], np.concatenate([[0], np.cumsum(new)])[bounds]
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(key), dtype=_U)])
    return key, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(_U)).view(np.int64)


def signatures(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1024 bits per set: whether an odd number of its shingles falls on the bit.

    Two sets differ in at least as many shingles as their signatures do in bits.
    """
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    odd = np.bincount(owner * 1024 + (mix(key) & _U(1023)).astype(np.int64), minlength=n * 1024).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _lists(key: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.ListArray:
    length = last - first
    at = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(key[at].view(np.int64)))


def _prefixes(level: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            key, bounds, node = ordered(texts, level)
            n = np.diff(bounds)
            prefix = np.where(n > 0, n - (PERCENT * n + 99) // 100 + 1, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), pa.array(node, mask=n == 0), pa.array(n), _lists(key, bounds[:-1], bounds[:-1] + prefix),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * 16, pa.int32()), pa.array(signatures(key, bounds)))],
                ["doc_id", "node", "n", "prefix", "signature"],
            )


def _shared_places(shared: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the prefixes, but only at shingles marked in ``shared``."""
    for batch in batches:
        prefix = batch.column("prefix")
        bounds, key = np.asarray(prefix.offsets), np.asarray(prefix.values)
        length = np.diff(bounds)
        owner = np.repeat(np.arange(len(length)), length)
        key = key[bounds[0] : bounds[-1]]
        at = np.flatnonzero(in_bitmap(shared, key & (BITS - 1)))
        own = owner[at]
        i = (at + bounds[0] - bounds[own]).astype(np.int32)
        before = pa.array(key[np.maximum(at - 1, 0)], mask=i == 0)
        columns = [batch.column("node").take(pa.array(own)), batch.column("n").take(pa.array(own)), pa.array(i), pa.array(key[at]), before]
        yield pa.RecordBatch.from_arrays(columns, ["node", "n", "i", "shingle", "before"])


def _fragments(level: np.ndarray, cut: np.ndarray, wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the wanted rows, one row per fragment that has any."""
    for batch in batches:
        hit = in_bitmap(wanted, np.asarray(batch.column("slot")))
        for _, texts in slices(batch.column("text").filter(pa.array(hit))):
            key, bounds, node = ordered(texts, level)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            edges = np.array([np.concatenate([[a], a + np.searchsorted(key[a:b], cut), [b]]) for a, b in zip(bounds[full], bounds[full + 1])])
            first, last = edges[:, :-1].reshape(-1), edges[:, 1:].reshape(-1)
            some = last > first
            columns = [
                pa.array(np.repeat(node[full], FRAGMENTS)[some]),
                pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(full))[some]),
                _lists(key, first[some], last[some]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "fragment", "part"])


def _enough(a: str, b: str) -> str:
    """SQL: sets of sizes ``a.n`` and ``b.n`` that first meet at places ``a.i`` and ``b.i`` can still overlap enough."""
    return f"(100 + {PERCENT}) * least({a}.n - {a}.i, {b}.n - {b}.i) >= {PERCENT} * ({a}.n + {b}.n)"


def _links(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``n_a``, ``n_b``) whose overlap, summed over the fragments, is enough."""
    left = parts.select(F.col("node").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = parts.select(F.col("node").alias("b"), "fragment", F.col("part").alias("part_b"))
    partial_overlap = F.size(F.array_intersect("part_a", "part_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b").agg(F.sum(partial_overlap).alias("both"))
        .where(f"100 * both >= {PERCENT} * (n_a + n_b - both)").select("a", "b")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) for every row."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITS)).alias("slot")
    counts = sum_vectors(rows.select("text"), _count, COUNTERS)
    level = levels(counts)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sets = materialize(rows.mapInArrow(partial(_prefixes, level), f"doc_id {id_type}, node bigint, n bigint, prefix array<bigint>, signature array<bigint>"), "shingle-sets")

    places = sets.where("n > 0").select("node", "n", F.posexplode("prefix").alias("i", "shingle"))
    met = materialize(
        places.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high").select("shingle"), "shared-shingles"
    )
    shared = bitmap(met, "shingle")
    places = sets.where("n > 0").select("node", "n", "prefix").mapInArrow(partial(_shared_places, shared), "node bigint, n bigint, i int, shingle bigint, before bigint")
    members = materialize(places.join(met, "shingle").distinct(), "shared-places")
    centres = members.groupBy("shingle").agg(F.min(F.struct("i", "node", "n")).alias("y"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Compare ``pairs``; only one text of each of their nodes is read into shingles again."""
        # Signatures are much shorter than sets and rule most pairs out.
        apart = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
        short = sets.groupBy("node").agg(F.min("signature").alias("signature"))
        pairs = (
            pairs.distinct()
            .join(short.select(F.col("node").alias("a"), F.col("signature").alias("signature_a")), "a")
            .join(short.select(F.col("node").alias("b"), F.col("signature").alias("signature_b")), "b")
            .where((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b")))
            .select("a", "b", "n_a", "n_b")
        )
        pairs = materialize(pairs, "pairs")
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        one = sets.select("node", slot).join(nodes, "node").groupBy("node").agg(F.min("slot").alias("slot"))
        fetch = partial(_fragments, level, cuts(counts), bitmap(one, "slot"))
        parts = rows.select("text", slot).mapInArrow(fetch, "node bigint, fragment int, part array<bigint>")
        parts = materialize(parts.join(nodes, "node", "left_semi").dropDuplicates(["node", "fragment"]), "fragments")
        return materialize(_links(pairs, parts), "links")

    first = members.selectExpr("shingle", "struct(node, n, i) AS x").join(centres, "shingle").where("x.node <> y.node").where(_enough("x", "y"))
    meets = first.groupBy(F.col("x.node").alias("a"), F.col("x.n").alias("n_a"), F.col("y.node").alias("b"), F.col("y.n").alias("n_b")).agg(F.count("*").alias("times"))
    nearest = meets.groupBy("a", "n_a").agg(F.max(F.struct("times", "b", "n_b")).alias("y"))
    links = linked(nearest.selectExpr("a", "y.b", "n_a", "y.n_b"))

    roots = components(links)
    placed = materialize(
        members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed"
    )
    split = materialize(
        placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle", "low"), "split"
    )
    x = placed.join(split, "shingle").where("root <> low").drop("low").alias("x")
    y = placed.join(split.select("shingle"), "shingle").alias("y")
    # Nodes that meet here and also right before this shingle were listed there.
    news = "(x.before IS NULL OR y.before IS NULL OR x.before <> y.before)"
    rest = (
        x.join(y, F.expr(f"x.shingle = y.shingle AND x.root <> y.root AND {news} AND " + _enough("x", "y")))
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b", "if(x.node < y.node, x.n, y.n) AS n_a", "if(x.node < y.node, y.n, x.n) AS n_b")
    )
    more = linked(rest)
    if not more.isEmpty():
        roots = components(links.union(more))

    whole = materialize(sets.select("doc_id", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    lowest = materialize(whole.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1"), "lowest")
    return whole.join(lowest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
