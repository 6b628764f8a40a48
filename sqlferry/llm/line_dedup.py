"""Remove passages that many documents share, whatever the length of their lines.

A passage is a run of lines with ``min_words`` words or more in all.  One that occurs again
anywhere stays at its first place (smallest document id, then first in the text) and goes
everywhere else.

Such runs are found without comparing documents: from every line on, the shortest run that has
``min_words`` words is a chunk, and so is the shortest one that ends at the line.  What two places
share is covered from its first line to its last by chunks that lie within it, so the lines to
remove are those of all chunks that occurred before.  A chunk depends on its own lines only; the
text around a passage changes nothing.  A long line is a chunk of its own.

Chunks meet by 64-bit hash; lines are removed only when the SHA-256 digest of the chunk's text
equals that of the chunk that stays.

Defined results: blank lines do not count when passages are compared, and go with the lines on
both sides of them.  NULL and empty texts come back unchanged.  Rows with a NULL id are neither
changed nor kept as a first place.  Rows that repeat an id and its text are the same place, so
they stay alike.  Where a chunk overlaps its own first place, as in a line repeated many times, it
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.words import let, text_or_empty, word_count
from sqlferry.session import materialize


def full_lines(text: Column) -> Column:
    """The lines of ``text`` that hold words: place ``at`` in the text, line ``t``, its hash ``h`` and ``n`` words."""
    marked = F.transform(
        F.split(text_or_empty(text), "\n"), lambda t, at: F.struct(at.alias("at"), t.alias("t"), F.xxhash64(t).alias("h"), word_count(t).alias("n"))
    )
    return F.filter(marked, lambda x: x["n"] > 0)


def run_hash(lines: Column, i: Column, size: Column) -> Column:
    return F.xxhash64(F.transform(F.slice(lines, i + 1, size), lambda x: x["h"]))


def chunks(lines: Column, min_words: int) -> Column:
    """The shortest runs of ``min_words`` words from and up to each line: first line ``i``, ``size`` in lines, hash ``h``."""

    def lines_needed(near: Column) -> Column:
        def add(a: Column, x: Column) -> Column:
            more = a["n"] < min_words
            return F.struct((a["n"] + F.when(more, x["n"]).otherwise(0)).alias("n"), (a["size"] + more.cast("int")).alias("size"))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("size"))
        return F.aggregate(near, start, add, lambda a: F.when(a["n"] >= min_words, a["size"]))

    def around(x: Column, i: Column) -> Column:
        # Every line has a word, so no run is longer than min_words lines.
        first = F.greatest(i - (min_words - 1), F.lit(0))
        after = lines_needed(F.slice(lines, i + 1, F.lit(min_words)))
        before = lines_needed(F.reverse(F.slice(lines, first + 1, i - first + 1)))
        short = F.array(F.struct(i.alias("i"), after.alias("size")), let(before, lambda size: F.struct((i - size + 1).alias("i"), size.alias("size"))))
        return F.when(x["n"] >= min_words, F.array(F.struct(i.alias("i"), F.lit(1).alias("size")))).otherwise(short)

    runs = F.array_distinct(F.filter(F.flatten(F.transform(lines, around)), lambda r: r["size"].isNotNull()))
    return F.transform(runs, lambda r: F.struct(r["i"].alias("i"), r["size"].alias("size"), run_hash(lines, r["i"], r["size"]).alias("h")))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """``doc_id``, cleaned ``text`` and ``n_removed`` (lines) for every row of ``docs``."""
    base = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    found = let(full_lines(F.col("text")), lambda lines: chunks(lines, min_words))
    places = (
        base.select("doc_id", F.explode_outer(found).alias("c"))
        .where("doc_id IS NOT NULL AND c IS NOT NULL").select("doc_id", "c.*")
    )
    # One row per hash that occurs at two places or more, with its first place.
    first = materialize(
        places.groupBy("h")
        .agg(F.min(F.struct("doc_id", "i")).alias("first"), F.max(F.struct("doc_id", "i")).alias("last"))
        .where("first <> last")
        .select("h", "first"),
        "shared-chunks",
    )
    stays = F.struct("doc_id", "i") == F.col("first")
    overlaps = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("i") < F.col("first.i") + F.col("size"))
    asked = (
        places.join(first, "h").where(stays | ~overlaps)
        .groupBy("doc_id").agg(F.collect_set(F.struct("i", "size", "h", stays.alias("stays"))).alias("asked"))
    )

    def present(lines: Column, asked: Column) -> Column:
        """Rows that repeat an id may hold other texts."""
        return F.filter(asked, lambda a: run_hash(lines, a["i"], a["size"]) == a["h"])

    def look_up(lines: Column) -> Column:
        def digest(a: Column) -> Column:
            own = F.transform(F.slice(lines, a["i"] + 1, a["size"]), lambda x: x["t"])
            return F.struct(*[a[c].alias(c) for c in ("i", "size", "h", "stays")], F.unhex(F.sha2(F.array_join(own, "\n"), 256)).alias("digest"))

        return F.transform(present(lines, F.col("asked")), digest)

    digests = materialize(
        base.join(asked, "doc_id").select("doc_id", F.explode_outer(let(full_lines(F.col("text")), look_up)).alias("c")).select("doc_id", "c.*"),
        "shared-chunk-digests",
    )
    kept = digests.where("stays").groupBy("h").agg(F.min("digest").alias("kept"))
    gone = (
        digests.where("NOT stays").join(kept, "h").where("digest = kept")
        .groupBy("doc_id").agg(F.collect_set(F.struct("i", "size", "h")).alias("gone"))
    )

    def removed(lines: Column) -> Column:
        """Places in the text of all lines to remove."""
        span = lambda g: F.sequence(F.get(lines, g["i"])["at"], F.get(lines, g["i"] + g["size"] - 1)["at"])
        return F.array_distinct(F.flatten(F.transform(present(lines, F.col("gone")), span)))

    def clean(all_lines: Column, out: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), out)
        return F.struct(F.array_join(F.transform(left, lambda at: F.get(all_lines, at)), "\n").alias("text"), F.size(out).alias("n"))

    cleaned = let(F.split("text", "\n"), lambda all_lines: let(let(full_lines(F.col("text")), removed), lambda out: clean(all_lines, out)))
    out = base.join(gone, "doc_id", "left").select("doc_id", "text", F.when(F.col("gone").isNotNull() & F.col("text").isNotNull(), cleaned).alias("c"))
    return out.select("doc_id", F.coalesce("c.text", "text").alias("text"), F.coalesce("c.n", F.lit(0)).alias("n_removed"))
