"""Stored names closest to the ones that runs asked for in vain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.operators.runs import find_missing_queries, stored_names
from sqlferry.session import materialize

BLOCKS = 64  # tasks that share the names of one dataset when a request resembles none of them
_ASKED = ["sql_dataset", "asked"]


def _plain(name: str) -> Column:
    return F.trim(F.lower(name))


def _one_less(names: Column) -> Column:
    """Every text that is left after deleting one character from one of ``names``."""
    places = lambda n: F.when(F.char_length(n) > 0, F.sequence(F.lit(1), F.char_length(n))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.flatten(F.transform(names, lambda n: F.transform(places(n), lambda i: F.overlay(n, F.lit(""), i, F.lit(1))))))


def _deletion_keys(name: str, radius: int) -> Column:
    """Names within ``radius`` edits of each other have one of these keys in common."""
    left = F.array(F.col(name))
    keys = left
    for _ in range(radius):
        left = _one_less(left)
        keys = F.concat(keys, left)
    return F.explode(F.array_distinct(F.transform(keys, lambda k: F.xxhash64(k))))


def _closest(pairs: DataFrame) -> DataFrame:
    """The pairs at each asked name's smallest distance, all ties included."""
    best = pairs.groupBy(_ASKED).agg(F.min("distance").alias("distance"))
    return pairs.join(best, [*_ASKED, "distance"]).select(*_ASKED, "stored", "distance").distinct()


def suggest_stored_names(runs: DataFrame, uploads: DataFrame, radius: int = 2) -> DataFrame:
    """For every requested name that is not stored, the stored names of its dataset at the smallest edit distance.

    Case and outer spaces do not count.  Names up to ``radius`` edits away are found by an
    equi-join on what is left of both names after deletions, so typing errors are never compared
    with a whole dataset.  Only requests that resemble no name are, in blocks of names.
    Requests to a dataset without stored names have no row.
    """
    missing = find_missing_queries(runs, uploads).withColumn("asked", _plain("file_name"))
    names = stored_names(uploads).where("file_name != ''").select(
        F.concat_ws(":", "domain", "dataset_name").alias("sql_dataset"), F.col("file_name").alias("suggested_name"), _plain("file_name").alias("stored")
    )
    # Both are read several times below.
    missing, names = materialize(missing, "missing-names"), materialize(names, "stored-names")
    asked, stored = missing.select(_ASKED).distinct(), names.select("sql_dataset", "stored").distinct()

    distance = F.levenshtein("asked", "stored")
    near = asked.withColumn("key", _deletion_keys("asked", radius)).join(stored.withColumn("key", _deletion_keys("stored", radius)), ["sql_dataset", "key"])
    near = near.select(*_ASKED, "stored").distinct().withColumn("distance", distance).where(F.col("distance") <= radius)
    near = materialize(_closest(near), "near-names")

    far = asked.join(near, _ASKED, "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    far = far.join(stored.withColumn("block", F.pmod(F.xxhash64("stored"), F.lit(BLOCKS)).cast("int")), ["sql_dataset", "block"])
    found = near.unionByName(_closest(far.withColumn("distance", distance)))
    return missing.join(found, _ASKED).join(names, ["sql_dataset", "stored"]).select("sql_dataset", "file_name", "suggested_name", "distance", "runs")
