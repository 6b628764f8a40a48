"""What every new version of a stored text changed, line by line."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sqlferry.functions import uploads as U
from sqlferry.functions.text import decode_utf8

PERIOD_S = 30 * 86_400  # versions of one name that are put in order together


def diff_lines(old: list[str], new: list[str]) -> list[str]:
    """``old`` and ``new`` as one list of kept (' '), removed ('-') and added ('+') lines, with as many kept as possible.

    The longest common subsequence is found with one bit per pair of lines, between the
    beginning and the end that both texts share.
    """
    head = 0
    while head < min(len(old), len(new)) and old[head] == new[head]:
        head += 1
    tail = 0
    while tail < min(len(old), len(new)) - head and old[-1 - tail] == new[-1 - tail]:
        tail += 1
    a, b = old[head : len(old) - tail], new[head : len(new) - tail]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    # Bit j of rows[i] is 0 where line j of b makes the common part of a[:i] and b[:j + 1] longer.
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        row = rows[-1]
        match = row & places.get(line, 0)
        rows.append(((row + match) | (row - match)) & full)
    i, j, middle = len(a), len(b), []
    while i or j:
        if j and (not i or rows[i] >> (j - 1) & 1):
            j -= 1
            middle.append("+" + b[j])
        elif not j or not rows[i - 1] >> (j - 1) & 1:
            i -= 1
            middle.append("-" + a[i])
        else:
            i, j = i - 1, j - 1
            middle.append(" " + a[i])
    return [" " + x for x in old[:head]] + middle[::-1] + [" " + x for x in old[len(old) - tail :]]


@F.pandas_udf(ArrayType(StringType()))
def _diff(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([diff_lines(a.split("\n"), b.split("\n")) for a, b in zip(old, new)], dtype=object)


def stored_query_diffs(uploads: DataFrame) -> DataFrame:
    """One row per version of a stored name that has an earlier one: both paths, line counts and the diff.

    Versions are ordered by upload time, then path; uploads without a valid time come first.
    Texts that are not UTF-8 are left out.  The order is found on keys alone, in periods, so a
    name with very many versions is spread over tasks; texts are fetched afterwards.
    """
    key = F.col("object_key")
    texts = uploads.select(key.alias("path"), decode_utf8(F.col("body")).alias("text")).where("text IS NOT NULL")
    fields = uploads.where(decode_utf8(F.col("body")).isNotNull()).select(key.alias("path"), *U.key_fields(key)).where("file_name != ''")
    period = F.coalesce(F.floor(F.col("upload_epoch") / PERIOD_S), F.lit(-1))
    versions = fields.select("path", "upload_epoch", F.struct("domain", "dataset_name", "file_name").alias("name"), period.alias("period"))

    last = versions.groupBy("name", "period").agg(F.max(F.struct("upload_epoch", "path"))["path"].alias("last"))
    before = last.select("name", "period", F.lag("last").over(Window.partitionBy("name").orderBy("period")).alias("before"))
    earlier = F.lag("path").over(Window.partitionBy("name", "period").orderBy(F.asc_nulls_first("upload_epoch"), "path"))
    pairs = versions.withColumn("earlier", earlier).join(before, ["name", "period"])
    pairs = pairs.select("path", F.coalesce("earlier", "before").alias("previous_path")).where("previous_path IS NOT NULL")

    old = texts.select(F.col("path").alias("previous_path"), F.col("text").alias("old"))
    changed = pairs.join(texts, "path").join(old, "previous_path").select("path", "previous_path", _diff("old", "text").alias("diff"))
    count = lambda mark: F.size(F.filter("diff", lambda line: line.startswith(mark))).cast("long")
    return changed.select("path", "previous_path", count("+").alias("added"), count("-").alias("removed"), "diff")
