"""What a stored name looked like when each run asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.functions import uploads as U
from sqlferry.operators.runs import requests

NAME = ["domain", "dataset_name", "file_name"]
RANGE_S = 86_400


def texts_at_run_time(runs: DataFrame, uploads: DataFrame, range_s: int = RANGE_S) -> DataFrame:
    """Per run, the upload it read, the newest one at its time, and whether these differ (``outdated``).

    An as-of join: only uploads made up to the run's submission count.  Uploads and runs of a name are
    merged by time.  Time is cut into ranges, so that a name that most runs ask for is spread over many
    tasks; a second, small pass carries what earlier ranges ended with into each range.
    """
    key = F.col("object_key")
    epoch = U.epoch_of(F.get(U.pieces(key), 2))
    parts = F.split(key, "/", -1)
    stored = uploads.where((F.size(parts) >= 3) & epoch.isNotNull()).select(
        F.get(parts, 0).alias("domain"), F.get(parts, 1).alias("dataset_name"), U.logical_name(key).alias("file_name"), epoch.alias("at"),
        F.struct(key.alias("path"), F.sha2("body", 256).alias("digest")).alias("upload"),
    )
    asked = requests(runs).select(*NAME, F.unix_seconds("submitted_at").alias("at"), F.struct("run_id", "submitted_at").alias("run"))
    events = stored.unionByName(asked, allowMissingColumns=True).withColumn("range", F.floor(F.col("at") / range_s))

    first = F.min("upload")
    newest = F.max(F.when(F.col("upload").isNotNull(), F.struct("at", "upload")))
    ended = events.groupBy(*NAME, "range").agg(first.alias("first"), newest.alias("newest"))
    earlier = Window.partitionBy(*NAME).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ended.select(*NAME, "range", F.min("first").over(earlier).alias("first_before"), F.max("newest").over(earlier).alias("newest_before"))

    # At one instant, uploads come before runs.
    so_far = Window.partitionBy(*NAME, "range").orderBy("at", F.col("run").isNotNull())
    seen = events.select(*NAME, "range", "run", first.over(so_far).alias("first"), newest.over(so_far).alias("newest")).where("run IS NOT NULL")
    found = seen.join(carried, [*NAME, "range"]).select(
        "run.*", F.least("first", "first_before").alias("read"), F.greatest("newest", "newest_before").alias("newest")
    )
    return found.select(
        "run_id", "submitted_at", F.col("read.path").alias("read_path"), F.col("newest.upload.path").alias("newest_path"),
        F.col("newest.at").alias("newest_epoch"), (F.col("read.digest") != F.col("newest.upload.digest")).alias("outdated"),
    )
