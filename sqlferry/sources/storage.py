"""Stored files read straight from storage with Spark's binary file source.

``upload_listing`` turns the files of a SQL dataset folder into the same
listing the upload operators take (``object_key``, ``size_bytes``,
``last_modified``, ``etag``, ``body``), with keys relative to the root, so the
lookup, validation and version jobs run unchanged on a real folder.  Bodies
are read only when a later step selects them.

``result_files`` reads exported result CSV files from a path and parses each
file whole with the same tokenizer as the export log.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.functions.refs import parse_dataset_ref
from sqlferry.sources import result_files as R


def _binary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def upload_listing(spark: SparkSession, root: str, ref: str | None = None) -> DataFrame:
    """Files under ``root`` (or under one dataset of it) as an upload listing.

    Spark skips zero-byte files and names starting with ``_`` or ``.``; a
    requested file that is missing for that reason is reported as not found.
    """
    base = root.rstrip("/")
    folder = base if ref is None else f"{base}/{parse_dataset_ref(ref).prefix}"
    files = _binary(spark, folder)
    # The path column is a URI; the key is what follows the root folder.
    root_uri = F.regexp_extract(F.col("path"), r"^(.*?)" + re.escape(base.lstrip("/")) + "/", 0)
    return files.select(
        F.substr(F.col("path"), F.length(root_uri) + 1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.concat(F.lit('"'), F.md5("content"), F.lit('"')).alias("etag"),
        F.col("content").alias("body"),
    )


def result_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV result files under ``path``: file, row_no, column_names, row_values."""
    docs = _binary(spark, path).select(
        F.col("path").alias("file"), F.col("content").cast("string").alias("body")
    )
    rows = R.file_rows(R.parse_files(docs))
    return rows.select("file", "row_no", "column_names", "row_values")
