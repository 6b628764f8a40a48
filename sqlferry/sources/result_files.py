"""Downloaded query results: CSV documents stored one per row of the export log.

Each good download (HTTP 200, ``text/csv``) is parsed whole by one Arrow
UDF into a header and its records; files are independent, so the work
spreads over all tasks and a file never leaves the task that parses it.  All
later steps are Spark expressions over the parsed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlferry.functions.batches import FIELDS, RecordLists, byte_slices
from sqlferry.functions.csv_text import parse_document
from sqlferry.session import task_slots

PARSED = T.StructType(
    [
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("problem", T.StringType()),
        T.StructField("bad_record", T.LongType()),
    ]
)

FILE_KEYS = ["query_id", "downloaded_at"]


@F.arrow_udf(PARSED)
def parse_csv(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Header, data records, first problem and its record number for each document."""
    for bodies in batches:
        for part in byte_slices(bodies):
            records = RecordLists()
            headers, _, problems, bad = zip(*(parse_document(body.as_py(), records.add) for body in part))
            columns = [pa.array(headers, FIELDS), records.column(), pa.array(problems, pa.string()), pa.array(bad, pa.int64())]
            yield pa.StructArray.from_arrays(columns, PARSED.names)


# Evaluated once per file: kept out of optimizer rewrites that would copy the
# call into each expression that reads one of its fields.
parse_csv = parse_csv.asNondeterministic()


def is_good_download(http_status: Column, content_type: Column) -> Column:
    return (http_status == 200) & (content_type == "text/csv")


def good_downloads(exports: DataFrame) -> DataFrame:
    """Successful CSV downloads, exact copies once (copies share query and time).

    The copies are brought together by an explicit partitioning on the file
    key, which the de-duplication reuses; its count is chosen for the Python
    parsing that follows, not for the bytes moved.
    """
    good = exports.where(is_good_download(F.col("http_status"), F.col("content_type")))
    return good.repartition(task_slots(exports.sparkSession), *FILE_KEYS).dropDuplicates(FILE_KEYS)


def unique_names(header: Column) -> Column:
    """Header names made unique: blank -> 'Unnamed: i', repeats -> 'name.1', 'name.2'."""
    def rename(name: Column, i: Column) -> Column:
        seen = F.size(F.filter(F.slice(header, 1, i), lambda y: y == name))
        return (
            F.when(name == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(seen > 0, F.concat(name, F.lit("."), seen.cast("string")))
            .otherwise(name)
        )

    return F.transform(header, rename)


def parse_files(files: DataFrame) -> DataFrame:
    """Add parsed columns to a frame of downloads with a ``body`` column.

    Adds ``column_names`` (renamed), ``width``, ``records`` (data records, each
    padded with NULL to the header width), ``overlong`` (some record is wider
    than the header), ``problem`` and ``bad_record``; drops ``body``.
    """
    parsed = files.withColumn("_p", parse_csv(F.col("body"))).drop("body")
    width = F.size(F.coalesce(F.col("_p.header"), F.array().cast("array<string>")))
    padded = F.transform(
        F.col("_p.records"),
        lambda r: F.when(
            F.size(r) < width,
            F.concat(r, F.array_repeat(F.lit(None).cast("string"), width - F.size(r))),
        ).otherwise(r),
    )
    return parsed.select(
        *[c for c in parsed.columns if c != "_p"],
        unique_names(F.col("_p.header")).alias("column_names"),
        width.alias("width"),
        padded.alias("records"),
        F.exists(F.col("_p.records"), lambda r: F.size(r) > width).alias("overlong"),
        F.col("_p.problem").alias("problem"),
        F.col("_p.bad_record").alias("bad_record"),
    )


def parsed_downloads(exports: DataFrame) -> DataFrame:
    """Every good download parsed, one row per file."""
    return parse_files(good_downloads(exports))


def file_rows(files: DataFrame, records: str = "records") -> DataFrame:
    """Explode parsed files into one row per data record (``row_no`` 1-based).

    Files with a record wider than the header yield no rows.
    """
    return files.where(~F.col("overlong")).select(
        *[c for c in files.columns if c not in (records, "overlong")],
        F.posexplode(records).alias("_pos", "row_values"),
    ).withColumn("row_no", (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def read_result_csv(exports: DataFrame) -> DataFrame:
    """One row per data record of every good download, with unique header names."""
    rows = file_rows(parsed_downloads(exports))
    return rows.select("query_id", "downloaded_at", "row_no", "column_names", "row_values")
