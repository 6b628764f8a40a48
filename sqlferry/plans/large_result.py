"""Loading one huge downloaded result file into an output dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.operators.convert import legacy_stringify
from sqlferry.operators.datasets import append_dataset
from sqlferry.session import materialize
from sqlferry.sources.large_csv import RANGE_BYTES, read_records
from sqlferry.sources.result_files import unique_names

ROWS_SCHEMA = "row_no bigint, column_names array<string>, row_values array<string>"


def load_large_result(spark: SparkSession, path: str, root: str, ref: str, user: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Append the CSV file ``path`` to the dataset ``ref`` under ``root``; return its rows.

    Names, missing values, types and text follow the rules for smaller downloads, each column being typed
    over the whole file.  A file without data rows, or with a record wider than its header, writes nothing.
    """
    records = materialize(read_records(spark, path, range_bytes), "large-result")
    header = records.where("record = 1").select(unique_names(F.col("fields")).alias("names")).first()
    width = len(header.names) if header else 0
    data = records.where("record > 1")
    if not width or not data.where(F.size("fields") > width).isEmpty():
        return spark.createDataFrame([], ROWS_SCHEMA)
    # Columns go by position, as any name may occur in the file.
    columns = [F.get("fields", F.lit(i)).alias(f"c{i}") for i in range(width)]
    texts = materialize(legacy_stringify(data.select((F.col("record") - 1).alias("row_no"), *columns)), "large-result-text")
    append_dataset(spark, texts.drop("row_no").toDF(*header.names), root, ref, user)
    names = F.array(*[F.lit(n) for n in header.names])
    return texts.select(F.col("row_no").cast("long"), names.alias("column_names"), F.array(*[f"c{i}" for i in range(width)]).alias("row_values"))
