"""Lake tables stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that stored SQL texts may read.
LAKE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_lake_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = LAKE_TABLES
) -> None:
    """Expose the lake tables to Spark SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its files (new files are picked up as they land).

    A table stored as a folder is watched as a folder; a table stored as one
    file is watched through its parent folder with a file-name filter.
    """
    from sqlferry.sources import files

    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
