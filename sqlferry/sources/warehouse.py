"""Running a stored SQL text inside a warehouse database reached over JDBC.

The text runs unchanged, in the warehouse's own dialect, as a derived table.
With a numeric partition column and bounds, Spark reads the result in parallel
ranges; the first range also takes NULLs and values below the lower bound and
the last takes values above the upper bound, so every row is read once.  The
text is evaluated once per range, so it must be deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlferry.operators.sql import prepare_sql


def run_warehouse_sql(
    spark: SparkSession,
    text: str,
    url: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    table = f"({prepare_sql(text)}) stored_query"
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
