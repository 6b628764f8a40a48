"""The stored-query load job: find a stored SQL file, run it, land its result.

:func:`run_stored_query` is the job with explicit arguments.  It validates both
dataset references, brings only the one picked SQL text to the driver, runs it
as a Spark SQL query over the session's lake tables (or inside a warehouse over
JDBC), turns every column into text in the query's last stage, and appends the
rows to the output dataset (or replaces it), writing nothing for an empty
result.  The result itself never passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sqlferry.functions.refs import parse_dataset_ref
from sqlferry.operators import datasets as D
from sqlferry.operators.convert import legacy_stringify, stringify_columns
from sqlferry.operators.sql import run_sql
from sqlferry.operators.uploads import fetch_sql_text
from sqlferry.sources.warehouse import run_warehouse_sql


@dataclass(frozen=True)
class Warehouse:
    """Connection and optional parallel-read settings for the warehouse target."""

    url: str
    properties: dict | None = None
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None


def run_stored_query(
    spark: SparkSession,
    uploads: DataFrame,
    sql_dataset: str,
    file_name: str,
    output_root: str,
    output_dataset: str,
    user: str,
    warehouse: Warehouse | None = None,
    full_reload: bool = False,
    legacy: bool = False,
    pick: str = "first",
    **write_options,
) -> D.RunResult:
    """Look up, run, stringify and write one stored query.

    ``pick`` chooses among uploads of the same name: the first in key order or the latest.
    With ``preview_rows=n`` the outcome carries the first rows written.
    Raises ``InvalidDatasetRef`` for a malformed reference, ``QueryNotFound`` when
    the file is missing or blank, ``NotUtf8`` when it does not decode, and
    Spark's own exception when the query or the write fails.
    """
    parse_dataset_ref(sql_dataset)
    parse_dataset_ref(output_dataset)
    _, text = fetch_sql_text(uploads, sql_dataset, file_name, pick)
    if warehouse is None:
        result = run_sql(spark, text)
    else:
        result = run_warehouse_sql(
            spark,
            text,
            warehouse.url,
            warehouse.properties,
            warehouse.partition_column,
            warehouse.lower_bound,
            warehouse.upper_bound,
            warehouse.num_partitions,
        )
    table = legacy_stringify(result) if legacy else stringify_columns(result)
    write = D.reload_dataset if full_reload else D.append_dataset
    return write(spark, table, output_root, output_dataset, user, **write_options)
