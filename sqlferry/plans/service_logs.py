"""Jobs over the query service's status log and the downloaded results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlferry.operators import polls as P, results as X
from sqlferry.operators import concurrency
from sqlferry.plans.catalog import quarantine
from sqlferry.sources import result_files
from sqlferry.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def latest_query_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_query_status(_t(spark, tables_dir, "query_polls"))


def query_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How crowded each query's target was while it ran, over the current and the archived log."""
    log = _t(spark, tables_dir, "query_polls").unionByName(_t(spark, tables_dir, "archived_polls"))
    return concurrency.query_concurrency(log)


def query_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.query_durations(_t(spark, tables_dir, "query_polls"))


def timed_out_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.timed_out_queries(_t(spark, tables_dir, "query_polls"))


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.failure_reasons(_t(spark, tables_dir, "query_polls"))


def reconcile_runs_and_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reconcile_runs_and_queries(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "query_polls"))


def retry_budget_exhaustion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.retry_budget_exhaustion(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "query_polls"))


def slowest_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.slowest_queries(_t(spark, tables_dir, "query_polls"), _t(spark, tables_dir, "job_runs"))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.user_activity_summary(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "query_polls"))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_duration_percentiles(_t(spark, tables_dir, "query_polls"))


def read_result_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_files.read_result_csv(_t(spark, tables_dir, "result_exports"))


def normalize_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.normalize_null_tokens(read_result_csv(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.infer_column_types(_t(spark, tables_dir, "result_exports"))


def legacy_infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.legacy_infer_column_types(_t(spark, tables_dir, "result_exports"))


def legacy_stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.legacy_stringify_columns(_t(spark, tables_dir, "result_exports"))


def legacy_output_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.legacy_output_differences(_t(spark, tables_dir, "result_exports"))


def export_error_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = X.export_error_pages(_t(spark, tables_dir, "result_exports"))
    return spark.read.parquet(quarantine(pages, spark, "export-error-pages"))


def malformed_result_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.malformed_result_csv(_t(spark, tables_dir, "result_exports"))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.daily_load_volume(_t(spark, tables_dir, "result_exports"), _t(spark, tables_dir, "job_runs"))


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.dataset_freshness(
        _t(spark, tables_dir, "datasets"), _t(spark, tables_dir, "result_exports"), _t(spark, tables_dir, "job_runs")
    )


def result_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.result_schema_drift(_t(spark, tables_dir, "result_exports"), _t(spark, tables_dir, "job_runs"))


def result_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.result_column_profile(_t(spark, tables_dir, "result_exports"), _t(spark, tables_dir, "job_runs"))


def empty_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.empty_results(_t(spark, tables_dir, "result_exports"), _t(spark, tables_dir, "job_runs"))
