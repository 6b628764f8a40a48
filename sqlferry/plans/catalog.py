"""Jobs over the stored-file listing, the run log and the grants registry.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame.  Jobs that must set bad rows aside write
them to a quarantine table under the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sqlferry.operators import access, runs as R, suggestions, text_diffs, uploads as U
from sqlferry.operators.as_of import texts_at_run_time
from sqlferry.session import new_work_dir
from sqlferry.sources.tables import read_table

# Dataset listed by the listing job and looked up by the single-file fetch.
DEFAULT_SQL_DATASET = "sqlstore:queries"
DEFAULT_FILE_NAME = "daily_events.sql"
# Point in time at which grants are resolved: the end of the recorded period.
ACCESS_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def quarantine(df: DataFrame, spark: SparkSession, label: str) -> str:
    """Write rows that were set aside to a new Parquet table; return its path."""
    path = new_work_dir(spark, f"quarantine-{label}")
    df.write.parquet(path)
    return path


def parse_upload_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.parse_upload_names(_t(spark, tables_dir, "sql_uploads"))


def list_dataset_files(spark: SparkSession, tables_dir: str, ref: str = DEFAULT_SQL_DATASET) -> DataFrame:
    return U.list_dataset_files(_t(spark, tables_dir, "sql_uploads"), ref)


def read_stored_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.read_stored_queries(_t(spark, tables_dir, "sql_uploads"))


def find_stored_query(
    spark: SparkSession, tables_dir: str, ref: str = DEFAULT_SQL_DATASET, file_name: str = DEFAULT_FILE_NAME
) -> DataFrame:
    return U.find_stored_query(_t(spark, tables_dir, "sql_uploads"), ref, file_name)


def latest_stored_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.latest_stored_query(_t(spark, tables_dir, "sql_uploads"))


def stored_query_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.stored_query_versions(_t(spark, tables_dir, "sql_uploads"))


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = U.validate_uploads(_t(spark, tables_dir, "sql_uploads"), _t(spark, tables_dir, "platform_users"))
    return spark.read.parquet(quarantine(bad, spark, "uploads"))


def dedupe_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedupe_job_runs(_t(spark, tables_dir, "job_runs"))


def resolve_job_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = R.resolve_job_arguments(_t(spark, tables_dir, "job_runs"))
    quarantine(resolved.where("NOT valid"), spark, "job-arguments")
    return resolved


def resolve_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_all_requests(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def audit_run_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored text every run read, and whether a newer version was already there."""
    return texts_at_run_time(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def find_missing_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.find_missing_queries(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def suggest_stored_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest stored names for every requested file that does not exist."""
    return suggestions.suggest_stored_names(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def stored_query_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that every new version of a stored query added and removed."""
    return text_diffs.stored_query_diffs(_t(spark, tables_dir, "sql_uploads"))


def stored_query_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stored_query_usage(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def orphan_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.orphan_uploads(_t(spark, tables_dir, "job_runs"), _t(spark, tables_dir, "sql_uploads"))


def rerun_duplicate_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rerun_duplicate_appends(_t(spark, tables_dir, "job_runs"))


def approx_distinct_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_requesters(_t(spark, tables_dir, "job_runs"))


def approx_top_requested_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_requested_files(_t(spark, tables_dir, "job_runs"))


def effective_access(spark: SparkSession, tables_dir: str, at: datetime = ACCESS_AS_OF) -> DataFrame:
    return access.effective_access(_t(spark, tables_dir, "dataset_grants"), at)


def write_access_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.write_access_violations(
        _t(spark, tables_dir, "job_runs"),
        _t(spark, tables_dir, "datasets"),
        _t(spark, tables_dir, "dataset_grants"),
        _t(spark, tables_dir, "platform_users"),
    )
