"""Operators over downloaded query results (the export log).

A *file* is one download, keyed by ``(query_id, downloaded_at)``.  Files are
parsed once into arrays (see :mod:`sqlferry.sources.result_files`); typing a
file is a projection of its row, and rows are produced by one explode, so the
only shuffles are the de-duplication of copies and the keyed joins to runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlferry.session import materialize, task_slots
from sqlferry.functions import inference as I
from sqlferry.functions.refs import ref_struct, strip
from sqlferry.operators.runs import dedupe_job_runs, utc_date
from sqlferry.sources import result_files as R

KEYS = R.FILE_KEYS


# ---------------------------------------------------------------- row level


def normalize_null_tokens(rows: DataFrame) -> DataFrame:
    """Replace missing-value markers in ``row_values`` with NULL (idempotent)."""
    return rows.withColumn("row_values", I.normalize_values(F.col("row_values")))


def _normalized_files(exports: DataFrame) -> DataFrame:
    files = R.parsed_downloads(exports)
    return files.withColumn(
        "records", F.transform(F.col("records"), I.normalize_values)
    )


def _typed(files: DataFrame, rule, name: str) -> DataFrame:
    return files.withColumn(name, I.per_column(F.col("records"), F.col("width"), rule))


def _column_rows(files: DataFrame, types_col: str) -> DataFrame:
    """One row per file and column position from per-file arrays."""
    with_counts = files.withColumn("_nulls", I.null_counts(F.col("records"), F.col("width")))
    zipped = F.arrays_zip(
        F.col("column_names").alias("name"), F.col(types_col).alias("kind"), F.col("_nulls").alias("nulls")
    )
    return with_counts.select(
        "query_id", "downloaded_at", F.posexplode(zipped).alias("_j", "_c")
    ).select(
        "query_id",
        "downloaded_at",
        (F.col("_j") + 1).cast("int").alias("column_no"),
        F.col("_c.name").alias("column_name"),
        F.col("_c.kind").alias("inferred_type"),
        F.col("_c.nulls").alias("null_count"),
    )


def _drop_overlong(files: DataFrame) -> DataFrame:
    # A file with a record wider than its header yields no rows, so its
    # columns are typed as having no values.
    return files.withColumn(
        "records",
        F.when(F.col("overlong"), F.array().cast("array<array<string>>")).otherwise(F.col("records")),
    )


def infer_column_types(exports: DataFrame) -> DataFrame:
    """Default type of every column of every good download."""
    files = _drop_overlong(_normalized_files(exports))
    return _column_rows(_typed(files, I.default_type, "_types"), "_types")


def legacy_infer_column_types(exports: DataFrame) -> DataFrame:
    """Type of every column as the legacy CSV loader assigned it."""
    files = _drop_overlong(_normalized_files(exports))
    return _column_rows(_typed(files, I.legacy_type, "_types"), "_types")


def _legacy_rows(files: DataFrame, rendered: bool = False) -> DataFrame:
    """Rows of normalized files with legacy text, keeping all file columns.

    ``rendered`` says the files already carry ``legacy_records``.
    """
    rendered = (files if rendered else render_legacy_files(files)).where(~F.col("overlong"))
    keep = [c for c in rendered.columns if c not in ("records", "legacy_records", "overlong")]
    rows = rendered.select(
        *keep, "records", F.posexplode("legacy_records").alias("_pos", "legacy_values")
    )
    return rows.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        F.get(F.col("records"), F.col("_pos")).alias("row_values"),
        "legacy_values",
    )


def render_legacy_files(files: DataFrame) -> DataFrame:
    """Add legacy types and the file's records rendered as legacy text."""
    typed = _typed(files, I.legacy_type, "_legacy_types")
    return typed.withColumn(
        "legacy_records", I.legacy_records_text(F.col("records"), F.col("_legacy_types"))
    )


def _materialized(files: DataFrame) -> DataFrame:
    """Parsed files written under the checkpoint folder, so the text-rendering step
    runs on stored arrays and parsing is never repeated."""
    return materialize(files, "parsed-results")


def legacy_stringify_columns(exports: DataFrame) -> DataFrame:
    """Every parsed value rendered as the legacy loader-then-convert path wrote it."""
    rows = _legacy_rows(_materialized(_normalized_files(exports)))
    return rows.select(
        "query_id", "downloaded_at", "row_no", "column_names", F.col("legacy_values").alias("row_values")
    )


def legacy_output_differences(exports: DataFrame) -> DataFrame:
    """Cells whose legacy text differs from the default typed text."""
    files = _typed(_materialized(_normalized_files(exports)), I.default_type, "_default_types")
    rows = _legacy_rows(files)
    cells = F.arrays_zip(
        F.col("column_names").alias("name"),
        F.col("legacy_values").alias("legacy"),
        F.zip_with(F.col("row_values"), F.col("_default_types"), I.default_text).alias("default"),
    )
    return (
        rows.select("query_id", "downloaded_at", "row_no", F.posexplode(cells).alias("_j", "_c"))
        .where(~F.col("_c.legacy").eqNullSafe(F.col("_c.default")))
        .select(
            "query_id",
            "downloaded_at",
            "row_no",
            (F.col("_j") + 1).cast("int").alias("column_no"),
            F.col("_c.name").alias("column_name"),
            F.col("_c.legacy").alias("legacy_value"),
            F.col("_c.default").alias("default_value"),
        )
    )


# ---------------------------------------------------------------- file level


def export_error_pages(exports: DataFrame) -> DataFrame:
    """Downloads that are not result data, and whether their query has a good copy."""
    distinct = exports.dropDuplicates(KEYS)
    good = R.is_good_download(F.col("http_status"), F.col("content_type"))
    has_good = (
        distinct.where(good).select("query_id").distinct().withColumn("has_good_copy", F.lit(True))
    )
    reason = F.when(F.col("http_status") != 200, "http_error").otherwise("not_csv")
    return (
        distinct.where(~good)
        .select("query_id", "downloaded_at", "http_status", "content_type", reason.alias("reason"))
        .join(has_good, "query_id", "left")
        .select(
            "query_id",
            "downloaded_at",
            "http_status",
            "content_type",
            "reason",
            F.coalesce(F.col("has_good_copy"), F.lit(False)).alias("has_good_copy"),
        )
    )


def malformed_result_csv(exports: DataFrame) -> DataFrame:
    """Good downloads that do not parse as well-formed CSV against their own header."""
    return (
        R.parsed_downloads(exports)
        .where(F.col("problem").isNotNull())
        .select("query_id", "downloaded_at", "problem", "bad_record")
    )


def latest_download_keys(exports: DataFrame) -> DataFrame:
    """Per query, the key and run of its latest successful CSV download (no bodies)."""
    good = exports.where(R.is_good_download(F.col("http_status"), F.col("content_type")))
    latest = F.max(F.struct("downloaded_at", "run_id"))
    return good.groupBy("query_id").agg(latest.alias("_k")).select(
        "query_id", F.col("_k.downloaded_at").alias("downloaded_at"), F.col("_k.run_id").alias("run_id")
    )


def with_bodies(exports: DataFrame, keys: DataFrame) -> DataFrame:
    """Attach each key's body, one copy per key.

    Bodies cross the network once: after the join with the keys they are
    partitioned on (query_id, downloaded_at), which the removal of copies
    reuses; the partition count suits the Python parsing that follows.
    """
    bodies = exports.where(R.is_good_download(F.col("http_status"), F.col("content_type"))).select(
        "query_id", "downloaded_at", "body"
    )
    joined = keys.join(bodies, KEYS)
    return joined.repartition(task_slots(exports.sparkSession), *KEYS).dropDuplicates(KEYS)


def latest_good_downloads(exports: DataFrame) -> DataFrame:
    """Per query, the latest successful CSV download (copies are identical)."""
    return with_bodies(exports, latest_download_keys(exports))


def run_targets(runs: DataFrame) -> DataFrame:
    """Per run: the trimmed output reference (valid ones only) and trimmed user."""
    ref = ref_struct(F.col("output_dataset"))
    return (
        dedupe_job_runs(runs)
        .select("run_id", ref.alias("_ref"), strip(F.col("user_id")).alias("user"))
        .where(F.col("_ref.valid"))
        .select(
            "run_id",
            F.col("_ref.ref").alias("output_dataset"),
            F.col("_ref.domain").alias("out_domain"),
            F.col("_ref.dataset").alias("out_dataset_name"),
            "user",
        )
    )


def landed_files(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """The file each query lands, with its run's target, parsed and normalized.

    Only keys travel to the join with runs; a body is fetched and parsed once,
    after it is known to land.
    """
    keys = latest_download_keys(exports).join(run_targets(runs), "run_id")
    parsed = R.parse_files(with_bodies(exports, keys))
    return parsed.withColumn("records", F.transform(F.col("records"), I.normalize_values))


def land_rows(files: DataFrame, rendered: bool = False) -> DataFrame:
    """Legacy-rendered rows of landed files (header-only files give none)."""
    rows = _legacy_rows(files, rendered)
    return rows.select(
        "run_id",
        "query_id",
        "output_dataset",
        "out_domain",
        "out_dataset_name",
        "user",
        "row_no",
        "column_names",
        F.col("legacy_values").alias("row_values"),
    )


LANDED_COLUMNS = ["run_id", "query_id", "output_dataset", "row_no", "column_names", "row_values"]


def land_exported_results(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows each successful query lands in its run's output dataset, as legacy text."""
    return land_rows(landed_files(exports, runs)).select(*LANDED_COLUMNS)


def _file_sizes(files: DataFrame) -> DataFrame:
    rows = F.when(F.col("overlong"), F.lit(0)).otherwise(F.size("records"))
    return files.withColumn("data_rows", rows.cast("bigint"))


def daily_load_volume(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Files and rows landed per output dataset per UTC day."""
    files = _file_sizes(landed_files(exports, runs))
    return files.groupBy(utc_date(F.col("downloaded_at")).alias("day"), "output_dataset").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_rows").alias("rows")
    )


def dataset_freshness(datasets: DataFrame, exports: DataFrame, runs: DataFrame) -> DataFrame:
    """When each registered output dataset last received rows."""
    files = _file_sizes(landed_files(exports, runs)).where(F.col("data_rows") > 0)
    landings = files.groupBy("output_dataset").agg(
        F.max("downloaded_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("landings"),
        F.sum("data_rows").alias("rows"),
    )
    outputs = datasets.where(F.col("dataset_type") == "output").select(
        F.concat_ws(":", "domain", "dataset_name").alias("output_dataset")
    )
    return outputs.join(landings, "output_dataset", "left").select(
        "output_dataset",
        "last_landed_at",
        F.coalesce(F.col("landings"), F.lit(0)).alias("landings"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def result_schema_drift(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed files whose column list differs from the previous file of the same dataset.

    The previous file is found per (dataset, UTC day) with a window, so a busy
    dataset is split across days instead of landing in one task; the first file
    of each day is then compared with the last file of the dataset's previous
    day through a small per-day summary.
    """
    files = landed_files(exports, runs).select(
        "output_dataset",
        "downloaded_at",
        "query_id",
        "column_names",
        utc_date(F.col("downloaded_at")).alias("_day"),
    )
    order = ["downloaded_at", "query_id"]
    in_day = Window.partitionBy("output_dataset", "_day").orderBy(*order)
    with_prev = files.withColumn("_prev", F.lag("column_names").over(in_day))
    day_last = files.groupBy("output_dataset", "_day").agg(
        F.max(F.struct(*order, "column_names")).alias("_last")
    )
    # One row per (dataset, day): small, and the window runs over days only.
    by_day = Window.partitionBy("output_dataset").orderBy("_day")
    prev_day = day_last.select(
        "output_dataset", "_day", F.lag("_last.column_names").over(by_day).alias("_prev_day_columns")
    )
    joined = with_prev.join(prev_day, ["output_dataset", "_day"], "left")
    # Only the first file of a day takes its predecessor from the previous day.
    first_in_day = F.row_number().over(in_day) == 1
    prev_cols = F.when(first_in_day, F.col("_prev_day_columns")).otherwise(F.col("_prev"))
    return (
        joined.withColumn("_pc", prev_cols)
        .where(F.col("_pc").isNotNull() & (F.col("_pc") != F.col("column_names")))
        .select(
            "output_dataset",
            "downloaded_at",
            "query_id",
            F.col("_pc").alias("previous_columns"),
            F.col("column_names").alias("columns"),
        )
    )


def result_column_profile(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Per output dataset and column: files, values, missing values and types seen."""
    files = landed_files(exports, runs).where(~F.col("overlong") & (F.size("records") > 0))
    typed = _typed(files, I.default_type, "_types").withColumn(
        "_nulls", I.null_counts(F.col("records"), F.col("width"))
    )
    cols = F.arrays_zip(
        F.col("column_names").alias("name"), F.col("_types").alias("kind"), F.col("_nulls").alias("nulls")
    )
    per_col = typed.select(
        "output_dataset", F.size("records").alias("_rows"), F.explode(cols).alias("_c")
    )
    return per_col.groupBy("output_dataset", F.col("_c.name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("_rows") - F.col("_c.nulls")).alias("values"),
        F.sum("_c.nulls").alias("nulls"),
        F.array_sort(F.collect_set("_c.kind")).alias("types"),
    )


def empty_results(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Successful queries whose latest download has a header and no data record."""
    files = R.parse_files(latest_good_downloads(exports))
    empty = files.where(F.col("column_names").isNotNull() & (F.size("records") == 0))
    outs = dedupe_job_runs(runs).select("run_id", strip(F.col("output_dataset")).alias("output_dataset"))
    return empty.join(outs, "run_id", "left").select(
        "query_id", "run_id", "output_dataset", F.col("column_names").alias("header")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the file-level checks return.

EXPORT_ERROR_PAGES_SQL = """WITH e AS (SELECT DISTINCT query_id, downloaded_at, http_status, content_type FROM result_exports),
good AS (SELECT DISTINCT query_id FROM e WHERE http_status = 200 AND content_type = 'text/csv')
SELECT query_id, downloaded_at, http_status, content_type,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'not_csv' END AS reason,
       query_id IN (SELECT query_id FROM good) AS has_good_copy
FROM e WHERE NOT (http_status = 200 AND content_type = 'text/csv')"""
