"""Operators over the log of job launches (one row per run, raw string arguments).

The log is delivered at least once: rows with the same ``run_id`` are copies, so
a run is identified by its ``run_id`` alone.  Arguments are validated with the
same rules the job applies to its command line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlferry.functions import uploads as U
from sqlferry.functions.refs import ref_struct, strip

# Logging levels the job documents for its log_lvl option.
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
DEFAULT_RETRY = 20
DEFAULT_DELAY = 15
DEFAULT_WORK_GROUP = "primary"


def dedupe_job_runs(runs: DataFrame) -> DataFrame:
    """One row per run; repeated deliveries are exact copies, so any copy is kept."""
    return runs.dropDuplicates(["run_id"])


def _non_negative_int(raw: Column, default: int) -> tuple[Column, Column]:
    """(value, ok) for an optional decimal integer option."""
    s = strip(raw)
    parsed = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))
    ok = raw.isNull() | parsed.isNotNull()
    return F.when(raw.isNull(), F.lit(default)).otherwise(parsed), ok


def resolve_job_arguments(runs: DataFrame) -> DataFrame:
    """Validate and complete each run's arguments; ``reason`` names the first failure."""
    runs = dedupe_job_runs(runs)
    sql_ref = ref_struct(F.col("sql_dataset"))
    out_ref = ref_struct(F.col("output_dataset"))
    user = strip(F.col("user_id"))
    target_raw = F.lower(strip(F.col("query_target_location")))
    target = (
        F.when(F.col("query_target_location").isNull(), "lake")
        .when(target_raw.isin("athena", "lake"), "lake")
        .when(target_raw.isin("redshift", "warehouse"), "warehouse")
    )
    role_raw = F.lower(strip(F.col("assume_role")))
    role = F.when(F.col("assume_role").isNull(), "no").when(role_raw.isin("yes", "no"), role_raw)
    retry, retry_ok = _non_negative_int(F.col("query_status_retry"), DEFAULT_RETRY)
    delay, delay_ok = _non_negative_int(F.col("query_status_retry_delay"), DEFAULT_DELAY)
    level_raw = F.upper(strip(F.col("log_lvl")))
    level = F.when(level_raw.isin(*LOG_LEVELS), level_raw).otherwise("INFO")
    work_group = F.coalesce(strip(F.col("work_group")), F.lit(DEFAULT_WORK_GROUP))

    checks = [
        ("bad_sql_dataset", ~F.col("_sql.valid")),
        ("bad_output_dataset", ~F.col("_out.valid")),
        ("blank_user", F.coalesce(F.col("_user") == "", F.lit(True))),
        ("bad_target", F.col("_target").isNull()),
        ("bad_assume_role", F.col("_role").isNull()),
        ("bad_retry", ~F.col("_retry_ok")),
        ("bad_delay", ~F.col("_delay_ok")),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)

    staged = runs.select(
        "run_id",
        sql_ref.alias("_sql"),
        out_ref.alias("_out"),
        user.alias("_user"),
        "read_sql_file_name",
        target.alias("_target"),
        work_group.alias("_work_group"),
        role.alias("_role"),
        retry.alias("_retry"),
        retry_ok.alias("_retry_ok"),
        delay.alias("_delay"),
        delay_ok.alias("_delay_ok"),
        level.alias("_level"),
    )
    return staged.select(
        "run_id",
        F.when(F.col("_user") != "", F.col("_user")).alias("user"),
        F.col("_sql.domain").alias("sql_domain"),
        F.col("_sql.dataset").alias("sql_dataset_name"),
        F.col("read_sql_file_name").alias("file_name"),
        F.col("_out.domain").alias("out_domain"),
        F.col("_out.dataset").alias("out_dataset_name"),
        F.col("_target").alias("target"),
        F.col("_work_group").alias("work_group"),
        F.col("_role").alias("assume_role"),
        F.when(F.col("_retry_ok"), F.col("_retry")).alias("retry"),
        F.when(F.col("_delay_ok"), F.col("_delay")).alias("delay"),
        F.col("_level").alias("log_level"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def requests(runs: DataFrame) -> DataFrame:
    """Distinct runs with a valid SQL dataset reference, as lookup requests."""
    ref = ref_struct(F.col("sql_dataset"))
    return (
        dedupe_job_runs(runs)
        .select(
            "run_id",
            "submitted_at",
            strip(F.col("user_id")).alias("user"),
            ref.alias("_ref"),
            F.col("read_sql_file_name").alias("file_name"),
            strip(F.col("output_dataset")).alias("output_dataset"),
        )
        .where(F.col("_ref.valid"))
        .select(
            "run_id",
            "submitted_at",
            "user",
            F.col("_ref.domain").alias("domain"),
            F.col("_ref.dataset").alias("dataset_name"),
            F.col("_ref.ref").alias("sql_dataset"),
            "file_name",
            "output_dataset",
        )
    )


def stored_names(uploads: DataFrame) -> DataFrame:
    """Per (domain, dataset_name, file_name): upload count, first key and latest change.

    Keys with fewer than three ``/`` parts cannot lie under any dataset prefix.
    """
    key = F.col("object_key")
    parts = F.split(key, "/", -1)
    return (
        uploads.where(F.size(parts) >= 3)
        .select(
            F.get(parts, 0).alias("domain"),
            F.get(parts, 1).alias("dataset_name"),
            U.logical_name(key).alias("file_name"),
            key,
            "last_modified",
        )
        .groupBy("domain", "dataset_name", "file_name")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("object_key").alias("first_key"),
            F.max("last_modified").alias("last_modified"),
        )
    )


_NAME_KEYS = ["domain", "dataset_name", "file_name"]


def resolve_all_requests(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each valid run, the number of matching uploads and the one the job picks.

    Uploads are first reduced to one row per logical name, so the join is an
    equi-join on (domain, dataset, name); a hot name shared by many runs is
    handled by adaptive skew-join splitting, and a small name table is
    broadcast by the planner's size check.
    """
    names = stored_names(uploads)
    joined = requests(runs).join(names, _NAME_KEYS, "left")
    key = F.col("first_key")
    return joined.select(
        "run_id",
        F.coalesce(F.col("uploads"), F.lit(0)).alias("candidates"),
        key.alias("object_key"),
        U.epoch_of(F.get(U.pieces(key), 2)).alias("upload_epoch"),
    )


def find_missing_queries(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Requested (dataset, name) pairs with no stored file, with how many runs asked."""
    missing = requests(runs).join(stored_names(uploads), _NAME_KEYS, "left_anti")
    return missing.groupBy("sql_dataset", "file_name").agg(
        F.count(F.lit(1)).alias("runs"), F.max("submitted_at").alias("last_requested")
    )


def stored_query_usage(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per requested file: runs, users, first and last request, and whether it exists."""
    names = stored_names(uploads).select(*_NAME_KEYS, F.lit(True).alias("_found"))
    usage = requests(runs).groupBy(*_NAME_KEYS, "sql_dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("user").alias("users"),
        F.min("submitted_at").alias("first_requested"),
        F.max("submitted_at").alias("last_requested"),
    )
    return usage.join(names, _NAME_KEYS, "left").select(
        "sql_dataset",
        "file_name",
        "runs",
        "users",
        "first_requested",
        "last_requested",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
    )


def orphan_uploads(runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Stored logical names that no recorded run asks for."""
    key = F.col("object_key")
    named = uploads.select(*U.key_fields(key), "last_modified").where(F.col("file_name") != "")
    per_name = named.groupBy(*_NAME_KEYS).agg(
        F.count(F.lit(1)).alias("versions"), F.max("last_modified").alias("last_modified")
    )
    asked = requests(runs).select(*_NAME_KEYS)
    return per_name.join(asked, _NAME_KEYS, "left_anti")


def rerun_duplicate_appends(runs: DataFrame) -> DataFrame:
    """Groups of two or more runs of the same stored file into the same output."""
    runs = dedupe_job_runs(runs)
    sql_ref = ref_struct(F.col("sql_dataset"))
    out_ref = ref_struct(F.col("output_dataset"))
    return (
        runs.where(sql_ref.valid & out_ref.valid)
        .groupBy(
            strip(F.col("user_id")).alias("user"),
            sql_ref.ref.alias("sql_dataset"),
            F.col("read_sql_file_name").alias("file_name"),
            out_ref.ref.alias("output_dataset"),
        )
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
        .where(F.col("runs") >= 2)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_requesters(runs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per output dataset and month."""
    runs = dedupe_job_runs(runs)
    return runs.groupBy(
        strip(F.col("output_dataset")).alias("output_dataset"),
        F.trunc(utc_date(F.col("submitted_at")), "month").alias("month"),
    ).agg(
        F.approx_count_distinct(strip(F.col("user_id")), relative_sd).alias("users_estimate"),
        F.count(F.lit(1)).alias("runs"),
    )


def top_requested_files(runs: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most requested (dataset, file) pairs, with approximate counts.

    Every task keeps a frequent-items sketch of at most ``tracked`` pairs, and the sketches are
    merged, so memory and traffic do not grow with the number of files.  A count is off by at
    most about ``3.5 / tracked`` of all runs.
    """
    pair = F.struct(strip(F.col("sql_dataset")).alias("sql_dataset"), F.col("read_sql_file_name").alias("file_name"))
    sketch = F.call_function("approx_top_k", F.to_json(pair), F.lit(k), F.lit(tracked))  # takes no structs
    top = dedupe_job_runs(runs).agg(sketch.alias("top")).select(F.inline("top"))
    top = top.select(F.from_json("item", "sql_dataset string, file_name string").alias("pair"), F.col("count").alias("count_estimate"))
    # The ranking window sees at most k rows.
    w = F.row_number().over(Window.orderBy(F.desc("count_estimate"), "pair"))
    return top.select(w.cast("int").alias("rank"), "pair.sql_dataset", "pair.file_name", "count_estimate")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the operators above return; the
# tests run it next to the operators and compare the results.

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _valid_ref_sql(parts: str) -> str:
    return (
        f"(len({parts}) = 2 AND {parts}[1] <> '' AND {parts}[2] <> '' "
        f"AND NOT contains({parts}[1], '/') AND NOT contains({parts}[2], '/') "
        f"AND {parts}[1] NOT IN ('.', '..') AND {parts}[2] NOT IN ('.', '..'))"
    )


UPLOAD_NAMES_CTE = """uploads_named AS (
  SELECT object_key,
         string_split(object_key, '/') AS key_parts,
         string_split(string_split(object_key, '/')[-1], '_') AS pieces
  FROM sql_uploads),
uploads_parsed AS (
  SELECT object_key AS path, key_parts[1] AS domain, key_parts[2] AS dataset_name,
         pieces[1] AS user_id, pieces[2] AS dataset_id,
         CASE WHEN regexp_full_match(pieces[3], '[0-9]{1,18}') THEN CAST(pieces[3] AS BIGINT) END AS upload_epoch,
         CASE WHEN len(pieces) >= 4 THEN array_to_string(pieces[4:], '_') ELSE '' END AS file_name,
         len(key_parts) AS depth
  FROM uploads_named)"""

REQUESTS_CTE = f"""runs_once AS (SELECT DISTINCT * FROM job_runs),
runs_refs AS (
  SELECT *, string_split({_TRIM.format(c='sql_dataset')}, ':') AS sql_parts,
         {_TRIM.format(c='user_id')} AS user_trim,
         {_TRIM.format(c='output_dataset')} AS out_trim
  FROM runs_once),
valid_requests AS (
  SELECT run_id, submitted_at, user_trim AS "user", sql_parts[1] AS domain, sql_parts[2] AS dataset_name,
         sql_parts[1] || ':' || sql_parts[2] AS sql_dataset, read_sql_file_name AS file_name, out_trim
  FROM runs_refs WHERE {_valid_ref_sql('sql_parts')})"""

DEDUPE_JOB_RUNS_SQL = "SELECT DISTINCT * FROM job_runs"

RESOLVE_ALL_REQUESTS_SQL = f"""WITH {UPLOAD_NAMES_CTE}, {REQUESTS_CTE},
picked AS (
  SELECT q.run_id, count(u.path) AS candidates, min(u.path) AS object_key
  FROM valid_requests q LEFT JOIN uploads_parsed u
    ON starts_with(u.path, q.domain || '/' || q.dataset_name || '/') AND u.file_name = q.file_name
  GROUP BY q.run_id)
SELECT run_id, candidates, object_key,
  CASE WHEN regexp_full_match(string_split(string_split(object_key, '/')[-1], '_')[3], '[0-9]{{1,18}}')
       THEN CAST(string_split(string_split(object_key, '/')[-1], '_')[3] AS BIGINT) END AS upload_epoch
FROM picked"""

FIND_MISSING_QUERIES_SQL = f"""WITH {UPLOAD_NAMES_CTE}, {REQUESTS_CTE}
SELECT q.sql_dataset, q.file_name, count(*) AS runs, max(q.submitted_at) AS last_requested
FROM valid_requests q
WHERE NOT EXISTS (SELECT 1 FROM uploads_parsed u
                  WHERE starts_with(u.path, q.domain || '/' || q.dataset_name || '/') AND u.file_name = q.file_name)
GROUP BY q.sql_dataset, q.file_name"""

STORED_QUERY_USAGE_SQL = f"""WITH {UPLOAD_NAMES_CTE}, {REQUESTS_CTE}
SELECT q.sql_dataset, q.file_name, count(*) AS runs, count(DISTINCT q."user") AS users,
       min(q.submitted_at) AS first_requested, max(q.submitted_at) AS last_requested,
       bool_or(EXISTS (SELECT 1 FROM uploads_parsed u
                       WHERE starts_with(u.path, q.domain || '/' || q.dataset_name || '/') AND u.file_name = q.file_name)) AS found
FROM valid_requests q
GROUP BY q.sql_dataset, q.file_name"""

ORPHAN_UPLOADS_SQL = f"""WITH {UPLOAD_NAMES_CTE}, {REQUESTS_CTE}
SELECT domain, dataset_name, file_name, count(*) AS versions, max(s.last_modified) AS last_modified
FROM uploads_parsed u JOIN sql_uploads s ON s.object_key = u.path
WHERE file_name <> ''
  AND NOT EXISTS (SELECT 1 FROM valid_requests q
                  WHERE q.domain = u.domain AND q.dataset_name = u.dataset_name AND q.file_name = u.file_name)
GROUP BY domain, dataset_name, file_name"""

RERUN_DUPLICATE_APPENDS_SQL = f"""WITH {REQUESTS_CTE},
both_valid AS (
  SELECT *, string_split(out_trim, ':') AS out_parts FROM valid_requests)
SELECT "user", sql_dataset, file_name, out_trim AS output_dataset, count(*) AS runs,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM both_valid WHERE {_valid_ref_sql('out_parts')}
GROUP BY "user", sql_dataset, file_name, out_trim
HAVING count(*) >= 2"""

RESOLVE_JOB_ARGUMENTS_SQL = f"""WITH runs_once AS (SELECT DISTINCT * FROM job_runs),
a AS (
  SELECT run_id, read_sql_file_name,
    string_split({_TRIM.format(c='sql_dataset')}, ':') AS sp,
    string_split({_TRIM.format(c='output_dataset')}, ':') AS op,
    {_TRIM.format(c='user_id')} AS u,
    lower({_TRIM.format(c='query_target_location')}) AS t, query_target_location IS NULL AS t_null,
    {_TRIM.format(c='work_group')} AS wg,
    lower({_TRIM.format(c='assume_role')}) AS ar, assume_role IS NULL AS ar_null,
    {_TRIM.format(c='query_status_retry')} AS rt, query_status_retry IS NULL AS rt_null,
    {_TRIM.format(c='query_status_retry_delay')} AS dl, query_status_retry_delay IS NULL AS dl_null,
    upper({_TRIM.format(c='log_lvl')}) AS lv
  FROM runs_once),
b AS (
  SELECT *, {_valid_ref_sql('sp')} AS sql_ok, {_valid_ref_sql('op')} AS out_ok,
    coalesce(u <> '', false) AS user_ok,
    CASE WHEN t_null OR t IN ('athena', 'lake') THEN 'lake' WHEN t IN ('redshift', 'warehouse') THEN 'warehouse' END AS target,
    CASE WHEN ar_null THEN 'no' WHEN ar IN ('yes', 'no') THEN ar END AS role,
    CASE WHEN rt_null THEN 20 WHEN regexp_full_match(rt, '[0-9]+') THEN TRY_CAST(rt AS INTEGER) END AS retry,
    CASE WHEN dl_null THEN 15 WHEN regexp_full_match(dl, '[0-9]+') THEN TRY_CAST(dl AS INTEGER) END AS delay
  FROM a),
c AS (
  SELECT *, CASE WHEN NOT sql_ok THEN 'bad_sql_dataset' WHEN NOT out_ok THEN 'bad_output_dataset'
    WHEN NOT user_ok THEN 'blank_user' WHEN target IS NULL THEN 'bad_target'
    WHEN role IS NULL THEN 'bad_assume_role' WHEN retry IS NULL THEN 'bad_retry'
    WHEN delay IS NULL THEN 'bad_delay' END AS reason
  FROM b)
SELECT run_id, CASE WHEN user_ok THEN u END AS "user",
  CASE WHEN sql_ok THEN sp[1] END AS sql_domain, CASE WHEN sql_ok THEN sp[2] END AS sql_dataset_name,
  read_sql_file_name AS file_name,
  CASE WHEN out_ok THEN op[1] END AS out_domain, CASE WHEN out_ok THEN op[2] END AS out_dataset_name,
  target, coalesce(wg, 'primary') AS work_group, role AS assume_role, retry, delay,
  CASE WHEN lv IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL') THEN lv ELSE 'INFO' END AS log_level,
  reason IS NULL AS valid, reason
FROM c"""
