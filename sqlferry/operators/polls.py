"""Operators over the query service's status log (one row per status poll).

The log is delivered at least once and out of order: rows equal in
``(query_id, poll_no)`` are copies and ``received_at`` may be hours late.  Every
operator here starts from :func:`query_summary`, a single keyed aggregation
per query whose state is bounded by the number of polls of one query, so copies
and arrival order cannot change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sqlferry.functions.refs import strip
from sqlferry.operators.runs import RESOLVE_JOB_ARGUMENTS_SQL, dedupe_job_runs, resolve_job_arguments

END_STATES = ("SUCCEEDED", "FAILED", "CANCELLED")
WAITING_STATES = ("RUNNING", "QUEUED")
# Seconds the job always waits before it starts retrying.
FIRST_WAIT_S = 20


def _ok(c: str = "http_status") -> Column:
    return F.col(c) == 200


def query_summary(polls: DataFrame) -> DataFrame:
    """Per query: identity, final (largest 200) poll, first poll and poll counts."""
    final = F.max(
        F.when(
            _ok(),
            F.struct(
                F.col("poll_no").alias("poll_no"),
                F.col("query_status").alias("status"),
                F.col("polled_at").alias("polled_at"),
                F.col("scanned_bytes").alias("scanned_bytes"),
                F.col("message").alias("message"),
            ),
        )
    )
    first = F.min(F.struct(F.col("poll_no").alias("poll_no"), F.col("polled_at").alias("polled_at")))
    return polls.groupBy("query_id").agg(
        F.max("run_id").alias("run_id"),
        F.max("user_id").alias("user_id"),
        F.max("target").alias("target"),
        final.alias("final"),
        first.alias("first"),
        F.size(F.collect_set("poll_no")).cast("bigint").alias("polls"),
        F.size(F.collect_set(F.when(~_ok(), F.col("poll_no")))).cast("bigint").alias("http_errors"),
        F.size(F.collect_set(F.when(_ok(), F.col("poll_no")))).cast("bigint").alias("ok_polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def latest_query_status(polls: DataFrame) -> DataFrame:
    """One final status per query despite repeated and late rows."""
    return query_summary(polls).select(
        "query_id",
        "run_id",
        "user_id",
        "target",
        F.col("final.status").alias("final_status"),
        F.col("final.poll_no").alias("final_poll_no"),
        "polls",
        "http_errors",
        "first_polled_at",
        "last_polled_at",
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def _elapsed() -> Column:
    return _seconds_between(F.col("first.polled_at"), F.col("final.polled_at"))


def query_durations(polls: DataFrame) -> DataFrame:
    """Observed run time of every query that reached an end state."""
    return (
        query_summary(polls)
        .where(F.col("final.status").isin(*END_STATES))
        .select(
            "query_id",
            "user_id",
            "target",
            F.col("final.status").alias("final_status"),
            _elapsed().alias("duration_s"),
            F.col("final.scanned_bytes").alias("scanned_bytes"),
        )
    )


def timed_out_queries(polls: DataFrame) -> DataFrame:
    """Queries still queued or running when the job stopped polling."""
    return (
        query_summary(polls)
        .where(F.col("final.status").isin(*WAITING_STATES))
        .select(
            "query_id",
            "run_id",
            "user_id",
            F.col("final.status").alias("final_status"),
            F.col("ok_polls").alias("polls"),
            _elapsed().alias("waited_s"),
        )
    )


def error_class(message: Column) -> Column:
    """Upper-case code before the first ':' of an error message, else 'OTHER'."""
    head = F.substring_index(message, ":", 1)
    return F.when(
        message.contains(":") & head.rlike(r"^[A-Z0-9_]+\z"), head
    ).otherwise(F.lit("OTHER"))


def failure_reasons(polls: DataFrame) -> DataFrame:
    """Failed queries grouped by error class."""
    failed = query_summary(polls).where(F.col("final.status") == "FAILED")
    return failed.groupBy(error_class(F.col("final.message")).alias("error_class")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_distinct("user_id").alias("users"),
        F.min("final.polled_at").alias("first_seen"),
        F.max("final.polled_at").alias("last_seen"),
    )


def reconcile_runs_and_queries(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Runs without a query, queries without a run, and runs with several queries."""
    run_times = dedupe_job_runs(runs).select("run_id", "submitted_at")
    pairs = polls.select("query_id", "run_id").distinct()
    no_query = run_times.join(pairs, "run_id", "left_anti").select(
        F.lit("no_query").alias("kind"), "run_id", F.lit(None).cast("string").alias("query_id"), "submitted_at"
    )
    unknown = pairs.join(run_times, "run_id", "left_anti").select(
        F.lit("unknown_run").alias("kind"), "run_id", "query_id", F.lit(None).cast("timestamp").alias("submitted_at")
    )
    per_run = Window.partitionBy("run_id")
    multiple = (
        pairs.withColumn("_n", F.count(F.lit(1)).over(per_run))
        .where(F.col("_n") > 1)
        .join(run_times, "run_id", "left")
        .select(F.lit("multiple_queries").alias("kind"), "run_id", "query_id", "submitted_at")
    )
    return no_query.unionByName(unknown).unionByName(multiple)


def retry_budget_exhaustion(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """How often queries outlasted each (retry, delay) polling budget."""
    budgets = (
        resolve_job_arguments(runs)
        .where(F.col("retry").isNotNull() & F.col("delay").isNotNull())
        .select("run_id", "retry", "delay")
    )
    summary = query_summary(polls).select("query_id", "run_id", F.col("final.status").alias("status"))
    return (
        summary.join(budgets, "run_id")
        .groupBy("retry", "delay")
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.count(F.when(F.col("status").isin(*WAITING_STATES), 1)).alias("gave_up"),
            F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
        )
        .select(
            "retry",
            "delay",
            (F.lit(FIRST_WAIT_S) + F.col("retry").cast("bigint") * F.col("delay")).try_cast("int").alias("budget_s"),
            "queries",
            "gave_up",
            "failed",
            (F.col("gave_up") / F.col("queries")).alias("give_up_rate"),
        )
    )


def slowest_queries(polls: DataFrame, runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest finished queries, with user and stored file name."""
    durations = query_summary(polls).where(F.col("final.status").isin(*END_STATES)).select(
        "query_id", "run_id", "user_id", _elapsed().alias("duration_s")
    )
    top = durations.orderBy(F.desc("duration_s"), "query_id").limit(k)
    names = dedupe_job_runs(runs).select("run_id", F.col("read_sql_file_name").alias("file_name"))
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("duration_s"), "query_id"))
    return top.join(names, "run_id", "left").select(
        rank.cast("int").alias("rank"), "query_id", "user_id", "file_name", "duration_s"
    )


def user_activity_summary(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Per user: launches, files, outputs, period, queries and their outcomes.

    Query outcomes are first counted per run, joined to the de-duplicated runs
    on run_id (both sides already partitioned by it), and then everything is
    aggregated per user in one pass with map-side combining.
    """
    distinct_runs = dedupe_job_runs(runs).select(
        "run_id",
        "submitted_at",
        strip(F.col("user_id")).alias("user"),
        strip(F.col("sql_dataset")).alias("sql_ref"),
        "read_sql_file_name",
        strip(F.col("output_dataset")).alias("out_ref"),
    )
    per_run = (
        query_summary(polls)
        .select("run_id", F.col("final.status").alias("status"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("q"),
            F.count(F.when(F.col("status") == "SUCCEEDED", 1)).alias("s"),
            F.count(F.when(F.col("status") == "FAILED", 1)).alias("f"),
        )
    )
    return (
        distinct_runs.join(per_run, "run_id", "left")
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("sql_ref", "read_sql_file_name").alias("files"),
            F.count_distinct("out_ref").alias("outputs"),
            F.min("submitted_at").alias("first_run"),
            F.max("submitted_at").alias("last_run"),
            F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("queries"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("succeeded"),
            F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("failed"),
        )
    )


def approx_duration_percentiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 run time per target and outcome (rank error 1/accuracy)."""
    durations = query_durations(polls)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (
        durations.groupBy("target", "final_status")
        .agg(F.count(F.lit(1)).alias("queries"), q.alias("_q"))
        .select(
            "target",
            "final_status",
            "queries",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the operators above return.

POLL_SUMMARY_CTE = """polls_once AS (SELECT DISTINCT * FROM query_polls),
final_poll AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY poll_no DESC) AS rn
    FROM polls_once WHERE http_status = 200) WHERE rn = 1),
first_poll AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY poll_no) AS rn FROM polls_once) WHERE rn = 1),
summary AS (
  SELECT p.query_id, max(p.run_id) AS run_id, max(p.user_id) AS user_id, max(p.target) AS target,
         count(DISTINCT p.poll_no) AS polls,
         count(DISTINCT CASE WHEN p.http_status <> 200 THEN p.poll_no END) AS http_errors,
         count(DISTINCT CASE WHEN p.http_status = 200 THEN p.poll_no END) AS ok_polls,
         min(p.polled_at) AS first_polled_at, max(p.polled_at) AS last_polled_at
  FROM polls_once p GROUP BY p.query_id),
status AS (
  SELECT s.*, f.query_status AS final_status, f.poll_no AS final_poll_no, f.polled_at AS final_at,
         f.scanned_bytes, f.message, fp.polled_at AS first_at,
         (epoch_us(f.polled_at) - epoch_us(fp.polled_at)) / 1000000.0 AS elapsed
  FROM summary s LEFT JOIN final_poll f USING (query_id) LEFT JOIN first_poll fp USING (query_id))"""

LATEST_QUERY_STATUS_SQL = f"""WITH {POLL_SUMMARY_CTE}
SELECT query_id, run_id, user_id, target, final_status, final_poll_no, polls, http_errors,
       first_polled_at, last_polled_at
FROM status"""

QUERY_DURATIONS_SQL = f"""WITH {POLL_SUMMARY_CTE}
SELECT query_id, user_id, target, final_status, elapsed AS duration_s, scanned_bytes
FROM status WHERE final_status IN ('SUCCEEDED', 'FAILED', 'CANCELLED')"""

TIMED_OUT_QUERIES_SQL = f"""WITH {POLL_SUMMARY_CTE}
SELECT query_id, run_id, user_id, final_status, ok_polls AS polls, elapsed AS waited_s
FROM status WHERE final_status IN ('RUNNING', 'QUEUED')"""

FAILURE_REASONS_SQL = f"""WITH {POLL_SUMMARY_CTE},
failed AS (
  SELECT *, CASE WHEN contains(message, ':') AND regexp_full_match(split_part(message, ':', 1), '[A-Z0-9_]+')
                 THEN split_part(message, ':', 1) ELSE 'OTHER' END AS error_class
  FROM status WHERE final_status = 'FAILED')
SELECT error_class, count(*) AS queries, count(DISTINCT user_id) AS users,
       min(final_at) AS first_seen, max(final_at) AS last_seen
FROM failed GROUP BY error_class"""

RECONCILE_RUNS_AND_QUERIES_SQL = """WITH runs AS (SELECT DISTINCT run_id, submitted_at FROM job_runs),
pairs AS (SELECT DISTINCT query_id, run_id FROM query_polls),
multi AS (SELECT run_id FROM pairs GROUP BY run_id HAVING count(*) > 1)
SELECT 'no_query' AS kind, r.run_id, CAST(NULL AS VARCHAR) AS query_id, r.submitted_at
FROM runs r WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.run_id = r.run_id)
UNION ALL
SELECT 'unknown_run', p.run_id, p.query_id, CAST(NULL AS TIMESTAMPTZ)
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.run_id = p.run_id)
UNION ALL
SELECT 'multiple_queries', p.run_id, p.query_id, r.submitted_at
FROM pairs p JOIN multi m USING (run_id) LEFT JOIN runs r USING (run_id)"""

SLOWEST_QUERIES_SQL = f"""WITH {POLL_SUMMARY_CTE},
durations AS (SELECT * FROM status WHERE final_status IN ('SUCCEEDED', 'FAILED', 'CANCELLED')),
top AS (SELECT * FROM durations ORDER BY elapsed DESC, query_id LIMIT 20),
runs AS (SELECT DISTINCT run_id, read_sql_file_name FROM job_runs)
SELECT CAST(row_number() OVER (ORDER BY t.elapsed DESC, t.query_id) AS INTEGER) AS rank,
       t.query_id, t.user_id, r.read_sql_file_name AS file_name, t.elapsed AS duration_s
FROM top t LEFT JOIN runs r USING (run_id)"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {POLL_SUMMARY_CTE},
runs AS (
  SELECT DISTINCT run_id, submitted_at, regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS "user",
         regexp_replace(sql_dataset, '^\\s+|\\s+$', '', 'g') AS sql_ref, read_sql_file_name,
         regexp_replace(output_dataset, '^\\s+|\\s+$', '', 'g') AS out_ref
  FROM job_runs),
launches AS (
  SELECT "user", count(*) AS runs, count(DISTINCT (sql_ref, read_sql_file_name)) AS files,
         count(DISTINCT out_ref) AS outputs, min(submitted_at) AS first_run, max(submitted_at) AS last_run
  FROM runs GROUP BY "user"),
outcomes AS (
  SELECT r."user", count(*) AS queries,
         count(*) FILTER (WHERE s.final_status = 'SUCCEEDED') AS succeeded,
         count(*) FILTER (WHERE s.final_status = 'FAILED') AS failed
  FROM status s JOIN runs r USING (run_id) GROUP BY r."user")
SELECT l."user", runs, files, outputs, first_run, last_run,
       coalesce(queries, 0) AS queries, coalesce(succeeded, 0) AS succeeded, coalesce(failed, 0) AS failed
FROM launches l LEFT JOIN outcomes o USING ("user")"""

STATUS_COUNTS_WINDOWED_SQL = """WITH polls_once AS (SELECT DISTINCT * FROM query_polls)
SELECT time_bucket(INTERVAL 5 MINUTE, polled_at) AS window_start,
       CASE WHEN http_status <> 200 THEN 'HTTP_ERROR' ELSE query_status END AS status,
       count(*) AS responses, count(DISTINCT query_id) AS queries
FROM polls_once GROUP BY 1, 2"""

RETRY_BUDGET_EXHAUSTION_SQL = f"""WITH {POLL_SUMMARY_CTE},
args AS ({RESOLVE_JOB_ARGUMENTS_SQL})
SELECT a.retry, a.delay, TRY_CAST(20 + CAST(a.retry AS BIGINT) * a.delay AS INTEGER) AS budget_s, count(*) AS queries,
       count(*) FILTER (WHERE s.final_status IN ('RUNNING', 'QUEUED')) AS gave_up,
       count(*) FILTER (WHERE s.final_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE s.final_status IN ('RUNNING', 'QUEUED')) / count(*) AS give_up_rate
FROM status s JOIN args a USING (run_id)
WHERE a.retry IS NOT NULL AND a.delay IS NOT NULL
GROUP BY a.retry, a.delay"""
