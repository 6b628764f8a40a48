"""Dataset grants: effective access levels and runs the writer would reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.refs import ref_struct, strip
from sqlferry.operators.runs import dedupe_job_runs

# Access levels, highest first.
LEVELS = {"owner": 3, "editor": 2, "reader": 1}
WRITE_LEVELS = ("owner", "editor")


def _active(at: Column) -> Column:
    return (F.col("granted_at") <= at) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > at))


def _level(c: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, rank in LEVELS.items():
        out = F.when(c == name, F.lit(rank)).otherwise(out)
    return out


def effective_access(grants: DataFrame, at) -> DataFrame:
    """Highest active level per (user, dataset) at time ``at``, with grant count and since."""
    active = grants.where(_active(F.lit(at).cast("timestamp"))).withColumn(
        "_rank", _level(F.col("access_type"))
    )
    # Smallest (-rank, granted_at): the highest level first, then its earliest grant.
    best = F.min(F.struct((-F.col("_rank")).alias("neg_rank"), F.col("granted_at").alias("at"), F.col("access_type").alias("access")))
    return (
        active.groupBy("user_id", "dataset_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("grants"))
        .select("user_id", "dataset_id", F.col("_best.access").alias("access"), "grants", F.col("_best.at").alias("since"))
    )


def write_access_violations(
    runs: DataFrame, datasets: DataFrame, grants: DataFrame, users: DataFrame
) -> DataFrame:
    """Runs whose user could not write to the requested output at submission time.

    One pass over the run log: each run meets the output registry, then the
    write grants of its user on that dataset (active at submission), and one
    aggregation per run, on the partitioning the run de-duplication already
    made, collects the findings.  The registries are fixed-size tables that the
    planner broadcasts when its size check allows.
    """
    ref = ref_struct(F.col("output_dataset"))
    valid = (
        dedupe_job_runs(runs)
        .select("run_id", "submitted_at", strip(F.col("user_id")).alias("user"), ref.alias("_ref"))
        .where(F.col("_ref.valid"))
        .select(
            "run_id",
            "submitted_at",
            "user",
            F.col("_ref.domain").alias("domain"),
            F.col("_ref.dataset").alias("dataset_name"),
            F.col("_ref.ref").alias("output_dataset"),
        )
    )
    outputs = datasets.where(F.col("dataset_type") == "output").select("domain", "dataset_name", "dataset_id")
    writers = grants.where(F.col("access_type").isin(*WRITE_LEVELS)).select(
        F.col("user_id").alias("g_user"), F.col("dataset_id").alias("g_dataset"), "granted_at", "revoked_at"
    )
    matched = valid.join(outputs, ["domain", "dataset_name"], "left").join(
        writers,
        (F.col("user") == F.col("g_user"))
        & (F.col("dataset_id") == F.col("g_dataset"))
        & _active(F.col("submitted_at")),
        "left",
    )
    per_run = matched.groupBy("run_id", "user", "output_dataset").agg(
        F.max(F.col("dataset_id").isNotNull()).alias("_has_ds"),
        F.max(F.col("g_user").isNotNull()).alias("_may_write"),
    )
    known_users = users.select(F.col("user_id").alias("user"), F.lit(True).alias("_is_user")).dropDuplicates(["user"])
    checked = per_run.join(known_users, "user", "left")
    reason = (
        F.when(~F.col("_has_ds"), "unknown_dataset")
        .when(F.col("_is_user").isNull(), "unknown_user")
        .when(~F.col("_may_write"), "no_write_grant")
    )
    return checked.select("run_id", "user", "output_dataset", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the operators above return.

EFFECTIVE_ACCESS_SQL = """WITH active AS (
  SELECT *, CASE access_type WHEN 'owner' THEN 3 WHEN 'editor' THEN 2 WHEN 'reader' THEN 1 END AS lvl
  FROM dataset_grants
  WHERE granted_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-07-01 00:00:00+00')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, dataset_id ORDER BY lvl DESC NULLS LAST, granted_at) AS rn,
         count(*) OVER (PARTITION BY user_id, dataset_id) AS grants
  FROM active)
SELECT user_id, dataset_id, access_type AS access, grants, granted_at AS since FROM ranked WHERE rn = 1"""

WRITE_ACCESS_VIOLATIONS_SQL = """WITH runs AS (
  SELECT DISTINCT run_id, submitted_at, regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS "user",
         string_split(regexp_replace(output_dataset, '^\\s+|\\s+$', '', 'g'), ':') AS op
  FROM job_runs),
valid AS (
  SELECT run_id, submitted_at, "user", op[1] AS domain, op[2] AS dataset_name, op[1] || ':' || op[2] AS output_dataset
  FROM runs
  WHERE len(op) = 2 AND op[1] <> '' AND op[2] <> '' AND NOT contains(op[1], '/') AND NOT contains(op[2], '/')
    AND op[1] NOT IN ('.', '..') AND op[2] NOT IN ('.', '..')),
checked AS (
  SELECT v.*,
    EXISTS (SELECT 1 FROM datasets d WHERE d.dataset_type = 'output' AND d.domain = v.domain
            AND d.dataset_name = v.dataset_name) AS has_ds,
    EXISTS (SELECT 1 FROM platform_users u WHERE u.user_id = v."user") AS is_user,
    EXISTS (SELECT 1 FROM datasets d JOIN dataset_grants g ON g.dataset_id = d.dataset_id
            WHERE d.dataset_type = 'output' AND d.domain = v.domain AND d.dataset_name = v.dataset_name
              AND g.user_id = v."user" AND g.access_type IN ('owner', 'editor')
              AND g.granted_at <= v.submitted_at AND (g.revoked_at IS NULL OR g.revoked_at > v.submitted_at)) AS may_write
  FROM valid v)
SELECT run_id, "user", output_dataset,
  CASE WHEN NOT has_ds THEN 'unknown_dataset' WHEN NOT is_user THEN 'unknown_user'
       WHEN NOT may_write THEN 'no_write_grant' END AS reason
FROM checked WHERE NOT has_ds OR NOT is_user OR NOT may_write"""
