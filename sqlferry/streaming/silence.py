"""Streaming jobs that notice what does not happen: runs without a query, and queries gone silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sqlferry.operators.polls import END_STATES
from sqlferry.operators.runs import dedupe_job_runs
from sqlferry.session import new_work_dir
from sqlferry.sources.tables import read_table, stream_table
from sqlferry.streaming import changelog

# A query's first status response can arrive so long after its run.
LONGEST_WAIT = "31 hours"
MATCH_SCHEMA = "run_id bigint, submitted_at timestamp, query_id string, start_delay_s double"


def match_runs(runs: DataFrame, polls: DataFrame) -> DataFrame:
    """Runs with the queries started for them, as soon as both are known; runs without one after ``LONGEST_WAIT``.

    ``runs`` must come in the order of submission, ``polls`` in that of receipt.  State is dropped once the slower of
    both streams has passed the wait.
    """
    launched = runs.select("run_id", "submitted_at").withWatermark("submitted_at", "0 seconds").dropDuplicates(["run_id", "submitted_at"])
    started = (
        polls.where("poll_no = 0").select("query_id", F.col("run_id").alias("of_run"), "polled_at", "received_at")
        .withWatermark("received_at", "0 seconds").dropDuplicates(["query_id", "received_at"])
    )
    within = F.expr(f"run_id = of_run AND received_at >= submitted_at AND received_at <= submitted_at + INTERVAL {LONGEST_WAIT}")
    delay = (F.unix_micros("polled_at") - F.unix_micros("submitted_at")) / 1e6
    return launched.join(started, within, "left_outer").select("run_id", "submitted_at", "query_id", delay.alias("start_delay_s"))


def maintain_matches(spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Follow both logs to their ends; runs that still wait then are added without a query."""
    log = f"{state_dir}/matches"
    found = match_runs(stream_table(spark, tables_dir, "job_runs", max_files), stream_table(spark, tables_dir, "query_polls", max_files))
    query = (
        found.writeStream.outputMode("append").option("checkpointLocation", f"{state_dir}/checkpoint-matches")
        .foreachBatch(lambda batch, number: changelog.append_batch(batch, number, log)).trigger(availableNow=True).start()
    )
    changelog.run_to_end(query)
    known = changelog.current(spark, log, ["run_id", "query_id"], MATCH_SCHEMA).select("run_id", "submitted_at", "query_id", "start_delay_s")
    waiting = dedupe_job_runs(read_table(spark, tables_dir, "job_runs")).join(known.select("run_id"), "run_id", "left_anti")
    return known.unionByName(waiting.select("run_id", "submitted_at"), allowMissingColumns=True)


def stream_match_runs_to_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintain_matches(spark, tables_dir, new_work_dir(spark, "stream-matches"))


# ------------------------------------------------------------ silent queries

PATIENCE = 5 * 60 * 1_000_000  # microseconds; the job's default waiting budget
KEEP_ENDED = 31 * 3600 * 1_000_000  # late responses of an ended query arrive within this time
ALERT_SCHEMA = "query_id string, run_id bigint, user_id string, last_status string, silent_since timestamp, alert_at timestamp, standing boolean"
_CHANGE = "query_id string, run_id bigint, user_id string, last_status string, silent_since bigint, alert_at bigint, standing boolean"
_STATE = "run_id bigint, user_id string, poll_no int, status string, last_polled_at bigint, standing boolean"


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follow one query.  A timer raises its alert; a later response withdraws it and sets the timer anew.

    Most queries have ended when they are first seen.  They never had an alert to change, so nothing is reported.
    """
    run_id, user_id, poll_no, status, last, standing = state.get if state.exists else (None, None, -1, None, 0, False)
    reported = state.exists and status not in END_STATES
    if state.hasTimedOut:
        if status in END_STATES:
            state.remove()
            return
        standing = True
    else:
        for rows in batches:
            run_id, user_id = int(rows["run_id"].iat[0]), rows["user_id"].iat[0]
            for http_status, number, text, polled_at in zip(*(rows[c].tolist() for c in ("http_status", "poll_no", "query_status", "polled_at"))):
                last = max(last, polled_at)
                if http_status == 200 and number > poll_no:
                    poll_no, status = number, text
        standing = False
    ended = status in END_STATES
    due_ms = (last + (KEEP_ENDED if ended else PATIENCE)) // 1000
    now = state.getCurrentWatermarkMs()
    if not ended and due_ms < now:
        standing = True
    state.update((run_id, user_id, poll_no, status, last, standing))
    if not standing:
        state.setTimeoutTimestamp(max(due_ms, now + 1))
    if reported or not ended:
        change = (key[0], run_id, user_id, status, last, None if ended else last + PATIENCE, standing)
        yield pd.DataFrame([change], columns=_CHANGE_COLUMNS)


_CHANGE_COLUMNS = [c.split()[0] for c in _CHANGE.split(", ")]


def silent_queries(polls: DataFrame) -> DataFrame:
    """Every change of a query's alert, from a stream of status responses in the order of receipt."""
    watched = polls.select("query_id", "run_id", "user_id", "http_status", "poll_no", "query_status", F.unix_micros("polled_at").alias("polled_at"), "received_at")
    changes = watched.withWatermark("received_at", "0 seconds").groupBy("query_id").applyInPandasWithState(
        _watch, _CHANGE, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("silent_since", "alert_at")})


def maintain_alerts(spark: SparkSession, tables_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Follow the status log to its end and return the alerts that stand then."""
    log = f"{state_dir}/alerts"
    query = (
        silent_queries(stream_table(spark, tables_dir, "query_polls", max_files)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint-alerts")
        .foreachBatch(lambda batch, number: changelog.append_batch(batch, number, log)).trigger(availableNow=True).start()
    )
    changelog.run_to_end(query)
    # Timers follow the log's clock in steps; at its end, the last step is made here.
    now = read_table(spark, tables_dir, "query_polls").agg(F.max("received_at")).first()[0]
    alerts = changelog.current(spark, log, ["query_id"], ALERT_SCHEMA)
    return alerts.where(F.col("standing") | (F.col("alert_at") <= F.lit(now))).drop("standing")


def stream_stuck_query_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintain_alerts(spark, tables_dir, new_work_dir(spark, "stream-alerts"))
