"""Streams that report missing events, cut into files and restarted, against plain Python over the whole tables."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from sqlferry.streaming import silence

ORDER = {"job_runs": "submitted_at", "query_polls": "received_at"}


def place(scratch, source, name, parts, first, stop):
    """Files ``first`` to ``stop`` of the table, cut into ``parts`` files by time."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by(ORDER[name])
    folder = f"{scratch}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-len(table) // parts)
    for i in range(first, stop):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("parts", [(1, 1), (3, 4)])
def test_runs_are_matched_to_their_queries(spark, odd, scratch, parts):
    for stop_at in (1, None):
        for name, n in zip(ORDER, parts):
            place(scratch, odd, name, n, 0 if stop_at else 1, min(stop_at or n, n))
        result = silence.maintain_matches(spark, scratch, f"{scratch}/state", max_files=1)
    polls = {(p["query_id"], p["run_id"], p["polled_at"], p["received_at"]) for p in pq.read_table(f"{odd}/query_polls.parquet").to_pylist() if p["poll_no"] == 0}
    want = []
    for run_id, at in {(r["run_id"], r["submitted_at"]) for r in pq.read_table(f"{odd}/job_runs.parquet").to_pylist()}:
        own = [p for p in polls if p[1] == run_id and at <= p[3] <= at + dt.timedelta(hours=31)]
        want += [(run_id, p[0], (p[2] - at).total_seconds()) for p in own] or [(run_id, None, None)]
    got = [(r.run_id, r.query_id, r.start_delay_s) for r in result.collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(q is None for _, q, _ in want)


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_for_silent_queries(spark, odd, scratch, parts):
    for first, stop in ((0, 1), (1, parts)):
        place(scratch, odd, "query_polls", parts, first, stop)
        result = silence.maintain_alerts(spark, scratch, f"{scratch}/state", max_files=1)
    queries = {}
    rows = pq.read_table(f"{odd}/query_polls.parquet").to_pylist()
    for p in rows:
        queries.setdefault(p["query_id"], []).append(p)
    want, now = {}, max(p["received_at"] for p in rows)
    for query_id, own in queries.items():
        good = [p for p in own if p["http_status"] == 200]
        status = max(good, key=lambda p: p["poll_no"])["query_status"] if good else None
        due = max(p["polled_at"] for p in own) + dt.timedelta(minutes=5)
        if status in (None, "QUEUED", "RUNNING") and due <= now:
            want[query_id] = (own[0]["run_id"], own[0]["user_id"], status, due)
    got = {r.query_id: (r.run_id, r.user_id, r.last_status, r.alert_at) for r in result.collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert {k: v[3].replace(tzinfo=None) for k, v in got.items()} == {k: v[3].replace(tzinfo=None) for k, v in want.items()}


class Remembered:
    """The state of one query between calls."""

    exists, hasTimedOut, get, timer = False, False, None, None

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, ms):
        self.timer = ms


def test_only_queries_that_had_an_alert_due_report_their_end():
    def responses(*rows):
        return iter([pd.DataFrame([(1, "ann", 200, *r) for r in rows], columns=["run_id", "user_id", "http_status", "poll_no", "query_status", "polled_at"])])

    ended = Remembered()
    assert list(silence._watch(("q1",), responses((0, "RUNNING", 1_000_000), (1, "SUCCEEDED", 2_000_000)), ended)) == []
    assert list(silence._watch(("q1",), responses((0, "RUNNING", 3_000_000)), ended)) == []  # came late
    running = Remembered()
    (due,) = silence._watch(("q2",), responses((0, "RUNNING", 1_000_000)), running)
    assert due["alert_at"].tolist() == [301_000_000] and running.timer == 301_000
    (withdrawn,) = silence._watch(("q2",), responses((1, "SUCCEEDED", 2_000_000)), running)
    assert withdrawn["alert_at"].tolist() == [None] and not withdrawn["standing"].any()
