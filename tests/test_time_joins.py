"""Joins over time, against plain Python."""

import datetime as dt
import random

import pytest

from sqlferry.operators.as_of import texts_at_run_time
from sqlferry.operators.concurrency import query_concurrency
from sqlferry.plans import catalog, service_logs
from sqlferry.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.mark.parametrize("range_s", [86_400, 3_000_000])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_texts_at_run_time(spark, request, folder, range_s):
    tables = request.getfixturevalue(folder)
    runs, uploads = read_table(spark, tables, "job_runs"), read_table(spark, tables, "sql_uploads")
    stored = {}
    for u in uploads.collect():
        domain, _, rest = u.object_key.partition("/")
        pieces = u.object_key.rsplit("/", 1)[-1].split("_", 3)
        epoch = pieces[2] if len(pieces) > 3 else ""
        if "/" in rest and epoch.isascii() and epoch.isdigit():
            stored.setdefault((domain, rest.partition("/")[0], pieces[3]), []).append((int(epoch), u.object_key, bytes(u.body)))
    want = {}
    for r in runs.collect():
        ref = r.sql_dataset.strip().split(":")
        if len(ref) != 2 or any(p in ("", ".", "..") or "/" in p for p in ref):
            continue
        at = r.submitted_at.replace(tzinfo=UTC).timestamp()
        past = [u for u in stored.get((*ref, r.read_sql_file_name), []) if u[0] <= at]
        read, newest = (min(past, key=lambda u: u[1].encode()), max(past, key=lambda u: (u[0], u[1].encode()))) if past else (None, None)
        want[r.run_id] = (read[1], newest[1], newest[0], read[2] != newest[2]) if past else (None,) * 4
    got = texts_at_run_time(runs, uploads, range_s).collect()
    assert len(got) == len(want) and {r.run_id: tuple(r)[2:] for r in got} == want
    assert any(w[3] for w in want.values())


def overlaps(spans):
    out = {}
    for name, target, start, end in spans:
        others = [s for s in spans if s[1] == target and s[2] <= end and s[3] >= start]
        instants = [s[2] for s in others if s[2] >= start] + [start]
        out[name] = (len(others) - 1, max(sum(s[2] <= t <= s[3] for s in others) for t in instants))
    return out


@pytest.mark.parametrize("range_queries", [100_000, 7])
def test_concurrency_of_made_up_queries(spark, range_queries):
    rng = random.Random(8)
    base = dt.datetime(2026, 1, 1)
    spans = [(f"q{i}", rng.choice("ab"), *sorted(rng.choice([rng.randrange(60), rng.randrange(1000)]) for _ in range(2))) for i in range(150)]
    rows = [(q, 1, "u", t, n, base + dt.timedelta(microseconds=x), base, 200, "RUNNING", None, None) for q, t, *times in spans for n, x in enumerate(times)]
    polls = spark.createDataFrame(rows, "query_id string, run_id long, user_id string, target string, poll_no int, polled_at timestamp, received_at timestamp, http_status int, query_status string, message string, scanned_bytes long")
    got = query_concurrency(polls, range_queries).collect()
    assert {r.query_id: (r.overlapping, r.peak) for r in got} == overlaps(spans)
    assert query_concurrency(polls.limit(0)).count() == 0


def test_concurrency_of_both_logs(spark, odd):
    spans = [tuple(r) for r in service_logs.query_concurrency(spark, odd).collect()]
    assert {s[0]: s[4:] for s in spans} == overlaps([s[:4] for s in spans])
    assert catalog.audit_run_texts(spark, odd).count() > 0
