"""Approximate aggregates stay within their stated error against exact counts."""

import math

import pyarrow.parquet as pq
import pytest

from sqlferry.plans import catalog, service_logs


def _runs(d):
    seen = {}
    for r in pq.read_table(f"{d}/job_runs.parquet").to_pylist():
        seen[r["run_id"]] = r
    return list(seen.values())


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_distinct_requesters_within_five_percent(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = catalog.approx_distinct_requesters(spark, d).collect()
    exact = {}
    for r in _runs(d):
        if r["submitted_at"] is None:
            continue
        key = ((r["output_dataset"] or "").strip() if r["output_dataset"] is not None else None,
               r["submitted_at"].date().replace(day=1))
        exact.setdefault(key, [set(), 0])
        exact[key][0].add(r["user_id"].strip() if r["user_id"] is not None else None)
        exact[key][1] += 1
    ok = 0
    for g in got:
        users, runs = exact[(g.output_dataset, g.month)]
        n_users = len({u for u in users if u is not None})
        assert g.runs == runs
        ok += abs(g.users_estimate - n_users) <= max(1, round(0.05 * n_users))
    assert ok >= 0.95 * len(got)


def test_duration_percentiles_are_observed_values_near_the_rank(spark, sf):
    durations = {}
    for r in service_logs.query_durations(spark, sf).collect():
        durations.setdefault((r.target, r.final_status), []).append(r.duration_s)
    for g in service_logs.approx_duration_percentiles(spark, sf).collect():
        values = sorted(durations[(g.target, g.final_status)])
        n = len(values)
        assert g.queries == n
        for q, v in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            assert v in values
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_top_requested_files(spark, sf):
    counts = {}
    for r in _runs(sf):
        key = (r["sql_dataset"].strip(), r["read_sql_file_name"])
        counts[key] = counts.get(key, 0) + 1
    n = sum(counts.values())
    got = catalog.approx_top_requested_files(spark, sf).collect()
    assert [g.rank for g in got] == list(range(1, len(got) + 1))
    for g in got:
        assert abs(g.count_estimate - counts[(g.sql_dataset, g.file_name)]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    returned = {(g.sql_dataset, g.file_name) for g in got}
    for k, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert k in returned
