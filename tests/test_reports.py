"""Brute-force checks for upload validation, dry runs and reports over landed files."""

import datetime as dt
import hashlib
import re

import pyarrow.parquet as pq
import pytest

import brute
from sqlferry.functions.refs import InvalidDatasetRef, parse_dataset_ref
from sqlferry.operators.sql import run_sql
from sqlferry.plans import catalog, service_logs, stored_sql
from sqlferry.sources.tables import register_lake_tables


def _rows(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _decode(body):
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_validate_uploads(spark, request, tables):
    d = request.getfixturevalue(tables)
    users = {u["user_id"] for u in _rows(d, "platform_users")}
    expected = {}
    for u in _rows(d, "sql_uploads"):
        key, body = u["object_key"], u["body"]
        pieces = key.rsplit("/", 1)[-1].split("_")
        text = _decode(body)
        problems = []
        if len(pieces) < 4:
            problems.append("no_logical_name")
        if len(pieces) >= 4 and not re.fullmatch(r"[0-9]{1,18}", pieces[2]):
            problems.append("bad_epoch")
        if len(pieces) >= 4 and pieces[0] not in users:
            problems.append("unknown_uploader")
        if len(body) == 0 or (text is not None and text.lstrip("\ufeff").strip() == ""):
            problems.append("empty")
        if text is None:
            problems.append("not_utf8")
        if text is not None and text.startswith("\ufeff"):
            problems.append("byte_order_mark")
        if u["size_bytes"] != len(body):
            problems.append("size_mismatch")
        if u["etag"] != '"' + hashlib.md5(body).hexdigest() + '"':
            problems.append("etag_mismatch")
        if problems:
            expected[key] = problems
    got = {r.path: list(r.problems) for r in catalog.validate_uploads(spark, d).collect()}
    assert got == expected


def test_check_all_stored_queries(spark, sf):
    register_lake_tables(spark, sf)
    expected, cache = {}, {}
    for u in _rows(sf, "sql_uploads"):
        text = _decode(u["body"])
        if text is None:
            expected[u["object_key"]] = ("not_utf8", None)
        elif text.lstrip("\ufeff").strip() == "":
            expected[u["object_key"]] = ("empty", None)
        else:
            if text not in cache:
                try:
                    cache[text] = ("ok", run_sql(spark, text).count())
                except Exception:
                    cache[text] = ("failed", None)
            expected[u["object_key"]] = cache[text]
    got = {r.path: (r.status, r.result_rows) for r in stored_sql.check_all_stored_queries(spark, sf).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_malformed_result_csv(spark, request, tables):
    d = request.getfixturevalue(tables)
    expected = {}
    for (qid, ts), body in brute.good_files(d).items():
        if body == "":
            expected[(qid, _utc(ts))] = ("no_header", None)
            continue
        records, closed = brute.split_records(body)
        width, found = len(records[0]), None
        for i, rec in enumerate(records[1:], start=1):
            if len(rec) != width:
                found = ("too_many_fields" if len(rec) > width else "too_few_fields", i)
                break
        if not closed and (found is None or found[1] >= len(records) - 1):
            found = ("unclosed_quote", len(records) - 1)
        if found:
            expected[(qid, _utc(ts))] = found
    got = {(r.query_id, _utc(r.downloaded_at)): (r.problem, r.bad_record)
           for r in service_logs.malformed_result_csv(spark, d).collect()}
    assert got == expected


def _landed(d):
    """Per query: latest good download with its run's trimmed valid output and user."""
    runs = {r["run_id"]: r for r in _rows(d, "job_runs")}
    latest = {}
    for r in _rows(d, "result_exports"):
        if r["http_status"] == 200 and r["content_type"] == "text/csv":
            if r["query_id"] not in latest or r["downloaded_at"] > latest[r["query_id"]]["downloaded_at"]:
                latest[r["query_id"]] = r
    out = []
    for qid, r in latest.items():
        run = runs.get(r["run_id"])
        raw_out = None if run is None else run["output_dataset"]
        try:
            ref = str(parse_dataset_ref(raw_out)) if run is not None else None
        except InvalidDatasetRef:
            ref = None
        names, rows = brute.file_rows(r["body"])
        out.append(dict(query_id=qid, run_id=r["run_id"], at=_utc(r["downloaded_at"]), ref=ref,
                        raw=raw_out.strip() if raw_out is not None else None, run_known=run is not None,
                        names=names, rows=rows, body=r["body"]))
    return out


def test_empty_results(spark, sf):
    expected = {}
    for f in _landed(sf):
        if f["names"] is not None and len(brute.split_records(f["body"])[0]) == 1:
            expected[f["query_id"]] = (f["run_id"], f["raw"], tuple(f["names"]))
    got = {r.query_id: (r.run_id, r.output_dataset, tuple(r.header)) for r in service_logs.empty_results(spark, sf).collect()}
    assert got == expected


def test_daily_volume_and_freshness(spark, sf):
    files = [f for f in _landed(sf) if f["ref"] is not None]
    volume = {}
    for f in files:
        key = (f["at"].date(), f["ref"])
        n, rows = volume.get(key, (0, 0))
        volume[key] = (n + 1, rows + len(f["rows"]))
    got = {(r.day, r.output_dataset): (r.files, r.rows) for r in service_logs.daily_load_volume(spark, sf).collect()}
    assert got == volume
    fresh = {}
    for f in files:
        if f["rows"]:
            last, n, rows = fresh.get(f["ref"], (None, 0, 0))
            fresh[f["ref"]] = (max(filter(None, [last, f["at"]])), n + 1, rows + len(f["rows"]))
    outputs = {f"{r['domain']}:{r['dataset_name']}" for r in _rows(sf, "datasets") if r["dataset_type"] == "output"}
    expected = {o: fresh.get(o, (None, 0, 0)) for o in outputs}
    got = {r.output_dataset: (_utc(r.last_landed_at) if r.last_landed_at else None, r.landings, r.rows)
           for r in service_logs.dataset_freshness(spark, sf).collect()}
    assert got == expected


def test_schema_drift(spark, sf):
    by_ds = {}
    for f in _landed(sf):
        if f["ref"] is not None and f["names"] is not None:
            by_ds.setdefault(f["ref"], []).append((f["at"], f["query_id"], tuple(f["names"])))
    expected = set()
    for ds, fs in by_ds.items():
        fs.sort()
        for prev, cur in zip(fs, fs[1:]):
            if prev[2] != cur[2]:
                expected.add((ds, cur[0], cur[1], prev[2], cur[2]))
    got = {(r.output_dataset, _utc(r.downloaded_at), r.query_id, tuple(r.previous_columns), tuple(r.columns))
           for r in service_logs.result_schema_drift(spark, sf).collect()}
    assert got == expected


def test_column_profile(spark, sf):
    prof = {}
    for f in _landed(sf):
        if f["ref"] is None or not f["rows"]:
            continue
        rows = [[None if v is None or v in brute.NULL_TOKENS else v for v in r] for r in f["rows"]]
        for j, name in enumerate(f["names"]):
            vals = [r[j] for r in rows]
            files, values, nulls, kinds = prof.get((f["ref"], name), (0, 0, 0, set()))
            nn = sum(v is not None for v in vals)
            prof[(f["ref"], name)] = (files + 1, values + nn, nulls + len(vals) - nn, kinds | {brute.default_type(vals)})
    expected = {k: (a, b, c, sorted(t)) for k, (a, b, c, t) in prof.items()}
    got = {(r.output_dataset, r.column_name): (r.files, r.values, r.nulls, list(r.types))
           for r in service_logs.result_column_profile(spark, sf).collect()}
    assert got == expected


def test_texts_that_differ_in_comments_are_counted_once(spark, monkeypatch):
    counted = []
    count = stored_sql._count_rows
    monkeypatch.setattr(stored_sql, "_count_rows", lambda queries: counted.extend(queries) or count(queries))
    # Made-up texts; the third fails only when it runs, and must not take the others with it.
    texts = [("a", "SELECT id FROM range(7)"), ("b", "-- note\nSELECT  id FROM range(7);"), ("c", "SELECT id FROM range(3) WHERE CAST(concat('x', id) AS INT) > 0"), ("d", "SELECT nothing"), ("e", "SELECT id FROM range(8)")]
    got = sorted(stored_sql.dry_run_texts(spark, texts))
    assert got == [("a", "ok", 7), ("b", "ok", 7), ("c", "failed", None), ("d", "failed", None), ("e", "ok", 8)]
    assert len(counted) == 3 + 3  # three different queries together, then each by its own
