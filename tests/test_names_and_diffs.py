"""Suggested names and text diffs, against plain Python."""

import datetime as dt
import random

import pytest

from sqlferry.operators.suggestions import suggest_stored_names
from sqlferry.operators.text_diffs import diff_lines, stored_query_diffs
from sqlferry.plans import catalog
from sqlferry.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def expected_names(missing, uploads):
    stored = {}
    for u in uploads.collect():
        parts, pieces = u.object_key.split("/"), u.object_key.rsplit("/", 1)[-1].split("_", 3)
        if len(parts) >= 3 and len(pieces) == 4 and pieces[3]:
            stored.setdefault(f"{parts[0]}:{parts[1]}", set()).add(pieces[3])
    want = set()
    for m in missing.collect():
        far = {s: edits(m.file_name.lower().strip(" "), s.lower().strip(" ")) for s in stored.get(m.sql_dataset, ())}
        want |= {(m.sql_dataset, m.file_name, s, d, m.runs) for s, d in far.items() if d == min(far.values())}
    return want


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_suggested_names(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = [tuple(r) for r in catalog.suggest_stored_names(spark, tables).collect()]
    want = expected_names(catalog.find_missing_queries(spark, tables), read_table(spark, tables, "sql_uploads"))
    assert len(got) == len(set(got)) and set(got) == want and want


def test_suggested_names_near_far_and_tied(spark, sf):
    """Names made up for the test: ties, other scripts, one letter, nothing alike."""
    runs, uploads = read_table(spark, sf, "job_runs").limit(1).collect()[0].asDict(), read_table(spark, sf, "sql_uploads")
    asked = ["sale.sql", " SALES.sql ", "é", "", "nothing like any of them", "日次.sql"]
    rows = [{**runs, "run_id": i, "sql_dataset": "a:b" if i < 6 else "a:none", "read_sql_file_name": n} for i, n in enumerate([*asked, "x"])]
    runs = spark.createDataFrame(rows, read_table(spark, sf, "job_runs").schema)
    names = ["sales.sql", "Sale1.sql", "e", "f", "日次集計.sql", "x_y_z.sql"]
    keys = [(f"a/b/u_d_{i}_{n}", "s", 0, dt.datetime(2026, 1, 1), "", bytearray()) for i, n in enumerate(names)]
    uploads = spark.createDataFrame(keys, uploads.schema)
    from sqlferry.operators.runs import find_missing_queries

    got = {tuple(r) for r in suggest_stored_names(runs, uploads).collect()}
    assert got == expected_names(find_missing_queries(runs, uploads), uploads)
    assert suggest_stored_names(runs, uploads.limit(0)).count() == 0


def test_diffs_keep_as_many_lines_as_possible():
    rng = random.Random(3)
    for _ in range(400):
        old, new = ([rng.choice("abcd") for _ in range(rng.randrange(1, 14))] for _ in range(2))
        diff = diff_lines(old, new)
        assert [x[1:] for x in diff if x[0] != "+"] == old and [x[1:] for x in diff if x[0] != "-"] == new
        assert sum(x[0] == " " for x in diff) == common(old, new)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_stored_query_diffs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    versions, texts = {}, {}
    for u in read_table(spark, tables, "sql_uploads").collect():
        parts, pieces = u.object_key.split("/"), u.object_key.rsplit("/", 1)[-1].split("_", 3)
        try:
            texts[u.object_key] = bytes(u.body).decode().split("\n")
        except UnicodeDecodeError:
            continue
        if len(pieces) == 4 and pieces[3]:
            epoch = int(pieces[2]) if pieces[2].isascii() and pieces[2].isdigit() else -1
            versions.setdefault((*parts[:2], pieces[3]), []).append((epoch, u.object_key))
    want = {new[1]: old[1] for v in versions.values() for old, new in zip(sorted(v), sorted(v)[1:])}
    got = catalog.stored_query_diffs(spark, tables).collect()
    assert len(got) == len(want) and {r.path: r.previous_path for r in got} == want
    for r in got:
        old, new = texts[r.previous_path], texts[r.path]
        assert [x[1:] for x in r.diff if x[0] != "+"] == old and [x[1:] for x in r.diff if x[0] != "-"] == new
        assert (r.added, r.removed) == (len(new) - common(old, new), len(old) - common(old, new))
