"""Result-file parsing, null markers, typing and legacy text against brute force."""

import datetime as dt

import pyarrow.parquet as pq

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from sqlferry.functions.csv_text import parse_document, tokenize
from sqlferry.plans import service_logs


def _key(qid, ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return qid, ts.astimezone(dt.timezone.utc)


def _quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"'


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",))), min_size=1, max_size=4), min_size=1, max_size=6))
def test_tokenizer_round_trips_quoted_documents(rows):
    body = "\n".join(",".join(_quote(v) for v in r) for r in rows) + "\n"
    records, closed = tokenize(body)
    assert closed and records == rows


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet='ab,"\n\r ', max_size=40))
def test_tokenizer_agrees_with_character_reader(body):
    assert tokenize(body) == brute.split_records(body)


def test_problems_in_file_order():
    assert parse_document("a,b\n1,2,3\n4,\"x")[2:] == ("too_many_fields", 1)
    assert parse_document("a,b\n1\n")[2:] == ("too_few_fields", 1)
    assert parse_document('a,"b\n1,2')[2:] == ("unclosed_quote", 0)
    assert parse_document("")[2:] == ("no_header", None)
    assert parse_document("a,b\n1,2\n")[2:] == (None, None)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_read_result_csv_matches_brute_force(spark, request, tables):
    d = request.getfixturevalue(tables)
    expected = []
    for (qid, ts), body in brute.good_files(d).items():
        names, rows = brute.file_rows(body)
        for i, r in enumerate(rows, start=1):
            expected.append((_key(qid, ts), i, tuple(names), tuple(r)))
    got = [
        (_key(r.query_id, r.downloaded_at), r.row_no, tuple(r.column_names), tuple(r.row_values))
        for r in service_logs.read_result_csv(spark, d).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_normalize_null_tokens_is_idempotent_and_exact(spark, request, tables):
    from sqlferry.operators.results import normalize_null_tokens

    d = request.getfixturevalue(tables)
    once = normalize_null_tokens(service_logs.read_result_csv(spark, d))
    twice = normalize_null_tokens(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    raw = {(r.query_id, r.row_no): r.row_values for r in service_logs.read_result_csv(spark, d).collect()}
    for r in once.collect():
        want = [None if v is None or v in brute.NULL_TOKENS else v for v in raw[(r.query_id, r.row_no)]]
        assert list(r.row_values) == want


def _typed_expectation(d, rule):
    out = {}
    for (qid, ts), body in brute.good_files(d).items():
        names, rows = brute.file_rows(body)
        if names is None:
            continue
        rows = [[None if v is None or v in brute.NULL_TOKENS else v for v in r] for r in rows]
        for j, name in enumerate(names):
            vals = [r[j] for r in rows]
            out[(_key(qid, ts), j + 1)] = (name, rule(vals), sum(v is None for v in vals))
    return out


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("legacy", [False, True])
def test_inferred_types_match_brute_force(spark, request, tables, legacy):
    d = request.getfixturevalue(tables)
    job = service_logs.legacy_infer_column_types if legacy else service_logs.infer_column_types
    rule = brute.legacy_type if legacy else brute.default_type
    got = {
        (_key(r.query_id, r.downloaded_at), r.column_no): (r.column_name, r.inferred_type, r.null_count)
        for r in job(spark, d).collect()
    }
    assert got == _typed_expectation(d, rule)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_legacy_text_matches_brute_force(spark, request, tables):
    d = request.getfixturevalue(tables)
    expected = {}
    for (qid, ts), body in brute.good_files(d).items():
        names, rows = brute.file_rows(body)
        rows = [[None if v is None or v in brute.NULL_TOKENS else v for v in r] for r in rows]
        kinds = [brute.legacy_type([r[j] for r in rows]) for j in range(len(names or []))]
        for i, r in enumerate(rows, start=1):
            expected[(_key(qid, ts), i)] = [brute.legacy_text(v, k) for v, k in zip(r, kinds)]
    got = {
        (_key(r.query_id, r.downloaded_at), r.row_no): list(r.row_values)
        for r in service_logs.legacy_stringify_columns(spark, d).collect()
    }
    assert got == expected


def test_legacy_rules_on_a_small_file(spark):
    # A made-up result file exercising padding, missing values and number forms.
    body = (
        "id,zip,qty,price,flag,day,note\n"
        '1,007,1,1.50,true,2024-01-01,"a,b"\n'
        '2,010,,10000000.00,false,2024-01-02,"say ""hi"""\n'
        '3,123,3,0.0001,true,2024-01-03,"line1\nline2"\n'
        "4,456,NA,2,false,2024-01-04,N/A\n"
    )
    exports = spark.createDataFrame(
        [("q1", dt.datetime(2026, 1, 1), 1, "u", 200, "text/csv", body)],
        "query_id string, downloaded_at timestamp, run_id bigint, user_id string, http_status int, content_type string, body string",
    )
    from sqlferry.operators import results as X

    rows = {r.row_no: list(r.row_values) for r in X.legacy_stringify_columns(exports).collect()}
    assert rows[1] == ["1", "7", "1.0", "1.5", "True", "2024-01-01", "a,b"]
    assert rows[2] == ["2", "10", "nan", "10000000.0", "False", "2024-01-02", 'say "hi"']
    assert rows[3] == ["3", "123", "3.0", "0.0001", "True", "2024-01-03", "line1\nline2"]
    assert rows[4] == ["4", "456", "nan", "2.0", "False", "2024-01-04", "nan"]
    kinds = {r.column_name: r.inferred_type for r in X.infer_column_types(exports).collect()}
    assert kinds == {"id": "BIGINT", "zip": "STRING", "qty": "BIGINT", "price": "DOUBLE",
                     "flag": "BOOLEAN", "day": "STRING", "note": "STRING"}


def test_legacy_output_differences(spark, sf):
    def default_text(v, kind):
        if v is None:
            return None
        if kind == "BIGINT":
            return str(int(v))
        if kind == "BOOLEAN":
            return v.lower()
        return v

    expected, double_cells = set(), set()
    for (qid, ts), body in brute.good_files(sf).items():
        names, rows = brute.file_rows(body)
        rows = [[None if v is None or v in brute.NULL_TOKENS else v for v in r] for r in rows]
        legacy = [brute.legacy_type([r[j] for r in rows]) for j in range(len(names or []))]
        default = [brute.default_type([r[j] for r in rows]) for j in range(len(names or []))]
        for i, r in enumerate(rows, start=1):
            for j, v in enumerate(r):
                if default[j] == "DOUBLE":
                    double_cells.add((_key(qid, ts), i, j + 1))
                    continue
                a, b = brute.legacy_text(v, legacy[j]), default_text(v, default[j])
                if a != b:
                    expected.add((_key(qid, ts), i, j + 1, names[j], a, b))
    got = service_logs.legacy_output_differences(spark, sf).collect()
    plain = {(_key(r.query_id, r.downloaded_at), r.row_no, r.column_no, r.column_name, r.legacy_value, r.default_value)
             for r in got if (_key(r.query_id, r.downloaded_at), r.row_no, r.column_no) not in double_cells}
    assert plain == expected
    assert all(r.legacy_value != r.default_value for r in got)
