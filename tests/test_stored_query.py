"""The load job: lookup rules, outcomes, text conversion and the SQL guard."""

import pytest
from sqlferry.operators import uploads as U
from sqlferry.operators.sql import NotAQuery, prepare_sql, run_sql
from sqlferry.plans.stored_query import run_stored_query
from sqlferry.sources.tables import register_lake_tables

UPLOAD_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp, etag string, body binary"


def _uploads(spark, files):
    rows = [(k, len(b), None, None, bytearray(b)) for k, b in files.items()]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


@pytest.fixture()
def uploads(spark):
    # Made-up upload keys covering the naming rules of the job.
    return _uploads(spark, {
        "sql_domain/queries/u1_ds1_1700000000_revenue.sql": b"SELECT n_name, n_regionkey FROM nation;\n",
        "sql_domain/queries/u1_ds1_1700000900_revenue.sql": b"SELECT 1 AS newer",
        "sql_domain/queries/u1_ds1_1700000001_sample_data_query.txt": b"SELECT n_name FROM nation WHERE n_nationkey < 0",
        "sql_domain/queries/day=1/u2_ds1_1700000002_nested.sql": b"\xef\xbb\xbfSELECT count(*) AS n FROM nation",
        "sql_domain/queries/u1_ds1_1700000003_Revenue.sql": b"SELECT 2 AS other_case",
        "sql_domain/queries/j_doe_ds1_1700000004_q.sql": b"SELECT 3 AS shifted",
        "sql_domain/queries/short.sql": b"SELECT 4",
        "sql_domain/queries/u1_ds1_1700000005_my q+%.sql": "SELECT 'é' AS accent".encode(),
        "sql_domain/queries/u1_ds1_1700000006_blank.sql": b"  \n\t",
        "sql_domain/queries/u1_ds1_1700000007_utf16.sql": b"\xff\xfeS\x00E\x00",
        "sql_domain/queries/u1_ds1_1700000008_drop.sql": b"DROP TABLE nation",
        "sql_domain/queries2/u1_ds1_1700000009_revenue2.sql": b"SELECT 5",
    })


def test_names_follow_the_key_format(spark, uploads):
    names = {r.path.split("/", 2)[-1]: r.file_name for r in U.parse_upload_names(uploads).collect()}
    assert names["u1_ds1_1700000001_sample_data_query.txt"] == "sample_data_query.txt"
    assert names["day=1/u2_ds1_1700000002_nested.sql"] == "nested.sql"
    assert names["j_doe_ds1_1700000004_q.sql"] == "1700000004_q.sql"
    assert names["short.sql"] == ""
    assert names["u1_ds1_1700000005_my q+%.sql"] == "my q+%.sql"


def test_first_in_key_order_wins_and_latest_is_available(spark, uploads):
    path, text = U.fetch_sql_text(uploads, "sql_domain:queries", "revenue.sql")
    assert path.endswith("1700000000_revenue.sql") and text.startswith("SELECT n_name")
    latest = {r.file_name: r.path for r in U.latest_stored_query(uploads).collect()}
    assert latest["revenue.sql"].endswith("1700000900_revenue.sql")
    assert [r.path for r in U.list_dataset_files(uploads, "sql_domain:queries").collect()].count(
        "sql_domain/queries2/u1_ds1_1700000009_revenue2.sql") == 0


def test_missing_blank_and_undecodable_files(spark, uploads):
    for name in ["absent.sql", "REVENUE.sql", "revenue.sql ", "blank.sql"]:
        with pytest.raises(U.QueryNotFound):
            U.fetch_sql_text(uploads, "sql_domain:queries", name)
    with pytest.raises(U.NotUtf8):
        U.fetch_sql_text(uploads, "sql_domain:queries", "utf16.sql")
    status = {r.path.rsplit("_", 1)[-1]: r.status for r in U.read_stored_queries(uploads).collect()}
    assert status["blank.sql"] == "empty" and status["utf16.sql"] == "not_utf8" and status["revenue.sql"] == "ok"


def test_sql_guard(spark, sf):
    register_lake_tables(spark, sf)
    assert prepare_sql("﻿SELECT 1;\r\n ;\n") == "SELECT 1"
    with pytest.raises(NotAQuery):
        prepare_sql(" ;\n")
    for bad in ["DROP TABLE nation", "SELECT 1; SELECT 2", "INSERT INTO nation VALUES (1, 'x', 1)", "SELECT * FROM nope"]:
        with pytest.raises(Exception):
            run_sql(spark, bad)
    assert spark.table("nation").count() == 25
    assert run_sql(spark, "WITH s AS (SELECT 1 AS a) SELECT a FROM s -- trailing comment").count() == 1


def test_warehouse_target_reads_in_ranges(spark, sf, uploads, scratch, monkeypatch):
    from pyspark.sql import DataFrameReader

    from sqlferry.plans.stored_query import Warehouse

    calls = []
    nation = spark.read.parquet(f"{sf}/nation.parquet")

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        # Stands in for a warehouse database: records the read and returns nation.
        calls.append((url, table, column, lowerBound, upperBound, numPartitions))
        return nation.select("n_name", "n_regionkey")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    wh = Warehouse("jdbc:example://warehouse/db", {"user": "u"}, "n_regionkey", 0, 5, 4)
    result = run_stored_query(spark, uploads, "sql_domain:queries", "revenue.sql", scratch, "sales:wh", "u9", warehouse=wh)
    assert result.rows == 25
    url, table, column, lower, upper, parts = calls[0]
    assert table == "(SELECT n_name, n_regionkey FROM nation) stored_query"
    assert (column, lower, upper, parts) == ("n_regionkey", 0, 5, 4)


def test_job_can_take_the_latest_upload(spark):
    # Made up for the test: two uploads of one name, the newer with the larger epoch but the smaller key.
    rows = [("d/s/a_x_200_q.sql", bytearray(b"SELECT 2")), ("d/s/b_x_100_q.sql", bytearray(b"SELECT 1")), ("d/s/c_x_old_q.sql", bytearray(b"\xff"))]
    uploads = spark.createDataFrame(rows[::-1], "object_key string, body binary")
    assert U.fetch_sql_text(uploads, "d:s", "q.sql", pick="latest") == ("d/s/a_x_200_q.sql", "SELECT 2")
    later = spark.createDataFrame([*rows, ("d/s/d_x_300_q.sql", bytearray(b"SELECT 3"))], "object_key string, body binary")
    assert U.fetch_sql_text(later, "d:s", "q.sql", pick="latest")[1] == "SELECT 3"
    assert U.fetch_sql_text(later, "d:s", "q.sql")[1] == "SELECT 2"
