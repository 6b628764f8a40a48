"""Values, names and users that could be changed by a trip through an output dataset."""

import pytest
from pyspark.sql import functions as F
from sqlferry.operators.sql import NotAQuery, prepare_sql, run_sql
from sqlferry.plans import acceptance, lineage
from sqlferry.sources import files


def test_sql_guard(spark):
    assert run_sql(spark, "SELECT 1 AS a; -- done").count() == 1
    assert run_sql(spark, "SELECT ';)--' AS a /* ) */ ;\n").first().a == ";)--"
    for text in ("SELECT 1 AS a) UNION ALL (SELECT 2", "-- nothing\n;", ""):
        with pytest.raises(NotAQuery):
            prepare_sql(text)


def test_long_lineage_chain_is_complete(spark, monkeypatch):
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(12)], "node string, upstream string")
    found = lineage.closure(spark, edges, spark.createDataFrame([("n0",)], "node string"))
    assert found.agg(F.count("*"), F.max("depth")).first()[:] == (12, 12)
    assert not hasattr(lineage, "MAX_STEPS")


def test_rollup_of_an_empty_table_has_a_grand_total(spark, sf):
    spark.read.parquet(f"{sf}/lineitem.parquet").limit(0).createOrReplaceTempView("lineitem")
    assert [tuple(r) for r in spark.sql(acceptance.SQL_ROLLUP).collect()] == [(None, None, 0, 0)]


def test_comments_nest():
    assert prepare_sql("SELECT /* a /* b */ ) */ 1 AS x /* ; /* */ */") == "SELECT /* a /* b */ ) */ 1 AS x"
    assert prepare_sql("SELECT 1 /* open") == "SELECT 1 /* open"
