"""Physical plans: pushdown, single evaluation of Python, and shuffle counts."""

import contextlib
import io

from sqlferry.operators.sql import run_sql
from sqlferry.plans import catalog, service_logs, stored_sql
from sqlferry.sources.tables import register_lake_tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_prefix_filter_reaches_the_scan(spark, sf):
    text = plan(catalog.list_dataset_files(spark, sf))
    assert "StringStartsWith(object_key,sqlstore/queries/)" in text
    assert "body" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_stored_query_filters_reach_the_scan(spark, sf):
    register_lake_tables(spark, sf)
    text = plan(run_sql(spark, "SELECT o_orderkey FROM orders WHERE o_totalprice > 400000;"))
    assert "GreaterThan(o_totalprice,400000.0)" in text
    assert "ReadSchema: struct<o_orderkey:bigint,o_totalprice:double>" in text


def test_text_conversion_stays_in_the_jvm(spark, sf):
    text = plan(stored_sql.stringify_events(spark, sf))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_result_files_are_parsed_once(spark, sf):
    assert plan(service_logs.read_result_csv(spark, sf)).count("ArrowEvalPython (") == 1


def test_status_summary_shuffles_once(spark, sf):
    assert plan(service_logs.latest_query_status(spark, sf)).count("Exchange (") == 1


def test_access_check_reads_the_run_log_once(spark, sf):
    text = plan(catalog.write_access_violations(spark, sf))
    assert text.count("job_runs.parquet") == 1
