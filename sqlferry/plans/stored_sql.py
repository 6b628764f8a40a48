"""Jobs that run stored SQL: the load job, its reload mode, dry runs and writers.

Jobs that write take their output root from the session's checkpoint folder (a
fresh sub-folder per call) and return what the output dataset holds afterwards,
read back from the written files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.functions import text as T
from sqlferry.operators import datasets as D
from sqlferry.operators import uploads as U
from sqlferry.operators.convert import as_name_value_rows, preview, stringify_columns
from sqlferry.operators.sql import is_query_fault, run_sql
from sqlferry.plans import acceptance as A
from sqlferry.plans.stored_query import run_stored_query as run_job
from sqlferry.session import new_work_dir
from sqlferry.sources.tables import LAKE_TABLES, read_table, register_lake_tables

# Parallel Spark jobs submitted when many independent SQL texts must run.
TEXT_PARALLELISM = 8
DEMO_OUTPUT = "reports:stored_query_results"
DEMO_USER = "loader"


def _lake(spark: SparkSession, tables_dir: str) -> None:
    register_lake_tables(spark, tables_dir, LAKE_TABLES)


def _acceptance(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    _lake(spark, tables_dir)
    return run_sql(spark, text)


def sql_revenue_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_REVENUE_BY_NATION)


def sql_filter_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_FILTER_PROJECT)


def sql_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_OUTER_JOIN)


def sql_semi_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_SEMI_ANTI)


def sql_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_ROLLUP)


def sql_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_WINDOW)


def sql_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_TOP_K)


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_SET_OPS)


def sql_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _acceptance(spark, tables_dir, A.SQL_SCALARS)


# A stored text as users upload them: byte-order mark, comment, CRLF, trailing ';'.
RUN_SQL_TEXT = "\ufeff-- order count and exact revenue per nation\r\n" + A.SQL_REVENUE_BY_NATION.replace(
    "\n", "\r\n"
) + ";\r\n"


def run_sql_job(spark: SparkSession, tables_dir: str, text: str = RUN_SQL_TEXT) -> DataFrame:
    """One SQL text over the lake tables, as column names and text values per row."""
    _lake(spark, tables_dir)
    return as_name_value_rows(run_sql(spark, text))


def stringify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringify_columns(read_table(spark, tables_dir, "events"))


def preview_orders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    orders = read_table(spark, tables_dir, "orders")
    return preview(orders, [F.desc("o_totalprice"), F.asc("o_orderkey")], n)


def _documents_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stringify_columns(read_table(spark, tables_dir, "documents"))


def append_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the documents table (as text) to a fresh dataset and read it back."""
    root = new_work_dir(spark, "datasets")
    D.append_dataset(spark, _documents_as_text(spark, tables_dir), root, "corpus:documents", "archivist")
    return D.read_dataset(spark, root, "corpus:documents")


def reload_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload a dataset from a table computed from that same dataset."""
    root = new_work_dir(spark, "datasets")
    ref = "corpus:documents"
    D.append_dataset(spark, _documents_as_text(spark, tables_dir), root, ref, "archivist")
    current = D.read_dataset(spark, root, ref)
    names = read_table(spark, tables_dir, "documents").columns
    rebuilt = current.select(*[F.col("row_values")[i].alias(n) for i, n in enumerate(names)])
    D.reload_dataset(spark, rebuilt, root, ref, "curator")
    return D.read_dataset(spark, root, ref)


# Predicate that callers of the empty-result check pass; here, a price floor.
SKIP_IF_EMPTY_PREDICATE = "o_totalprice > 100000"


def skip_if_empty_orders(
    spark: SparkSession, tables_dir: str, predicate: str = SKIP_IF_EMPTY_PREDICATE
) -> DataFrame:
    """Write filtered orders only when there are any; report rows and whether written."""
    root = new_work_dir(spark, "datasets")
    table = stringify_columns(read_table(spark, tables_dir, "orders").where(predicate))
    result = D.append_dataset(spark, table, root, "sales:large_orders", DEMO_USER)
    return spark.createDataFrame(
        [(result.rows, result.status == "written")], "rows bigint, written boolean"
    )


# A stored file that analysts run every day.
DAILY_DATASET, DAILY_FILE = "sqlstore:adhoc", "daily_events.sql"


def run_stored_query(
    spark: SparkSession, tables_dir: str, sql_dataset: str = DAILY_DATASET, file_name: str = DAILY_FILE,
    output_dataset: str = DEMO_OUTPUT, user: str = DEMO_USER,
) -> DataFrame:
    """The job on one stored file, into a fresh output root; the output dataset read back."""
    _lake(spark, tables_dir)
    root = new_work_dir(spark, "datasets")
    run_job(spark, read_table(spark, tables_dir, "sql_uploads"), sql_dataset, file_name, root, output_dataset, user)
    return D.read_dataset(spark, root, output_dataset).select("column_names", "row_values")


def reload_stored_query(
    spark: SparkSession, tables_dir: str, sql_dataset: str = DAILY_DATASET, file_name: str = DAILY_FILE,
    output_dataset: str = DEMO_OUTPUT, user: str = DEMO_USER,
) -> DataFrame:
    """The job in full-reload mode over a dataset that already holds another user's rows."""
    _lake(spark, tables_dir)
    root = new_work_dir(spark, "datasets")
    uploads = read_table(spark, tables_dir, "sql_uploads")
    run_job(spark, uploads, sql_dataset, file_name, root, output_dataset, "earlier_user")
    run_job(spark, uploads, sql_dataset, file_name, root, output_dataset, user, full_reload=True)
    return D.read_dataset(spark, root, output_dataset).select("column_names", "row_values")


# Queries counted by one Spark job.
TEXTS_PER_COUNT = 16


def _count_rows(queries: list[DataFrame]) -> list[tuple[str, int | None]]:
    """Status and number of rows of each query, all counted by one job; if one of them fails, each by its own."""
    counts = [q.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, q in enumerate(queries)]
    try:
        found = dict(reduce(DataFrame.union, counts).collect())
        return [("ok", found[i]) for i in range(len(queries))]
    except Exception as error:
        if not is_query_fault(error):
            raise
        return [("failed", None)] if len(queries) == 1 else [_count_rows([q])[0] for q in queries]


def dry_run_texts(spark: SparkSession, texts: list[tuple[str, str]]) -> list[tuple[str, str, int | None]]:
    """Count the rows of each ``(digest, text)``; ``(digest, status, rows)`` each.

    Texts that Spark resolves to the same query, as they differ in comments or layout only, are counted
    once.  Counting jobs are submitted from a small thread pool, so the cluster runs several at once.
    """

    def resolved(item: tuple[str, str]) -> tuple[int, DataFrame] | None:
        try:
            query = run_sql(spark, item[1])
            return query.semanticHash(), query
        except Exception as error:
            if not is_query_fault(error):
                raise
            return None

    with ThreadPoolExecutor(max_workers=TEXT_PARALLELISM) as pool:
        same: dict[int, list[tuple[DataFrame, list[str]]]] = {}
        outcomes = []
        for (digest, _), found in zip(texts, pool.map(resolved, texts)):
            if found is None:
                outcomes.append((digest, "failed", None))
                continue
            alike = same.setdefault(found[0], [])
            digests = next((d for query, d in alike if query.sameSemantics(found[1])), None)
            if digests is None:
                alike.append((found[1], digests := []))
            digests.append(digest)
        distinct = [pair for alike in same.values() for pair in alike]
        parts = [distinct[i : i + TEXTS_PER_COUNT] for i in range(0, len(distinct), TEXTS_PER_COUNT)]
        for part, counted in zip(parts, pool.map(lambda part: _count_rows([query for query, _ in part]), parts)):
            outcomes += [(digest, *result) for (_, digests), result in zip(part, counted) for digest in digests]
    return outcomes


def check_all_stored_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run every stored file once per distinct text; status and row count per file."""
    _lake(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "sql_uploads")
    decoded = uploads.select(
        F.col("object_key").alias("path"),
        T.decode_utf8(F.col("body")).alias("sql_text"),
        F.sha2(F.col("body"), 256).alias("digest"),
    )
    status = (
        F.when(F.col("sql_text").isNull(), "not_utf8").when(T.is_blank(F.col("sql_text")), "empty").otherwise("ok")
    )
    files = decoded.withColumn("pre", status)
    distinct = files.where(F.col("pre") == "ok").select("digest", "sql_text").dropDuplicates(["digest"])
    texts = [(r["digest"], r["sql_text"]) for r in distinct.toLocalIterator()]
    outcomes = spark.createDataFrame(dry_run_texts(spark, texts), "digest string, run_status string, result_rows bigint")
    return files.join(outcomes, "digest", "left").select(
        "path",
        F.when(F.col("pre") == "ok", F.col("run_status")).otherwise(F.col("pre")).alias("status"),
        F.when(F.col("pre") == "ok", F.col("result_rows")).alias("result_rows"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the jobs above return for their fixed parameters.

RUN_SQL_SQL = f"""SELECT ['n_name', 'order_count', 'revenue'] AS column_names,
       [n_name, CAST(order_count AS VARCHAR), CAST(revenue AS VARCHAR)] AS row_values
FROM ({A.SQL_REVENUE_BY_NATION})"""


def _ts_text(c: str) -> str:
    """Spark's text for a timestamp: no trailing zeros in the fraction."""
    return (
        f"CASE WHEN contains(CAST({c} AS VARCHAR), '.') "
        f"THEN rtrim(rtrim(CAST({c} AS VARCHAR), '0'), '.') ELSE CAST({c} AS VARCHAR) END"
    )


STRINGIFY_EVENTS_SQL = f"""SELECT CAST(event_id AS VARCHAR) AS event_id, {_ts_text('ts')} AS ts,
       CAST(user_id AS VARCHAR) AS user_id, event_type, CAST(value AS VARCHAR) AS value, props
FROM events"""


def _shown(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'NULL' WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END"
    )


_ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]

PREVIEW_ROWS_SQL = f"""WITH top AS (SELECT * FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS position,
       [{', '.join(f"'{c}'" for c in _ORDER_COLUMNS)}] AS column_names,
       [{', '.join(_shown(_ts_text(c) if c == 'o_orderdate' else f'CAST({c} AS VARCHAR)') for c in _ORDER_COLUMNS)}] AS row_values
FROM top"""

SKIP_IF_EMPTY_SQL = f"""SELECT count(*) AS rows, count(*) > 0 AS written FROM orders WHERE {SKIP_IF_EMPTY_PREDICATE}"""

_DOCUMENT_ROWS = """['doc_id', 'text', 'lang', 'source', 'n_chars'] AS column_names,
       [CAST(doc_id AS VARCHAR), text, lang, source, CAST(n_chars AS VARCHAR)] AS row_values
FROM documents"""

APPEND_DATASET_SQL = f"""SELECT 'archivist' AS "user", {_DOCUMENT_ROWS}"""

RELOAD_DATASET_SQL = f"""SELECT 'curator' AS "user", {_DOCUMENT_ROWS}"""
