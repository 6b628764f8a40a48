"""Impact analysis and lineage of stored queries.

``stored_query_table_refs`` lists the tables each decodable stored file reads.
``dataset_lineage`` links every output dataset to the stored files its runs
used, those files to their SQL dataset and to the tables they read, and tables
to registered datasets; it then follows the links to a fixed point with one
join per step, cutting lineage with a table written under the checkpoint folder
each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.session import materialize
from sqlferry.functions import text as T
from sqlferry.functions import uploads as U
from sqlferry.functions.sqltext import referenced_tables
from sqlferry.operators.runs import requests, resolve_all_requests
from sqlferry.sources.tables import LAKE_TABLES, read_table


def table_refs(uploads: DataFrame, lake_tables: tuple[str, ...] = LAKE_TABLES) -> DataFrame:
    """One row per stored file and table name it reads, with the kind of name."""
    key = F.col("object_key")
    text = T.decode_utf8(F.col("body"))
    files = uploads.where(text.isNotNull()).select(
        key.alias("path"), *U.key_fields(key), F.explode(referenced_tables(text)).alias("table_name")
    )
    kind = F.when(F.col("table_name").isin(*lake_tables), "lake_table").otherwise("unknown")
    return files.select(
        "path", "domain", "dataset_name", "file_name", "table_name", kind.alias("kind")
    )


def stored_query_table_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_refs(read_table(spark, tables_dir, "sql_uploads"))


def lineage_edges(runs: DataFrame, uploads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Direct dependencies as (node, upstream, kind) with typed node names."""
    picked = resolve_all_requests(runs, uploads).where(F.col("object_key").isNotNull())
    reqs = requests(runs).select("run_id", "sql_dataset", "output_dataset")
    used = reqs.join(picked.select("run_id", "object_key"), "run_id").select(
        F.concat(F.lit("dataset:"), "output_dataset").alias("node"),
        F.concat(F.lit("file:"), "object_key").alias("upstream"),
        "sql_dataset",
    ).distinct()
    file_to_sql = used.select(
        F.col("upstream").alias("node"), F.concat(F.lit("dataset:"), "sql_dataset").alias("upstream")
    )
    refs = table_refs(uploads).select(
        F.concat(F.lit("file:"), "path").alias("node"), F.concat(F.lit("table:"), "table_name").alias("upstream")
    )
    # A table name read by a query is the registered dataset of that name:
    # lake tables by bare name, other datasets as domain.dataset_name.
    named = datasets.select(
        F.when(F.col("dataset_type") == "lake_table", F.lower("dataset_name"))
        .otherwise(F.lower(F.concat_ws(".", "domain", "dataset_name")))
        .alias("_t"),
        F.concat(F.lit("dataset:"), F.concat_ws(":", "domain", "dataset_name")).alias("upstream"),
    )
    table_to_ds = named.select(F.concat(F.lit("table:"), "_t").alias("node"), "upstream")
    return (
        used.select("node", "upstream")
        .unionByName(file_to_sql)
        .unionByName(refs)
        .unionByName(table_to_ds)
        .distinct()
    )


def closure(spark: SparkSession, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """All (start, upstream, depth) reachable from ``starts`` (column ``node``).

    Each step joins the frontier with the edges and keeps pairs not seen
    before; it stops when a step adds nothing.
    """
    edges = materialize(edges, "lineage-edges")
    reach = starts.select(F.col("node").alias("start"), F.col("node").alias("upstream"), F.lit(0).alias("depth"))
    frontier = reach
    step = 0
    while True:
        step += 1
        nxt = (
            frontier.join(edges.withColumnRenamed("upstream", "_up"), frontier.upstream == edges.node)
            .select("start", F.col("_up").alias("upstream"), F.lit(step).alias("depth"))
            .join(reach.select("start", "upstream"), ["start", "upstream"], "left_anti")
            .distinct()
        )
        nxt = materialize(nxt, "lineage-step")
        if nxt.isEmpty():
            break
        reach = materialize(reach.unionByName(nxt), "lineage-reach")
        frontier = nxt
    return reach.where(F.col("depth") > 0)


def dataset_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upstream file, table and dataset of each output dataset, with hop count."""
    runs = read_table(spark, tables_dir, "job_runs")
    uploads = read_table(spark, tables_dir, "sql_uploads")
    datasets = read_table(spark, tables_dir, "datasets")
    edges = lineage_edges(runs, uploads, datasets)
    outputs = datasets.where(F.col("dataset_type") == "output").select(
        F.concat(F.lit("dataset:"), F.concat_ws(":", "domain", "dataset_name")).alias("node")
    )
    reach = closure(spark, edges, outputs)
    kind = F.substring_index("upstream", ":", 1)
    return reach.select(
        F.substr("start", F.lit(len("dataset:") + 1)).alias("output_dataset"),
        kind.alias("upstream_kind"),
        F.expr("substring(upstream, length(substring_index(upstream, ':', 1)) + 2)").alias("upstream"),
        F.col("depth").cast("int").alias("depth"),
    )
