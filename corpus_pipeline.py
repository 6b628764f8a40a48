"""From raw documents to token shards, stage by stage.

Each stage reads what the one before it kept, as a Parquet table under the shared checkpoint
folder, so a lost executor costs a task and a failed run can be looked into.  The numbers of the rows
that a stage picks are stored too: Spark then knows their size, and does not shuffle the texts to
find them where the numbers fit into every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm import decontaminate, jobs, mixing, ngram_join, toxicity
from sqlferry.llm.words import carry_row
from sqlferry.session import materialize
from sqlferry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < jobs.TOXIC_AT).select("row.*")


def number_rows(docs: DataFrame) -> DataFrame:
    """Every row packed as ``row`` with a ``number`` of its own, as rows may repeat an id or have none."""
    return materialize(carry_row(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id; rows without an id come last."""
    rows = number_rows(docs)
    groups = ngram_join.near_duplicates(rows.select("number", "row.text"), doc_id="number").select(F.col("doc_id").alias("number"), "component_id")
    by_id = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number")
    kept = groups.join(rows, "number").groupBy("component_id").agg(F.min(by_id)["number"].alias("number"))
    return rows.join(materialize(kept.select("number"), "kept"), "number", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage; each row is judged by its own text."""
    rows = number_rows(docs)
    leaks = decontaminate.find_leaks(rows.select("number", "row.text"), read_table(spark, tables_dir, "benchmark"), doc_id="number")
    found = materialize(leaks.select(F.col("doc_id").alias("number")).distinct(), "leaks")
    return rows.join(found, "number", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; repeated documents appear once per copy."""
    return mixing.shuffled(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards in the order of the mix and describe every document from them."""
    return jobs.tokens_of(docs, order=["shard", "place"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token shards", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
