"""Predicting whether a run's query will outlast its polling budget.

Every run with valid budget settings gets a probability; those with a submitted query are the
examples to learn from, the others have no label (split ``new``).  Features come from the
run's arguments (polling budget, target, hour of submission) and from the
stored SQL text the job would pick (size, joins, grouping, windows, ordering,
literal lists); budget and sizes enter on a log scale.  The label is whether the job gave up on the query while it was
still queued or running.  A logistic regression (Spark MLlib, trained on the
executors) learns from the earlier 80% of runs by submission time and is
judged on the later 20%, so no future run leaks into training.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.session import materialize
from sqlferry.functions import text as T
from sqlferry.functions.sqltext import code_only, count_matches
from sqlferry.operators.polls import WAITING_STATES, query_summary
from sqlferry.operators.runs import resolve_all_requests, resolve_job_arguments
from sqlferry.sources.tables import read_table

TRAIN_FRACTION = 0.8
FEATURES = [
    "log_budget", "retry", "delay", "warehouse", "hour", "sql_chars", "joins",
    "group_by", "windows", "order_by", "list_items", "unions",
]


def text_features(uploads: DataFrame) -> DataFrame:
    """Numeric features of each stored file's SQL text (zero for undecodable files)."""
    code = F.coalesce(code_only(T.decode_utf8(F.col("body"))), F.lit(""))
    return uploads.select(
        F.col("object_key"),
        F.log1p(F.char_length(code)).alias("sql_chars"),
        count_matches(code, r"(?i)\bjoin\b").cast("double").alias("joins"),
        count_matches(code, r"(?i)\bgroup\s+by\b").cast("double").alias("group_by"),
        count_matches(code, r"(?i)\bover\s*\(").cast("double").alias("windows"),
        count_matches(code, r"(?i)\border\s+by\b").cast("double").alias("order_by"),
        F.log1p(count_matches(code, ",")).alias("list_items"),
        count_matches(code, r"(?i)\b(?:union|intersect|except)\b").cast("double").alias("unions"),
    )


def examples(runs: DataFrame, uploads: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per run with valid budget settings and query it submitted, if any; ``label`` is NULL without one."""
    args = resolve_job_arguments(runs).where(F.col("retry").isNotNull() & F.col("delay").isNotNull())
    submitted = runs.dropDuplicates(["run_id"]).select("run_id", "submitted_at")
    picked = resolve_all_requests(runs, uploads).select("run_id", "object_key")
    queries = query_summary(polls).select("query_id", "run_id", F.col("final.status").alias("status"))
    joined = (
        args.join(submitted, "run_id")
        .join(queries, "run_id", "left")
        .join(picked, "run_id", "left")
        .join(text_features(uploads), "object_key", "left")
    )
    text_cols = [c for c in FEATURES if c not in ("log_budget", "retry", "delay", "warehouse", "hour")]
    return joined.select(
        "run_id",
        "query_id",
        "submitted_at",
        (F.lit(20) + F.col("retry").cast("bigint") * F.col("delay")).cast("double").alias("budget_s"),
        F.log1p(F.lit(20) + F.col("retry").cast("bigint") * F.col("delay")).alias("log_budget"),
        F.col("retry").cast("double").alias("retry"),
        F.col("delay").cast("double").alias("delay"),
        (F.col("target") == "warehouse").cast("double").alias("warehouse"),
        F.hour("submitted_at").cast("double").alias("hour"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in text_cols],
        F.when(F.col("query_id").isNotNull(), F.coalesce(F.col("status").isin(*WAITING_STATES), F.lit(False)).cast("double")).alias("label"),
    )


def split_by_time(data: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark the earliest ``fraction`` of labelled rows by submission time as training."""
    cut = data.where("label IS NOT NULL").select(F.percentile_approx(F.unix_micros("submitted_at"), fraction, 10_000).alias("c")).first()["c"]
    early = F.unix_micros("submitted_at") <= F.lit(cut)
    return data.withColumn("split", F.when(F.col("label").isNull(), "new").when(early, "train").otherwise("test"))


def train_and_predict(data: DataFrame) -> DataFrame:
    """Fit on the training split; score every row with the fitted coefficients.

    The fitted model is applied as a column expression (a logistic function of
    a weighted sum), so scoring runs in generated code without a model object
    being shipped to the executors.
    """
    labelled = materialize(split_by_time(data), "timeout-examples")
    train = labelled.where(F.col("split") == "train")
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    # Weight the rarer class up so that a few timeouts are not ignored.
    weighted = F.when(F.col("label") == 1.0, F.lit(1.0 - positives)).otherwise(F.lit(max(positives, 1e-6)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train.withColumn("w", weighted))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.1, standardization=True
    ).fit(assembled)
    weights = model.coefficients.toArray().tolist()
    score = F.lit(float(model.intercept))
    for name, w in zip(FEATURES, weights):
        score = score + F.lit(float(w)) * F.col(name)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return labelled.select(
        "run_id",
        "query_id",
        "split",
        F.col("label").cast("int").alias("timed_out"),
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("predicted"),
        "budget_s",
    )


def predict_query_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = examples(
        read_table(spark, tables_dir, "job_runs"),
        read_table(spark, tables_dir, "sql_uploads"),
        read_table(spark, tables_dir, "query_polls"),
    )
    return train_and_predict(data)
