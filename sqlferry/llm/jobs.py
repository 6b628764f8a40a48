"""The operators applied to a lake's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Every job takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.llm import decontaminate, language_mixture, line_dedup, line_quality, minhash, mixing, ngram_join, pitman_yor, token_alignment, token_store, toxicity, url_filter
from sqlferry.llm.words import remainder
from sqlferry.session import materialize, new_work_dir
from sqlferry.sources.tables import read_table

# What the crawl allows or blocks whatever the classifier says.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


TOXIC_AT = 0.7


def toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out third.

    At most ``max_labelled`` labels are used, those with the smallest hashes of their ids, half of
    them toxic if there are so many.  Their ids are sent to the documents, so that no text is shuffled.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & (remainder(F.col("doc_id"), 3) != 1)).select("doc_id", "toxic")
    half = [usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2) for toxic in (0, 1)]
    labelled = docs.select("doc_id", "text").join(F.broadcast(half[0].union(half[1])), "doc_id")
    return toxicity.fit(materialize(labelled, "labelled-texts"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "row.doc_id", (remainder(F.col("row.doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles, directly or through others."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles, directly or through others."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, model)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "blocked_score")


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def judge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality verdict for every document."""
    judged = line_quality.judge_lines(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"
    )


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's place."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into compressed shards, then describe every document from the files."""
    return tokens_of(read_table(spark, tables_dir, "documents"))


def tokens_of(docs: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Encode ``docs`` into shards, laid out by the columns ``order`` or else by id, and describe every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_dir(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, tokenizer, path, order=order)
    return token_store.read_digests(docs.sparkSession, path)


def align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as spec, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.align_documents(read_table(spark, tables_dir, "documents"), spec.read(), model.read())


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.groupBy("row.doc_id", "size", "source_size", "target").agg((F.col("size") * F.count("shard")).alias("taken"), F.collect_list("shard").alias("shards"))


def name_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_mixture.fit(docs.where(remainder(F.col("doc_id"), 4) != 2))
    named = language_mixture.predict(docs.select("doc_id", "text"), model)
    return named.select("row.doc_id", (remainder(F.col("row.doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned outside the held-out seventh."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model, counts = pitman_yor.fit(docs.where(remainder(F.col("doc_id"), 7) != 2))
    scored = pitman_yor.score(docs, model, counts)
    return scored.select("doc_id", (remainder(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
