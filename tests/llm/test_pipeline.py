"""The stages of the corpus pipeline on small rows made up for these tests."""

import random

import corpus_pipeline
from sqlferry.llm.mixing import mix_sources
from sqlferry.session import materialize


def prose(rng, n):
    return " ".join("".join(rng.choice(["th", "er", "on", "an", "re", "in"]) for _ in range(4)) for _ in range(n))


def test_tokens_keep_the_order_of_the_mix(spark):
    rng = random.Random(3)
    # Ids follow sources; the small source is taken more than once.
    rows = [(i, prose(rng, 30), "a" if i < 20 else "b") for i in range(200)]
    mixed = materialize(corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string"), ""))
    want = [r.doc_id for r in mixed.orderBy("shard", "place").collect()]
    got = [r.doc_id for r in corpus_pipeline.encode(spark, mixed, "").orderBy("start").collect()]
    assert got == want and got != sorted(got)
    assert len(set(want)) < len(want)
    assert sum(a == b for a, b in zip(got, got[1:])) < (len(want) - len(set(want))) / 2


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(4)
    twice, no_id, both, alone = (prose(rng, 60) for _ in range(4))
    rows = [(7, twice), (7, twice), (None, no_id), (None, no_id), (None, both), (9, both + " more"), (8, both), (3, alone), (4, None), (5, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    want = [(7, twice), (None, no_id), (8, both), (3, alone), (4, None), (5, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_leaks_go_whatever_their_ids(spark, scratch):
    rng = random.Random(5)
    item, clean = prose(rng, 40), prose(rng, 60)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"before {item} after"), (4, item), (4, clean), (None, None), (5, "")]
    kept = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[2:]))


def test_mix_replaces_columns_named_like_its_own(spark):
    rows = [(i, prose(random.Random(i), 30), "ab"[i % 2], "x", "y") for i in range(20)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard string, place string"), "")
    assert mixed.columns == ["doc_id", "text", "source", "shard", "place"] and materialize(mixed).where("shard = 0").count() > 0


def test_mixing_does_not_shuffle_texts_by_source(spark, scratch):
    rows = [(i, " ".join(str((i * 7919 + k * k) % 100_003) for k in range(80)), "abc"[i % 3]) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{scratch}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # less than the texts, more than any table about them
    try:
        mixed = mix_sources(spark.read.parquet(f"{scratch}/docs"))
        plan = mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
