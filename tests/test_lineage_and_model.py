"""Table references, lineage closure and the timeout model."""

from pyspark.sql import functions as F

from sqlferry.functions.sqltext import referenced_tables
from sqlferry.operators.runs import resolve_job_arguments
from sqlferry.plans import lineage, timeout_model
from sqlferry.sources.tables import read_table


def test_referenced_tables_skip_comments_literals_and_ctes(spark):
    # Made-up SQL texts.
    texts = [
        ("-- FROM ghost\nSELECT 'FROM fake' FROM orders o JOIN customer c ON 1=1", ["orders", "customer"]),
        ("WITH s AS (SELECT * FROM supplier) SELECT * FROM s JOIN Nation", ["supplier", "nation"]),
        ("/* join x */ SELECT count(*) FROM lake.events", ["lake.events"]),
        ("SELECT * FROM orders o, customer AS c, (SELECT 1) s WHERE o_custkey = c_custkey", ["orders", "customer"]),
        ("SELECT * FROM part\nWHERE p_size IN (SELECT s_suppkey FROM supplier)", ["part", "supplier"]),
        ("SELECT * FROM (SELECT * FROM part) p, supplier", ["part", "supplier"]),
        ("SELECT * FROM `orders`, `lake`.`my events` e", ["orders", "lake.my events"]),
        ("SELECT '--' AS x FROM nation", ["nation"]),
        ("SELECT extract(HOUR FROM ts), a IS DISTINCT FROM b FROM events", ["events"]),
        ("SELECT * FROM range(10) JOIN (SELECT max(n) FROM (SELECT count(*) n FROM region)) USING (id) /* 'a */ JOIN part -- it's", ["region", "part"]),
        ("SELECT 'it\\'s' FROM nation WHERE x = ' FROM y'", ["nation"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [sorted(r[0]) for r in df.select(referenced_tables(F.col("t"))).collect()]
    assert got == [sorted(e) for _, e in texts]


def test_lineage_closure_matches_breadth_first_search(spark, sf):
    edges_df = lineage.lineage_edges(
        read_table(spark, sf, "job_runs"), read_table(spark, sf, "sql_uploads"), read_table(spark, sf, "datasets")
    )
    edges = {}
    for r in edges_df.collect():
        edges.setdefault(r.node, set()).add(r.upstream)
    got = {(r.output_dataset, r.upstream_kind, r.upstream, r.depth) for r in lineage.dataset_lineage(spark, sf).collect()}
    outputs = {r.output_dataset for r in lineage.dataset_lineage(spark, sf).select("output_dataset").distinct().collect()}
    expected = set()
    for out in outputs:
        start = f"dataset:{out}"
        depth, frontier, seen = 0, {start}, {start}
        while frontier:
            depth += 1
            nxt = {u for n in frontier for u in edges.get(n, ())} - seen
            for u in nxt:
                kind, _, name = u.partition(":")
                expected.add((out, kind, name, depth))
            seen |= nxt
            frontier = nxt
    assert got == expected
    assert any(k == "dataset" and u.startswith("lake:") for _, k, u, _ in got)


def test_timeout_model_beats_chance_on_held_out_runs(spark, data_dir):
    # The smaller tables hold only a handful of later timeouts; measure on sf0.1.
    scored = timeout_model.predict_query_timeout(spark, f"{data_dir}/sf0.1")
    test = scored.where("split = 'test'").select("timed_out", "probability").collect()
    pos = [r.probability for r in test if r.timed_out == 1]
    neg = [r.probability for r in test if r.timed_out == 0]
    assert test and scored.where("split = 'train'").count() > len(test)
    assert len(pos) >= 20 and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6


def test_timeout_model_scores_runs_without_a_query(spark, sf):
    runs = read_table(spark, sf, "job_runs")
    valid = resolve_job_arguments(runs).where("retry IS NOT NULL AND delay IS NOT NULL").select("run_id").distinct()
    scored = timeout_model.predict_query_timeout(spark, sf)
    assert scored.where("probability BETWEEN 0 AND 1").select("run_id").distinct().count() == valid.count()
    new = scored.where("split = 'new'")
    assert new.count() > 0 and new.where("query_id IS NOT NULL OR timed_out IS NOT NULL").count() == 0
