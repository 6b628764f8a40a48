"""Reading stored files from folders, and typing text tables."""

import os

from pyspark.sql import functions as F

from sqlferry.operators import uploads as U
from sqlferry.sources.storage import result_files, upload_listing


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_upload_listing_from_a_folder(spark, scratch):
    # Made-up uploads laid out as a SQL dataset folder.
    _write(scratch, "sql_domain/queries/u1_ds1_1700000000_revenue.sql", b"SELECT 1 AS a")
    _write(scratch, "sql_domain/queries/day=1/u2_ds1_1700000002_nested.sql", b"SELECT 2 AS b")
    _write(scratch, "sql_domain/queries/u1_ds1_1700000005_my q+%.sql", b"SELECT 3 AS c")
    _write(scratch, "sql_domain/queries/u1_ds1_1700000006_empty.sql", b"")
    _write(scratch, "sql_domain/queries2/u1_ds1_1700000009_revenue.sql", b"SELECT 9")
    listing = upload_listing(spark, scratch, "sql_domain:queries")
    keys = sorted(r.object_key for r in listing.collect())
    assert keys == [
        "sql_domain/queries/day=1/u2_ds1_1700000002_nested.sql",
        "sql_domain/queries/u1_ds1_1700000000_revenue.sql",
        "sql_domain/queries/u1_ds1_1700000005_my q+%.sql",
    ]
    names = {r.file_name for r in U.parse_upload_names(listing).collect()}
    assert names == {"nested.sql", "revenue.sql", "my q+%.sql"}
    assert U.fetch_sql_text(listing, "sql_domain:queries", "my q+%.sql")[1] == "SELECT 3 AS c"
    everything = upload_listing(spark, scratch)
    assert everything.where(F.col("object_key").startswith("sql_domain/queries2/")).count() == 1
    assert U.validate_uploads(listing, spark.createDataFrame([("u1",), ("u2",)], "user_id string")).count() == 0


def test_result_files_from_a_folder(spark, scratch):
    # A made-up result file with quoting and a duplicate header.
    _write(scratch, "out/r1.csv", b'a,a,\n1,"x,y",\n2,"say ""hi""",z\n')
    rows = sorted((r.row_no, tuple(r.column_names), tuple(r.row_values)) for r in result_files(spark, f"{scratch}/out").collect())
    assert rows == [
        (1, ("a", "a.1", "Unnamed: 2"), ("1", "x,y", "")),
        (2, ("a", "a.1", "Unnamed: 2"), ("2", 'say "hi"', "z")),
    ]
