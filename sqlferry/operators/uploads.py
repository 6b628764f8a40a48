"""Operators over the listing of uploaded SQL files.

The listing has one row per stored object: ``object_key``, ``size_bytes``,
``last_modified``, ``etag`` and ``body`` (the bytes as uploaded).  Everything
here is a projection, a filter or a keyed aggregation, so it scales with the
listing and never moves a body to the driver except for the one file a caller
explicitly fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions import text as T
from sqlferry.functions import uploads as U
from sqlferry.functions.refs import parse_dataset_ref
from sqlferry.operators.runs import UPLOAD_NAMES_CTE


class QueryNotFound(LookupError):
    """No stored file answers to the requested name, or the file is empty."""


class NotUtf8(ValueError):
    """The picked stored file is not valid UTF-8."""


def parse_upload_names(uploads: DataFrame) -> DataFrame:
    """Split each object key into uploader, dataset id, upload time and logical name."""
    key = F.col("object_key")
    return uploads.select(key.alias("path"), *U.key_fields(key))


def list_dataset_files(uploads: DataFrame, ref: str) -> DataFrame:
    """Every file stored under one dataset reference, at any folder depth."""
    prefix = parse_dataset_ref(ref).prefix
    return uploads.where(U.under_prefix(F.col("object_key"), prefix)).select(
        F.col("object_key").alias("path"),
        F.col("size_bytes").alias("length"),
        F.col("last_modified").alias("modification_time"),
    )


def read_stored_queries(uploads: DataFrame) -> DataFrame:
    """Decode every body as strict UTF-8 and flag empty and undecodable files."""
    sql_text = T.decode_utf8(F.col("body"))
    status = (
        F.when(sql_text.isNull(), "not_utf8")
        .when(T.is_blank(sql_text), "empty")
        .otherwise("ok")
    )
    return uploads.select(
        F.col("object_key").alias("path"),
        sql_text.alias("sql_text"),
        status.alias("status"),
        F.char_length(sql_text).cast("bigint").alias("chars"),
    )


def candidates(uploads: DataFrame, ref: str, file_name: str) -> DataFrame:
    """Uploads under the dataset whose logical name equals ``file_name`` exactly."""
    prefix = parse_dataset_ref(ref).prefix
    key = F.col("object_key")
    return uploads.where(U.under_prefix(key, prefix)).where(U.logical_name(key) == file_name)


def find_stored_query(uploads: DataFrame, ref: str, file_name: str) -> DataFrame:
    """The first matching file in key order, decoded; zero rows when none matches.

    The winner is chosen on the key alone; only its body is decoded, so bad bytes
    in files that are not picked never matter.  Decoding is strict: the returned
    frame raises when the picked body is not UTF-8.
    """
    winner = (
        candidates(uploads, ref, file_name)
        .select("object_key", "body")
        .orderBy("object_key")
        .limit(1)
    )
    key = F.col("object_key")
    return winner.select(
        key.alias("path"),
        U.epoch_of(F.get(U.pieces(key), 2)).alias("upload_epoch"),
        F.when(T.is_utf8(F.col("body")), F.col("body").cast("string"))
        .otherwise(F.raise_error(F.concat(F.lit("stored file is not valid UTF-8: "), key)))
        .alias("sql_text"),
    )


def fetch_sql_text(uploads: DataFrame, ref: str, file_name: str, pick: str = "first") -> tuple[str, str]:
    """Bring the one picked SQL text to the driver: ``(path, text)``.

    ``pick="first"`` takes the smallest key, ``pick="latest"`` the newest upload (largest epoch,
    then largest key; keys without an epoch come last).  Raises :class:`QueryNotFound` when no
    file matches or the text is blank, and :class:`NotUtf8` when the picked body does not decode.
    """
    if pick not in ("first", "latest"):
        raise ValueError(f"pick must be 'first' or 'latest', not {pick!r}")
    key = F.col("object_key")
    newest = [F.desc_nulls_last("epoch"), F.desc("object_key")]
    winner = (
        candidates(uploads, ref, file_name)
        .select("object_key", "body", U.epoch_of(F.get(U.pieces(key), 2)).alias("epoch"))
        .orderBy(*(newest if pick == "latest" else [key]))
        .limit(1)
        .select("object_key", T.decode_utf8(F.col("body")).alias("sql_text"))
        .collect()
    )
    if not winner:
        raise QueryNotFound(f"stored file {file_name!r} is missing in dataset {ref.strip()!r}")
    path, sql_text = winner[0]["object_key"], winner[0]["sql_text"]
    if sql_text is None:
        raise NotUtf8(f"stored file {path!r} is not valid UTF-8")
    if sql_text.lstrip(T.BYTE_ORDER_MARK).strip() == "":
        raise QueryNotFound(f"stored file {path!r} for {file_name!r} is empty")
    return path, sql_text


def _named_uploads(uploads: DataFrame) -> DataFrame:
    key = F.col("object_key")
    return uploads.select(
        key.alias("path"), *U.key_fields(key), "last_modified", "body"
    ).where(F.col("file_name") != "")


def latest_stored_query(uploads: DataFrame) -> DataFrame:
    """The most recent upload of every logical name in every SQL dataset.

    Largest epoch wins, uploads without an epoch lose to all others, and ties go
    to the largest key.  One keyed aggregation with map-side combining.
    """
    named = _named_uploads(uploads)
    rank = F.struct(
        F.col("upload_epoch").isNotNull(), F.col("upload_epoch"), F.col("path"), F.col("user_id")
    )
    best = F.max(rank)
    return (
        named.groupBy("domain", "dataset_name", "file_name")
        .agg(best.alias("w"), F.count(F.lit(1)).alias("versions"))
        .select(
            "domain",
            "dataset_name",
            "file_name",
            F.col("w.path").alias("path"),
            F.col("w.upload_epoch").alias("upload_epoch"),
            F.col("w.user_id").alias("user_id"),
            "versions",
        )
    )


def stored_query_versions(uploads: DataFrame) -> DataFrame:
    """Upload count, uploaders, distinct texts and epoch range per logical name."""
    named = _named_uploads(uploads)
    return named.groupBy("domain", "dataset_name", "file_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("user_id").alias("uploaders"),
        # Bodies are compared through a digest so the aggregation state stays small.
        F.count_distinct(F.sha2(F.col("body"), 256)).alias("distinct_bodies"),
        F.min("upload_epoch").alias("first_epoch"),
        F.max("upload_epoch").alias("last_epoch"),
        F.max("last_modified").alias("last_modified"),
    )


def validate_uploads(uploads: DataFrame, users: DataFrame) -> DataFrame:
    """One row per upload with problems, listed in a fixed order.

    The uploader check joins the user registry, a fixed-size table; Spark
    broadcasts it when its statistics say it is small and shuffles otherwise.
    """
    key = F.col("object_key")
    p = U.pieces(key)
    known = users.select(F.col("user_id").alias("_uploader")).distinct()
    body = F.col("body")
    text = T.decode_utf8(body)
    n = F.size(p)
    checks = [
        ("no_logical_name", n < 4),
        ("bad_epoch", (n >= 4) & ~F.coalesce(F.get(p, 2).rlike(U.EPOCH_PATTERN), F.lit(False))),
        ("unknown_uploader", (n >= 4) & F.col("_uploader").isNull()),
        ("empty", (F.octet_length(body) == 0) | F.coalesce(T.is_blank(text), F.lit(False))),
        ("not_utf8", text.isNull()),
        ("byte_order_mark", F.coalesce(text.startswith(T.BYTE_ORDER_MARK), F.lit(False))),
        ("size_mismatch", F.col("size_bytes") != F.octet_length(body)),
        ("etag_mismatch", F.col("etag") != F.concat(F.lit('"'), F.md5(body), F.lit('"'))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    with_user = uploads.join(
        known, F.get(U.pieces(uploads["object_key"]), 0) == F.col("_uploader"), "left"
    )
    return (
        with_user.select(key.alias("path"), problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the operators above return.

PARSE_UPLOAD_NAMES_SQL = f"""WITH {UPLOAD_NAMES_CTE}
SELECT path, domain, dataset_name, user_id, dataset_id, upload_epoch, file_name FROM uploads_parsed"""

LIST_DATASET_FILES_SQL = """SELECT object_key AS path, size_bytes AS length, last_modified AS modification_time
FROM sql_uploads WHERE starts_with(object_key, 'sqlstore/queries/')"""

LATEST_STORED_QUERY_SQL = f"""WITH {UPLOAD_NAMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain, dataset_name, file_name
                               ORDER BY upload_epoch IS NULL, upload_epoch DESC, path DESC) AS rn,
         count(*) OVER (PARTITION BY domain, dataset_name, file_name) AS versions
  FROM uploads_parsed WHERE file_name <> '')
SELECT domain, dataset_name, file_name, path, upload_epoch, user_id, versions FROM ranked WHERE rn = 1"""

STORED_QUERY_VERSIONS_SQL = f"""WITH {UPLOAD_NAMES_CTE}
SELECT u.domain, u.dataset_name, u.file_name, count(*) AS versions, count(DISTINCT u.user_id) AS uploaders,
       count(DISTINCT s.body) AS distinct_bodies, min(u.upload_epoch) AS first_epoch,
       max(u.upload_epoch) AS last_epoch, max(s.last_modified) AS last_modified
FROM uploads_parsed u JOIN sql_uploads s ON s.object_key = u.path
WHERE u.file_name <> ''
GROUP BY u.domain, u.dataset_name, u.file_name"""
