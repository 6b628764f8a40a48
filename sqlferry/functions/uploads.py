"""Upload object keys: ``<domain>/<dataset>/[sub/]<USER>_<DATASET_ID>_<EPOCH>_<NAME>``.

The logical file name is everything after the third underscore of the last path
segment, or the empty string when the segment has fewer than four pieces.  An
uploader id that itself contains ``_`` shifts every later field; that ambiguity
is part of the key format and is kept, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An upload time is one to eighteen ASCII digits, so it always fits a BIGINT.
EPOCH_PATTERN = r"^[0-9]{1,18}\z"


def segment(key: Column) -> Column:
    """Last ``/``-separated part of a key."""
    return F.substring_index(key, "/", -1)


def pieces(key: Column) -> Column:
    return F.split(segment(key), "_", -1)


def logical_name(key: Column) -> Column:
    p = pieces(key)
    return F.when(F.size(p) >= 4, F.array_join(F.slice(p, 4, F.size(p)), "_")).otherwise(
        F.lit("")
    )


def epoch_of(text: Column) -> Column:
    """Epoch text as BIGINT when it is one to eighteen digits, else NULL."""
    return F.when(text.rlike(EPOCH_PATTERN), text.try_cast("bigint"))


def key_fields(key: Column) -> list[Column]:
    """Columns parsed from an object key, named as the upload listing names them."""
    p = pieces(key)
    parts = F.split(key, "/", -1)
    return [
        F.get(parts, 0).alias("domain"),
        F.get(parts, 1).alias("dataset_name"),
        F.get(p, 0).alias("user_id"),
        F.get(p, 1).alias("dataset_id"),
        epoch_of(F.get(p, 2)).alias("upload_epoch"),
        logical_name(key).alias("file_name"),
    ]


def under_prefix(key: Column, prefix: str) -> Column:
    """True when the key lies under ``prefix`` (compared byte for byte)."""
    return key.startswith(F.lit(prefix))
