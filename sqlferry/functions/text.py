"""Decoding stored bytes and recognising blank text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# Text made only of white space (Unicode-aware) or nothing at all.
_BLANK = r"(?U)^\s*$"


def is_utf8(body: Column) -> Column:
    """True when the bytes are well-formed UTF-8; no byte is replaced or guessed."""
    return F.is_valid_utf8(body.cast("string"))


def decode_utf8(body: Column) -> Column:
    """Strict UTF-8 text of the bytes, NULL when they are not valid UTF-8."""
    return F.when(is_utf8(body), body.cast("string"))


def without_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text, ignoring a leading byte-order mark."""
    return without_bom(text).rlike(_BLANK)
