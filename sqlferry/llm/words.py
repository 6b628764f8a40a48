"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are parted by runs of space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that a lambda refers to is pasted into the lambda when a filter moves below its
    projection, and then runs once per array element; a value bound here does not.
    """
    return F.transform(F.array(value), body)[0]


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(text_or_empty(text), SPACES), "")


def word_count(text: Column) -> Column:
    """Number of words.  (``regexp_count`` would copy the whole text at every match.)"""
    return F.size(words(text)).cast("long")


def remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``; splits documents into stable folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def carry_row(df: DataFrame, name: str = "row") -> DataFrame:
    """Pack every column into one struct, so that no added column can clash with its names."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))
