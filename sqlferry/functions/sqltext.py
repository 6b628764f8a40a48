"""Light reading of SQL text with column expressions: comments, literals, table names.

This does not parse SQL.  It removes comments and quoted literals, then reads the text from the
innermost parentheses outwards: in each piece it takes the table name of each item of a FROM list
and after each JOIN, leaving out common table expressions defined in the same text.  It serves
impact analysis and features, where an occasional miss is acceptable; running a text always goes
through Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whichever starts first decides: a quoted text may hold comment marks, and a comment quotes.
_STRING = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_QUOTED_OR_COMMENT = r"(?s)(" + _STRING + r"|`[^`]*`)|--[^\n]*|/\*.*?\*/"
_PART = r"(?:`[^`]+`|[A-Za-z_][A-Za-z0-9_]*+)"
_NAME = _PART + r"(?:\." + _PART + ")*+"
# FROM that does not start a FROM clause.
_OTHER_FROM = r"(?i)\b(?:(?:extract|trim|substring|substr|overlay)\s*(\()[^()]*?|distinct\s+)\bfrom\b"
_INNERMOST = r"\(([^()]*)\)"
_TABLE_AFTER_JOIN = r"(?i)\bjoin\s+(" + _NAME + r")(?!\s*\[)"
# A FROM clause up to the next clause keyword.
_FROM_CLAUSE = (
    r"(?is)\bfrom\s+(.*?)(?=\b(?:where|group|order|having|limit|union|intersect|except|join|"
    r"inner|left|right|full|cross|on|window|qualify)\b|\)|;|$)"
)
_CTE_NAME = r"(?i)(?:\bwith(?:\s+recursive)?|,)\s*(" + _PART + r")\s+as\s*\("


def _without_comments(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, _QUOTED_OR_COMMENT, "$1 "), r"` \.", "`.")


def code_only(text: Column) -> Column:
    """Text without comments and string literals."""
    return F.regexp_replace(_without_comments(text), _STRING, "''")


def _names_in(piece: Column) -> Column:
    """Table names in a piece of code whose inner parentheses were replaced by ``[]``."""
    items = F.flatten(F.transform(F.regexp_extract_all(piece, F.lit(_FROM_CLAUSE), 1), lambda c: F.split(c, ",")))
    listed = F.transform(items, lambda i: F.regexp_extract(F.trim(i), r"^\s*(" + _NAME + r")(?!\s*\[)", 1))
    return F.concat(listed, F.regexp_extract_all(piece, F.lit(_TABLE_AFTER_JOIN), 1))


def referenced_tables(text: Column) -> Column:
    """Distinct lower-case names read after FROM/JOIN, minus CTE names."""
    code = F.regexp_replace(code_only(text), _OTHER_FROM, " $1")
    ctes = F.regexp_extract_all(code, F.lit(_CTE_NAME), 1)

    def unwrap(state: Column, _: Column) -> Column:
        inner = F.flatten(F.transform(F.regexp_extract_all(state["code"], F.lit(_INNERMOST), 1), _names_in))
        return F.struct(
            F.regexp_replace(state["code"], _INNERMOST, "[]").alias("code"), F.concat(state["names"], inner).alias("names")
        )

    # As many steps as there are parentheses; those after the outermost pair change nothing.
    steps = F.sequence(F.lit(0), F.regexp_count(code, F.lit(r"\(")))
    start = F.struct(code.alias("code"), F.array().cast("array<string>").alias("names"))
    found = F.aggregate(steps, start, unwrap, lambda s: F.concat(s["names"], _names_in(s["code"])))
    plain = lambda names: F.transform(names, lambda n: F.lower(F.replace(n, F.lit("`"), F.lit(""))))
    return F.array_distinct(F.array_except(plain(F.filter(found, lambda n: n != "")), plain(ctes)))


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(f"({pattern})"), 1))
