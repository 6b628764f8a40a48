"""Running stored SQL texts with Spark SQL.

A stored text may start with a byte-order mark and end with ``;``, comments and
white space; those are removed.  The remaining text is wrapped as a subquery,
``SELECT * FROM (<text>)``, which accepts exactly one query (SELECT, WITH,
VALUES or a set operation) and turns commands such as ``DROP`` or ``INSERT``,
several statements, or no statement into a parse error, before anything runs.
Table names resolve in the caller's session, normally the lake tables (see
:func:`sqlferry.sources.tables.register_lake_tables`).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from sqlferry.functions.text import BYTE_ORDER_MARK


class NotAQuery(ValueError):
    """The text is blank, or is not exactly one query."""


# Error classes that lie in the query or its data: cardinality, data, syntax and names,
# unsupported features.  Anything else (storage, lost executors) is not the query's fault.
QUERY_FAULT = re.compile(r"SQLSTATE: (21|22|42|0A)")


def is_query_fault(error: Exception) -> bool:
    """Whether running the same text again would fail again."""
    return isinstance(error, (NotAQuery, ParseException, AnalysisException)) or bool(QUERY_FAULT.search(str(error)))


# Quoted parts, comments, brackets, semicolons, white space, and runs of anything else.
_PIECE = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<skip>--[^\n]*|/\*|[\s;]+)|[()]|[^\s'"`();/-]+|.""", re.DOTALL
)
_COMMENT_MARK = re.compile(r"/\*|\*/")


def _comment_end(text: str, start: int) -> int | None:
    """Where the comment that opens before ``start`` ends, if it does; comments nest."""
    depth, end = 1, start
    while depth:
        mark = _COMMENT_MARK.search(text, end)
        if not mark:
            return None
        depth, end = depth + (1 if mark[0] == "/*" else -1), mark.end()
    return end


def prepare_sql(text: str) -> str:
    """The text up to its last word: no byte-order mark, trailing ``;``, white space or comments.

    A text that closes more brackets than it opened is refused, as it would end the
    subquery that it is wrapped in.
    """
    body = text.removeprefix(BYTE_ORDER_MARK)
    end = depth = at = 0
    while piece := _PIECE.match(body, at):
        at = piece.end()
        if piece["skip"] == "/*":
            at = _comment_end(body, at)
            if at is None:  # left for Spark to refuse
                return body
        elif piece["skip"] is None:
            end = piece.end()
            depth += {"(": 1, ")": -1}.get(piece[0], 0)
            if depth < 0:
                raise NotAQuery("the SQL text closes a bracket that it did not open")
    if end == 0:
        raise NotAQuery("the SQL text holds no statement")
    return body[:end]


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """One query over the session's tables, as a lazy DataFrame.

    Parse and analysis errors (several statements, a command, unknown tables,
    columns or functions) raise here; nothing is executed until an action.
    """
    return spark.sql(f"SELECT * FROM (\n{prepare_sql(text)}\n)")
