"""Reading one CSV file that is too large for any single machine, with many tasks.

Spark cuts the file into byte ranges that end at line feeds, but a line feed inside a quoted field
ends no record, and a task cannot see from its own range whether it begins inside one.  So the file
is read twice:

1. Every range is followed from both possible beginnings.  What it reports is two answers: whether a
   quoted field is open at its end, and how many records begin in it.
2. Putting these answers together in order (one short row per range) tells how every range begins
   and the number of its first record.  Now each task cuts its own range into records.

Only a record that crosses a border travels: its pieces are joined by its number.

A folder is one file too, stored in parts as a large export is: the parts in the order of their names,
each ending with a line, are its text, and only the first begins with the header.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlferry.functions.csv_text import tokenize
from sqlferry.session import materialize

RANGE_BYTES = 64 << 20
_CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one is open at its start."""
    at = 0
    while True:
        if quoted or line.startswith('"', at):
            closing = _CLOSING.match(line, at if quoted else at + 1)
            if not closing:
                return True
            at, quoted = closing.end(), False
        # What follows up to the next comma is ordinary text, quotes included.
        at = line.find(",", at) + 1
        if at == 0 or line.find('"', at) < 0:
            return False


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Runs of consecutive lines of one range."""
    for batch in batches:
        lines, ranges = batch.column("line").to_pylist(), batch.column("range").to_pylist()
        first = 0
        while first < len(lines):
            stop = len(lines) if ranges[-1] == ranges[first] else next(i for i in range(first, len(lines)) if ranges[i] != ranges[first])
            yield ranges[first], lines[first:stop]
            first = stop


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range and per way to begin: records that begin in it, and whether it ends inside quotes."""
    found: dict[str, list] = {}
    for start, lines in _by_range(batches):
        state = found.setdefault(start, [False, 0, True, 0])
        for line in lines:
            for k in (0, 2):
                state[k + 1] += not state[k]
                if state[k] or '"' in line:
                    state[k] = ends_quoted(line, state[k])
    names = ["range", "open_if_closed", "records_if_closed", "open_if_open", "records_if_open"]
    yield pa.RecordBatch.from_pylist([dict(zip(names, (start, *state))) for start, state in found.items()], pa.schema(
        [("range", pa.string()), ("open_if_closed", pa.bool_()), ("records_if_closed", pa.int64()), ("open_if_open", pa.bool_()), ("records_if_open", pa.int64())]
    ))


def _cut(begins: dict[str, tuple[bool, int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, or pieces of records that cross a border, with their number, range and whether they are whole."""
    schema = pa.schema([("record", pa.int64()), ("range", pa.string()), ("whole", pa.bool_()), ("text", pa.string())])
    now, quoted, record, begun, piece = None, False, 0, False, []

    def rows(out: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    for start, lines in _by_range(batches):
        out = []
        if start != now:
            if piece:
                out.append((record, now, False, "\n".join(piece)))
            now, (quoted, record), begun, piece = start, begins[start], False, []
        for line in lines:
            if not quoted:
                record, begun = record + 1, True
            piece.append(line)
            if quoted or '"' in line:
                quoted = ends_quoted(line, quoted)
            if not quoted:
                out.append((record, start, begun, "\n".join(piece)))
                piece = []
        yield rows(out)
    if piece:
        yield rows([(record, now, False, "\n".join(piece))])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fields(records: pd.Series) -> pd.Series:
    return pd.Series([tokenize(r)[0][0] if r else [""] for r in records])


@contextmanager
def _ranges_of(spark: SparkSession, size: int):
    """Cut files into ranges of exactly ``size`` bytes, so that both readings see the same ones."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(size))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_records(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``record`` (1 for the header) and ``fields`` of every record of the file ``path``, or of the folder of its parts, as a stored table."""
    with _ranges_of(spark, range_bytes):
        # Sorts as the text runs: by part, then by place in the part.
        place = F.concat_ws("/", "_metadata.file_name", F.lpad(F.col("_metadata.file_block_start").cast("string"), 19, "0"))
        lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), place.alias("range"))
        kind = "range string, open_if_closed boolean, records_if_closed long, open_if_open boolean, records_if_open long"
        begins, quoted, record = {}, False, 0
        for r in sorted(lines.mapInArrow(_survey, kind).collect()):
            begins[r.range] = quoted, record
            record += r.records_if_open if quoted else r.records_if_closed
            quoted = r.open_if_open if quoted else r.open_if_closed
        cut = materialize(lines.mapInArrow(partial(_cut, begins), "record long, range string, whole boolean, text string"), "csv-records")
    pieces = cut.where("NOT whole").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("range", "text"))).alias("pieces"))
    joined = pieces.select("record", F.array_join("pieces.text", "\n").alias("text"))
    return cut.where("whole").select("record", "text").union(joined).select("record", _fields("text").alias("fields"))
