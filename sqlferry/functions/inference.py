"""Type inference over text values, and rendering typed values back as text.

Two rule sets exist.  The default rules never lose information: zero-padded
numbers and integers beyond BIGINT stay text.  The legacy rules reproduce what
a pandas CSV load followed by ``astype(str)`` produced: padded integers become
numbers, an integer column with a missing value becomes floating point, and a
missing value prints as ``nan``.

Every rule works on an array of optional strings (one column of one file) and
is built from higher-order array functions, so typing a file is a projection of
its row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlferry.functions.batches import RecordLists, byte_slices, records_of

# Missing-value markers recognised by the pandas CSV loader (exact match).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ZERO_PADDED = r"^[+-]?0[0-9]"
# Spellings of booleans that the legacy loader turns into True and False.
LEGACY_BOOLEANS = ("True", "TRUE", "true", "False", "FALSE", "false")


def null_if_token(v: Column) -> Column:
    return F.when(v.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def normalize_values(values: Column) -> Column:
    """Replace missing-value markers in an array of strings with NULL."""
    return F.transform(values, null_if_token)


def _fits_bigint(v: Column) -> Column:
    return v.try_cast("bigint").isNotNull()


def default_type(values: Column) -> Column:
    """Inferred type of one column (array of optional strings)."""
    nn = F.filter(values, lambda v: v.isNotNull())
    return (
        F.when(F.size(nn) == 0, "STRING")
        .when(
            F.forall(nn, lambda v: v.rlike(INTEGER) & ~v.rlike(ZERO_PADDED) & _fits_bigint(v)),
            "BIGINT",
        )
        .when(F.forall(nn, lambda v: v.rlike(DECIMAL) & ~v.rlike(ZERO_PADDED)), "DOUBLE")
        .when(F.forall(nn, lambda v: F.lower(v).isin("true", "false")), "BOOLEAN")
        .otherwise("STRING")
    )


def legacy_type(values: Column) -> Column:
    """Type the legacy loader gave one column (array of optional strings)."""
    nn = F.filter(values, lambda v: v.isNotNull())
    has_null = F.size(nn) < F.size(values)
    return (
        F.when(F.size(values) == 0, "STRING")
        .when(F.size(nn) == 0, "DOUBLE")
        .when(
            F.forall(nn, lambda v: v.rlike(INTEGER)),
            F.when(F.exists(nn, lambda v: ~_fits_bigint(v)), "STRING")
            .when(has_null, "DOUBLE")
            .otherwise("BIGINT"),
        )
        .when(F.forall(nn, lambda v: v.rlike(DECIMAL)), "DOUBLE")
        .when(~has_null & F.forall(nn, lambda v: v.isin(*LEGACY_BOOLEANS)), "BOOLEAN")
        .otherwise("STRING")
    )


def column_values(records: Column, j: Column) -> Column:
    """Column ``j`` (0-based) of an array of records."""
    return F.transform(records, lambda r: F.get(r, j))


def per_column(records: Column, width: Column, rule) -> Column:
    """Array with ``rule`` applied to each column of the records."""
    return F.when(
        width > 0,
        F.transform(F.sequence(F.lit(0), width - 1), lambda j: rule(column_values(records, j))),
    ).otherwise(F.array().cast("array<string>"))


def null_counts(records: Column, width: Column) -> Column:
    return F.when(
        width > 0,
        F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda j: F.size(F.filter(column_values(records, j), lambda v: v.isNull())).cast("bigint"),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def default_text(v: Column, kind: Column) -> Column:
    """A value typed by the default rules, then cast to STRING under Spark SQL rules."""
    return (
        F.when(kind == "BIGINT", v.try_cast("bigint").cast("string"))
        .when(kind == "DOUBLE", v.try_cast("double").cast("string"))
        .when(kind == "BOOLEAN", v.try_cast("boolean").cast("string"))
        .otherwise(v)
    )


def _legacy_partial(v: Column, kind: Column) -> Column:
    """Legacy text for all but floating-point values, which keep their source text."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind == "BIGINT", v.try_cast("bigint").cast("string"))
        .when(kind == "BOOLEAN", F.when(F.lower(v) == "true", "True").otherwise("False"))
        .otherwise(v)
    )


def _float_texts(vals, kinds):
    return [
        "nan" if v is None else (repr(float(v)) if k == "DOUBLE" else v)
        for v, k in zip(vals, kinds)
    ]


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _render_legacy(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Final legacy text per record of a file: DOUBLE entries in Python's shortest
    round-trip form, missing values as ``nan``."""
    for records, kinds in batches:
        for part in byte_slices(pa.RecordBatch.from_arrays([records, kinds], ["records", "kinds"])):
            out = RecordLists()
            for row, kinds_of_file in enumerate(part["kinds"].to_pylist()):
                file = records_of(part["records"], row)
                out.add(None if file is None else (_float_texts(r, kinds_of_file) for r in file))
            yield out.column()


# Kept out of optimizer rewrites: a filter inferred from exploding the rendered
# records must not be pushed below the projection that calls the UDF.
_render_legacy = _render_legacy.asNondeterministic()


def legacy_records_text(records: Column, kinds: Column) -> Column:
    """Render a file's normalized records under its per-column legacy types."""
    partial = F.transform(records, lambda r: F.zip_with(r, kinds, _legacy_partial))
    return _render_legacy(partial, kinds)
