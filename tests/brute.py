"""Plain-Python statements of the result-file rules, used as brute-force references."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

NULL_TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def split_records(body: str):
    """Character-by-character RFC 4180 reader; returns (records, closed)."""
    records, record, field = [], [], []
    i, n, quoted, at_start, any_content = 0, len(body), False, True, False
    while i < n:
        ch = body[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and body[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                field.append(ch)
        elif ch == '"' and at_start:
            quoted, at_start, any_content = True, False, True
        elif ch == ",":
            record.append("".join(field))
            field, at_start, any_content = [], True, True
        elif ch == "\n":
            record.append("".join(field))
            records.append(record)
            record, field, at_start, any_content = [], [], True, False
        else:
            field.append(ch)
            at_start, any_content = False, True
        i += 1
    if quoted:
        record.append("".join(field))
        records.append(record)
        return records, False
    if any_content or field:
        record.append("".join(field))
        records.append(record)
    return records, True


def rename(header):
    out = []
    for i, name in enumerate(header):
        if name == "":
            out.append(f"Unnamed: {i}")
            continue
        seen = sum(1 for x in header[:i] if x == name)
        out.append(f"{name}.{seen}" if seen else name)
    return out


def file_rows(body: str):
    """(names, rows) under read_result_csv rules; rows empty for wide records."""
    if body == "":
        return None, []
    records, _ = split_records(body)
    header, data = records[0], records[1:]
    width = len(header)
    if any(len(r) > width for r in data):
        return rename(header), []
    return rename(header), [r + [None] * (width - len(r)) for r in data]


INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
PADDED = re.compile(r"[+-]?0[0-9]")


def _fits(v: str) -> bool:
    return -(2**63) <= int(v) < 2**63


def default_type(vals):
    nn = [v for v in vals if v is not None]
    if not nn:
        return "STRING"
    if all(INTEGER.fullmatch(v) and not PADDED.match(v) and _fits(v) for v in nn):
        return "BIGINT"
    if all(DECIMAL.fullmatch(v) and not PADDED.match(v) for v in nn):
        return "DOUBLE"
    if all(v.lower() in ("true", "false") for v in nn):
        return "BOOLEAN"
    return "STRING"


def legacy_type(vals):
    if not vals:
        return "STRING"
    nn = [v for v in vals if v is not None]
    if not nn:
        return "DOUBLE"
    if all(INTEGER.fullmatch(v) for v in nn):
        if not all(_fits(v) for v in nn):
            return "STRING"
        return "BIGINT" if len(nn) == len(vals) else "DOUBLE"
    if all(DECIMAL.fullmatch(v) for v in nn):
        return "DOUBLE"
    if len(nn) == len(vals) and all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in nn):
        return "BOOLEAN"
    return "STRING"


def legacy_text(v, kind):
    if v is None:
        return "nan"
    if kind == "BIGINT":
        return str(int(v))
    if kind == "DOUBLE":
        return repr(float(v))
    if kind == "BOOLEAN":
        return "True" if v.lower() == "true" else "False"
    return v


def good_files(tables_dir: str):
    """{(query_id, downloaded_at): body} of successful CSV downloads."""
    t = pq.read_table(f"{tables_dir}/result_exports.parquet").to_pylist()
    out = {}
    for r in t:
        if r["http_status"] == 200 and r["content_type"] == "text/csv":
            out[(r["query_id"], r["downloaded_at"])] = r["body"]
    return out
