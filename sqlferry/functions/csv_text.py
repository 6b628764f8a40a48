"""Tokenizing one CSV document held in a string (RFC 4180 with LF record ends).

``,`` separates fields, ``"`` quotes, ``""`` inside quotes is one quote, and a
quoted field may hold ``,``, LF and CRLF.  Records end at an unquoted LF; a
final LF starts no record.  Unquoted text is kept exactly (nothing trimmed),
and a quote inside unquoted text is an ordinary character.

This is the only per-row Python in the result path: Spark hands whole files to
it in Arrow batches through :func:`sqlferry.sources.result_files.parse_csv`, and
every later step (renaming, null markers, typing, rendering) is a Spark
expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import TypeVar

T = TypeVar("T")

# Quoted field | run of plain text | separator | record end | lone quote.
_TOKEN = re.compile(r'"[^"]*(?:""[^"]*)*"(?!")|[^,\n"]+|,|\n|"')


def read_records(body: str) -> Iterator[tuple[list[str], bool]]:
    """The document's records of fields, one after the other, as ``(record, closed)``.

    ``closed`` is False for a last record that ends inside a quoted field, whose
    text then runs to the end of the document.
    """
    record: list[str] = []
    field: list[str] = []
    started = False  # the current record has content or a separator
    pos, end = 0, len(body)
    while pos < end:
        m = _TOKEN.match(body, pos)
        tok = m.group(0)
        pos = m.end()
        if tok == ",":
            record.append("".join(field))
            field = []
            started = True
        elif tok == "\n":
            record.append("".join(field))
            yield record, True
            record, field, started = [], [], False
        elif tok[0] == '"' and field:
            # A quote inside unquoted text is an ordinary character.
            field.append('"')
            pos = m.start() + 1
        elif tok[0] == '"':
            if len(tok) >= 2:
                field.append(tok[1:-1].replace('""', '"'))
                started = True
            else:
                # An opening quote with no closing quote before the end.
                record.append(body[pos:].replace('""', '"'))
                yield record, False
                return
        else:
            field.append(tok)
            started = True
    if started or field:
        record.append("".join(field))
        yield record, True


def tokenize(body: str) -> tuple[list[list[str]], bool]:
    """All records of a document, and whether its last quoted field is closed."""
    found = list(read_records(body))
    return [record for record, _ in found], all(closed for _, closed in found)


def parse_document(body: str | None, keep: Callable[[Iterator[list[str]]], T] = list) -> tuple[list[str] | None, T, str | None, int | None]:
    """``(header, data_records, problem, bad_record)`` for one document.

    The data records are what ``keep`` makes of them; it gets them one by one, so
    that a large document need not be held as Python lists.

    ``problem`` is the first of ``unclosed_quote``, ``too_many_fields``,
    ``too_few_fields`` or ``no_header`` found in file order; ``bad_record`` is
    the 1-based data record where it was found, 0 for the header.
    """
    if body is None or body == "":
        return None, keep(iter(())), ("no_header" if body == "" else None), None
    records = read_records(body)
    header, closed = next(records)
    width, last = len(header), 0
    problem, bad = None, None

    def data() -> Iterator[list[str]]:
        nonlocal closed, last, problem, bad
        for last, (record, closed) in enumerate(records, start=1):
            if problem is None and len(record) != width:
                problem, bad = "too_many_fields" if len(record) > width else "too_few_fields", last
            yield record

    kept = keep(data())
    if not closed and (problem is None or bad >= last):
        problem, bad = "unclosed_quote", last
    return header, kept, problem, bad
