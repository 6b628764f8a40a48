"""One CSV file read by many tasks, against the reader of whole files."""

import random

import pytest

from sqlferry.functions.csv_text import tokenize
from sqlferry.sources.large_csv import ends_quoted, read_records


def write(scratch, text):
    path = f"{scratch}/file.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def made_up(rng, n):
    """Made-up records full of quotes, commas and line ends."""
    pieces = ['"', '""', ",", "\n", "\r\n", "a", "é", " ", "0", "long text " * 9]
    fields = ["".join(rng.choice(pieces) for _ in range(rng.randrange(6))) for _ in range(3 * n)]
    quoted = [f'"{f.replace(chr(34), chr(34) * 2)}"' if rng.random() < 0.8 or set(f) & set(',"\n\r') else f for f in fields]
    return "\n".join(",".join(quoted[3 * i : 3 * i + 3]) for i in range(n)) + rng.choice(["", "\n"])


@pytest.mark.parametrize("size", [150, 1000, 1 << 20])
def test_records_do_not_depend_on_ranges(spark, scratch, size):
    text = made_up(random.Random(size), 40)
    got = read_records(spark, write(scratch, text), size).orderBy("record").collect()
    assert [r.fields for r in got] == tokenize(text)[0]
    assert [r.record for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("text", ['a"b,c\nd"\n"e\nf"', 'x,"never\nclosed,1\n2', "\n\na\n", '"a"b"c,d\n"e""\n""f",g\n', ","])
def test_odd_quotes_and_empty_lines(spark, scratch, text):
    got = read_records(spark, write(scratch, text), 8).orderBy("record").collect()
    assert [r.fields for r in got] == tokenize(text)[0]


@pytest.mark.parametrize("size", [40, 1 << 20])
def test_a_folder_of_parts_is_one_file(spark, scratch, size):
    lines = made_up(random.Random(7), 40).split("\n")
    for part in range(5):  # quoted fields run on from part to part
        with open(f"{scratch}/part-{part:05}.txt", "w", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in lines[part * len(lines) // 5 : (part + 1) * len(lines) // 5])
    got = read_records(spark, scratch, size).orderBy("record").collect()
    assert [(r.record, r.fields) for r in got] == list(enumerate(tokenize("\n".join(lines) + "\n")[0], 1))


def test_lines_open_and_close_quotes():
    assert ends_quoted('a,"b', False) and not ends_quoted('b",c', True) and ends_quoted('b",c,"d', True)
    assert not ends_quoted('a"b', False) and ends_quoted('b""c', True) and not ends_quoted('"",""', False)
