"""Python works on result files in slices of bytes, however many files arrive at once."""

import tracemalloc

import pyarrow as pa

from sqlferry.functions import batches, inference
from sqlferry.sources import result_files


def test_many_files_are_parsed_in_slices():
    body = "a,b\n" + "1,2\n" * 50_000
    parts = list(result_files.parse_csv.func(iter([pa.array([body] * 40 + [None, ""])])))
    assert sum(map(len, parts)) == 42
    assert max(map(len, parts)) * len(body) <= batches.SLICE_BYTES + 2 * len(body)
    assert [len(r) for p in parts for r in p.field("records").to_pylist()] == [50_000] * 40 + [0, 0]


def test_legacy_text_is_rendered_in_slices():
    records = pa.array([[["1.50", None]] * 20_000] * 20)
    kinds = pa.array([["DOUBLE", "STRING"]] * 20)
    parts = list(inference._render_legacy.func(iter([(records, kinds)])))
    assert len(parts) > 1 and sum(map(len, parts)) == 20
    assert all(r == [["1.5", "nan"]] * 20_000 for p in parts for r in p.to_pylist())


def _python_bytes(run) -> int:
    """The most memory that Python's own objects took meanwhile."""
    tracemalloc.start()
    try:
        assert sum(map(len, run())) == 1
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parsing_one_large_file_takes_little_more_than_its_text():
    body = "name,amount\n" + "some text,1.50\n" * 100_000
    bodies = pa.array([body])
    assert _python_bytes(lambda: result_files.parse_csv.func(iter([bodies]))) < 3 * len(body)


def test_rendering_one_large_file_takes_less_than_its_text():
    records = pa.array([[["some text", "1.50"]] * 100_000])
    kinds = pa.array([["STRING", "DOUBLE"]])
    assert _python_bytes(lambda: inference._render_legacy.func(iter([(records, kinds)]))) < records.nbytes
