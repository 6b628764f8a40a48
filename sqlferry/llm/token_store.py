"""Store token ids as grammar-compressed shards and read single documents back.

Documents are encoded whole, get an end id, and are laid out in ascending id order, or in the
order of other columns.  A shard holds consecutive documents.  Its ids are compressed by Re-Pair: the frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, never across two documents.

One row of the Parquet files is one shard:

``part``, ``shard``       the file part and the shard's number in it; together they give the order
``first_id``              where the shard's ids start within its part
``n_ids``                 how many ids it holds
``doc_ids``               the documents in order
``lengths``               ids per document (little-endian unsigned 64-bit)
``places``                first symbol of each document in ``symbols``, and the end (same form)
``base``                  symbols from here on are rules
``rules``                 two symbols per rule (32-bit); rules only use earlier ones
``rule_lengths``          ids that each rule stands for (64-bit)
``symbols``, ``width``    the compressed ids, ``width`` bytes each

Defined results: NULL and empty texts hold the end id only; rows that repeat a document id stand
next to each other and rows with a NULL id come first, unless other columns give the order.  An empty table gives no shards.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyarrow.compute import is_in
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END = 1
SHARD_IDS = 1 << 20
TABLE = 1 << 18  # cells of the pair count table
LAST_LATIN = "\u024f"
KNOWN_WORDS = 1 << 20  # that a task remembers before it starts anew


class Memo(dict):
    """Results of ``make``; starts anew when it holds ``KNOWN_WORDS`` of them."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[key] = self.make(key)
        return value


def word_pattern(spec: dict) -> str | None:
    """How a tokenizer cuts words into pieces, if it lower-cases texts and never looks across white space."""
    normal = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if normal != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, level = steps
    pattern = split["pattern"].get("Regex", "")
    whole = split["behavior"] == "Removed" and split["invert"] and r"[^\s\p{L}\p{N}]+" in pattern
    return None if not whole or level["use_regex"] or level["add_prefix_space"] else pattern


class WordEncoder:
    """Encodes texts word by word, remembering words and their pieces; for tokenizers with a :func:`word_pattern`."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        model, parts = self.tokenizer.model, json.loads(spec)
        self.cut = regex.compile(word_pattern(parts)).findall
        marks = "|".join(re.escape(t["content"]) for t in parts["added_tokens"])
        self.has_mark = re.compile(marks or "(?!)").search
        visible = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # Latin letters have two bytes each, so their visible forms are looked up one by one.
        shown_as = str.maketrans({c: visible(c)[0][0] for c in map(chr, range(0x80, ord(LAST_LATIN) + 1))})
        tokenize = model.tokenize

        def encode_piece(piece: str) -> bytes:
            # The vocabulary writes bytes as characters; ASCII stands for itself.
            shown = piece if piece.isascii() else piece.translate(shown_as) if max(piece) <= LAST_LATIN else visible(piece)[0][0]
            return array("I", [t.id for t in tokenize(shown)]).tobytes()

        self.pieces = Memo(encode_piece)
        self.words = Memo(self._word)

    def _word(self, word: str) -> bytes:
        # Printable Latin characters are in composed form whatever stands beside them.
        if word.isprintable() and (word.isascii() or max(word) <= LAST_LATIN) and not self.has_mark(word):
            pieces = self.cut(word.lower())
            return self.pieces[pieces[0]] if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids = self.words.__getitem__
        return [np.frombuffer(b"".join(map(ids, t.replace("\n", " ").split(" "))), np.uint32) for t in texts]


class TextEncoder(WordEncoder):
    """Encodes whole texts; for any other tokenizer."""

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def compress(ids: np.ndarray, ends: np.ndarray, rounds: int = 5, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over ``ids``, whose documents end before the positions ``ends``.

    Each round replaces every pair that occurs ``min_count`` times or more, the more frequent
    one where two compete for a place in the count table.  Returns symbols, first symbol per
    document (and the end), rules, and the number of the first rule.
    """
    base = int(ids.max(initial=END)) + 1
    now, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[ends - 1] = True
    rules: list[np.ndarray] = []
    made = 0
    for _ in range(rounds):
        a, b = now[:-1], now[1:]
        slot = (((a * np.uint32(2654435761)) ^ (b * np.uint32(2246822519))) >> np.uint32(14)).astype(np.int64)
        slot[np.flatnonzero(last[:-1])] = TABLE  # never a pair across documents
        count = np.bincount(slot, minlength=TABLE + 1)
        holder = np.zeros(TABLE + 1, np.int32)
        holder[slot] = np.arange(len(slot), dtype=np.int32)  # one pair per slot
        often = np.flatnonzero(count[:TABLE] >= min_count)
        pair_a, pair_b = a[holder[often]], b[holder[often]]
        number = np.full(TABLE + 1, -1, np.int32)
        number[often] = np.arange(len(often))
        pair = number[slot]
        at = np.flatnonzero(pair >= 0)
        pair = pair[at]
        same = (a[at] == pair_a[pair]) & (b[at] == pair_b[pair])
        at, pair = at[same], pair[same]
        # Pairs that overlap form runs; every other one is taken.
        start = np.ones(len(at), bool)
        start[1:] = np.diff(at) != 1
        offset = np.arange(len(at)) - np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
        at, pair = at[offset % 2 == 0], pair[offset % 2 == 0]
        uses = np.bincount(pair, minlength=len(often))
        kept = np.flatnonzero(uses >= min_count)
        if not len(kept):
            break
        name = np.full(len(often), -1)
        name[kept] = base + made + np.arange(len(kept))
        at, pair = at[name[pair] >= 0], pair[name[pair] >= 0]
        rules.append(np.stack([pair_a[kept], pair_b[kept]], 1))
        made += len(kept)
        now[at], last[at] = name[pair], last[at + 1]
        left = np.ones(len(now), bool)
        left[at + 1] = False
        now, last = now[left], last[left]
    places = np.concatenate([[0], np.flatnonzero(last) + 1])
    return now, places, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), base


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    length = np.zeros(len(rules), np.int64)
    todo = np.arange(len(rules))
    while len(todo):  # once per round of compression
        parts = rules[todo].astype(np.int64) - base
        own = np.where(parts < 0, 1, length[np.maximum(parts, 0)])
        done = (own > 0).all(1)
        length[todo[done]] = own[done].sum(1)
        todo = todo[~done]
    return length


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; any part of a shard's symbols can be expanded alone."""
    now = symbols.astype(np.uint32)
    while len(now) and now.max() >= base:
        rule = now >= base
        at = np.concatenate([[0], np.cumsum(1 + rule)])
        out = np.empty(at[-1], np.uint32)
        out[at[:-1]] = now
        pair = rules[now[rule] - base]
        out[at[:-1][rule]], out[at[:-1][rule] + 1] = pair[:, 0], pair[:, 1]
        now = out
    return now


SCHEMA = "part int, shard int, first_id bigint, n_ids bigint, doc_ids array<{}>, lengths binary, places binary, base int, rules binary, rule_lengths binary, symbols binary, width int"


def _pack(part: int, shard: int, first: int, doc_ids: list[pa.Array], ids: list[np.ndarray], doc_type: pa.DataType) -> pa.RecordBatch:
    length = np.array([len(x) for x in ids], np.int64)
    symbols, places, rules, base = compress(np.concatenate(ids), np.cumsum(length))
    width = 2 if base + len(rules) <= 1 << 16 else 4
    row = {
        "part": part, "shard": shard, "first_id": first, "n_ids": int(length.sum()), "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "lengths": length.tobytes(),
        "places": places.astype(np.int64).tobytes(), "base": base, "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": rule_lengths(rules, base).tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(), "width": width,
    }
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_type), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def _shards(spec: str, shard_ids: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    encoder = (WordEncoder if word_pattern(json.loads(spec)) else TextEncoder)(spec)
    shard = first = held = 0
    doc_ids: list[pa.Array] = []
    ids: list[np.ndarray] = []
    end = np.array([END], np.uint32)
    for batch in batches:
        for row in range(0, len(batch), 256):
            some = batch.slice(row, 256)
            new = [np.concatenate([x, end]) for x in encoder.encode([t or "" for t in some.column("text").to_pylist()])]
            doc_ids.append(some.column("doc_id"))
            ids += new
            held += sum(map(len, new))
            if held >= shard_ids:
                yield _pack(part, shard, first, doc_ids, ids, some.column("doc_id").type)
                shard, first, held, doc_ids, ids = shard + 1, first + held, 0, [], []
    if ids:
        yield _pack(part, shard, first, doc_ids, ids, doc_ids[0].type)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, doc_id: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS, order: Sequence[str] = ()) -> None:
    """Encode every row of ``docs`` with the tokenizer file ``tokenizer`` and write the shards to ``path``.

    Rows are laid out in ascending order of the columns ``order``, by default of their ids.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()  # travels with the tasks, so that executors need no copy
    keys = [f"key{i}" for i in range(len(order or [doc_id]))]
    by = [F.col(f"`{c}`").alias(k) for c, k in zip(order or [doc_id], keys)]
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"), *by)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # Texts are sorted before they are encoded: finding the ranges reads its input twice.
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    rows.mapInArrow(partial(_shards, spec, shard_ids), SCHEMA.format(id_type)).write.parquet(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            value = {n: batch.column(n)[row].as_py() for n in batch.schema.names if n != "doc_ids"}
            rules = np.frombuffer(value["rules"], "<u4").reshape(-1, 2)
            ids = expand(np.frombuffer(value["symbols"], f"<u{value['width']}"), rules, value["base"])
            length = np.frombuffer(value["lengths"], np.int64)
            ends = np.cumsum(length)
            data = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), length.tolist())]
            start = value["before"] + value["first_id"] + ends - length
            doc_ids = batch.column("doc_ids")[row].values
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), pa.array(length), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode every shard under ``path``: per document its ``start`` among all ids, ``n_tokens`` and ``ids_crc32``."""
    shards = spark.read.parquet(path)
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per file part, whatever the number of documents.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return shards.join(parts, "part").mapInArrow(_digests, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(wanted: Sequence, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            value = {n: batch.column(n)[row].as_py() for n in ("places", "base", "rules", "symbols", "width")}
            doc_ids = batch.column("doc_ids")[row].values
            at = np.flatnonzero(is_in(doc_ids, value_set=pa.array(wanted, doc_ids.type)).to_numpy(zero_copy_only=False))
            places, rules = np.frombuffer(value["places"], np.int64), np.frombuffer(value["rules"], "<u4").reshape(-1, 2)
            symbols = np.frombuffer(value["symbols"], f"<u{value['width']}")
            ids = [expand(symbols[places[i] : places[i + 1]], rules, value["base"]).astype(np.int64) for i in at]
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(at)), pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence) -> DataFrame:
    """``doc_id`` and ``ids``, end id included, of the named documents under ``path``.

    Only shards that hold one of them are decoded, and of these only the documents' own symbols.
    Repeated rows of a document each give a row; unknown ids give none.
    """
    shards = spark.read.parquet(path)
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = F.array(*map(F.lit, doc_ids)).cast(f"array<{id_type}>")
    return shards.where(F.arrays_overlap("doc_ids", wanted)).mapInArrow(partial(_documents, list(doc_ids)), f"doc_id {id_type}, ids array<bigint>")
