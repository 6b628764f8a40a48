"""Align the tokens of two tokenizers over a corpus, and tell which token pairs belong together.

Both tokenizers cut the same bytes of a text.  Two tokens are linked where their byte ranges
overlap.  How many documents hold a pair of ids linked says how well the pair fits: an id of one
vocabulary is best matched by the id that it shares the most documents with.

The links form an inverted index.  Documents are indexed in blocks of bounded size.  For every pair
a block holds a compressed bitmap of its documents, and planes that count further links of the same
pair in a document: a document with k links is in the bitmap, and k - 1 is written in binary across
the planes.  Blocks share no documents, so the united bitmap of a pair has the sum of the blocks'
bits set; Spark adds these up.  The postings then carry each pair's score back to its documents.

One row of the index is one block: ``block``, its documents' columns as lists, ``pairs`` (both ids in
one number, ascending), ``held`` and ``links`` (documents and links per pair), and ``planes``.

Defined results: a text that is NULL or empty, or that either tokenizer does not give back byte by
byte, has no tokens and only zeros.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.session import materialize

BLOCK_LINKS = 1 << 22  # a block is closed once it has so many links
BLOCK_DOCS = 1 << 16
TEXTS_BYTES = 1 << 19  # encoded at a time
# How byte-level tokenizers part words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE tokenizer, from the text of its JSON file; a text is encoded with a space before it."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        special = {t["content"] for t in parts["added_tokens"]}
        # The file writes bytes as characters: visible ones as themselves, the others from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(visible))
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = {bytes(map(byte.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token
        # Ids are in the order of the merges, so they serve as the merges' ranks.
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) for t in texts]


class PieceTokenizer:
    """A SentencePiece tokenizer that puts a space before a text itself, from its model file's bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(n)]
        self.tokens = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def _digits(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``n`` as right-aligned digits, and which places they use."""
    width = len(str(n - 1))
    number = np.arange(n)[:, None]
    power = 10 ** np.arange(width - 1, -1, -1)
    used = number >= power
    used[:, -1] = True
    return (number // power % 10 + 48).astype(np.uint8), used


class Aligner:
    """Links the tokens of two tokenizers in many texts at once."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        self.sides = ByteTokenizer(byte_spec), PieceTokenizer(piece_model)
        self.lengths = [np.array([len(t) for t in s.tokens]) for s in self.sides]
        self.digits, self.used = _digits(max(map(len, self.lengths)))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: tokens of both sides, groups and links; its groups' digest; and all links (text, id, id)."""
        counts, digests = np.zeros((4, len(texts)), np.int64), [""] * len(texts)
        encoded = [side.encode(texts) for side in self.sides]
        # The byte-level side gives every text back.
        piece_bytes = self.sides[1].tokens.__getitem__
        sound = [i for i, text in enumerate(texts) if text and b"".join(map(piece_bytes, encoded[1][i].tolist())) == b" " + text.encode()]
        if not sound:
            return counts, digests, (np.zeros(0, np.int64),) * 3
        ids = [np.concatenate([e[i] for i in sound]) for e in encoded]
        # Both sides spell the same bytes, so positions in all texts' joined bytes can be compared.
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        marks = np.zeros((2, ends[0][-1] + 1), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        common = np.flatnonzero(marks[0] & marks[1])
        piece = np.flatnonzero(marks[0] | marks[1])  # every piece between two ends is one link
        token = [(np.cumsum(mark) - mark)[piece] for mark in marks]
        text_tokens = [np.cumsum([len(e[i]) for i in sound]) for e in encoded]
        text_ends = ends[0][text_tokens[0] - 1]
        of_text = np.repeat(np.arange(len(sound)), np.diff(np.searchsorted(piece, text_ends, "right"), prepend=0))
        counts[:, sound] = [
            *(np.diff(t, prepend=0) for t in text_tokens),
            np.diff(np.searchsorted(common, text_ends, "right"), prepend=0), np.bincount(of_text, minlength=len(sound)),
        ]
        for i, digest in zip(sound, self._digests(ids, ends, common, text_tokens[0] + text_tokens[1])):
            digests[i] = digest
        return counts, digests, (np.array(sound)[of_text], ids[0][token[0]], ids[1][token[1]])

    def _digests(self, ids: list[np.ndarray], ends: list[np.ndarray], common: np.ndarray, tokens: np.ndarray) -> Iterator[str]:
        """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        until = [np.searchsorted(end, common, "right") for end in ends]
        group = [np.repeat(np.arange(len(common)), np.diff(u, prepend=0)) for u in until]
        # Within a group the first side's ids come first.
        place = [np.arange(len(ids[0])) + np.concatenate([[0], until[1]])[group[0]], np.arange(len(ids[1])) + until[0][group[1]]]
        all_ids, after = np.zeros((2, len(ids[0]) + len(ids[1])), np.int64)
        for i, p, end, g, last in zip(ids, place, ends, group, b"|;"):
            all_ids[p], after[p] = i, np.where(common[g] == end, last, ord(","))
        written = np.column_stack([self.digits[all_ids], after.astype(np.uint8)])
        used = np.column_stack([self.used[all_ids], np.ones(len(all_ids), bool)])
        stops = np.cumsum(used.sum(axis=1))[tokens - 1]
        out, start = written[used], 0
        for stop in stops:
            yield hashlib.sha256(out[start : stop - 1]).hexdigest()
            start = stop


def pack(pair: np.ndarray, doc: np.ndarray, n_pairs: int, n_docs: int) -> dict[str, bytes]:
    """A set of documents per pair, from entries in ascending order: a bitmap where that is shorter than a list."""
    size = np.bincount(pair, minlength=n_pairs)
    wide = size > n_docs // 16
    in_wide = wide[pair]
    bits = np.zeros((wide.sum(), n_docs), bool)
    bits[(np.cumsum(wide) - 1)[pair[in_wide]], doc[in_wide]] = True
    return {"sizes": size.astype(np.uint32).tobytes(), "lists": doc[~in_wide].astype(np.uint16).tobytes(), "bitmaps": np.packbits(bits, axis=1).tobytes()}


def unpack(packed: dict[str, bytes], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries that :func:`pack` got."""
    size = np.frombuffer(packed["sizes"], np.uint32).astype(np.int64)
    wide = size > n_docs // 16
    pair = np.repeat(np.arange(len(size)), size)
    in_wide = wide[pair]
    doc = np.zeros(len(pair), np.int64)
    doc[~in_wide] = np.frombuffer(packed["lists"], np.uint16)
    bits = np.frombuffer(packed["bitmaps"], np.uint8).reshape(wide.sum(), -(-n_docs // 8))
    doc[in_wide] = np.nonzero(np.unpackbits(bits, axis=1))[1]
    return pair, doc


_PACKED = pa.struct([("sizes", pa.binary()), ("lists", pa.binary()), ("bitmaps", pa.binary())])
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = "block long, doc_id array<{}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, pairs array<long>, held array<int>, links array<int>, planes array<struct<sizes:binary,lists:binary,bitmaps:binary>>"


def _block(number: int, docs: list[pa.Array], counts: list[np.ndarray], digests: list[str], codes: list[np.ndarray]) -> pa.RecordBatch:
    code, links = np.unique(np.concatenate(codes), return_counts=True)
    pair, doc = code >> 16, code & 0xFFFF
    pairs, first, pair = np.unique(pair, return_index=True, return_inverse=True)
    n = len(digests)
    planes = [pack(pair, doc, len(pairs), n)]
    more = links - 1
    while more.any():
        odd = (more & 1).astype(bool)
        planes.append(pack(pair[odd], doc[odd], len(pairs), n))
        more >>= 1
    held = np.diff(np.append(first, len(code)))
    total = np.add.reduceat(links, first) if len(first) else links
    row = [
        [number], [pa.concat_arrays(docs)], *([c] for c in np.concatenate(counts, axis=1)), [digests], [pairs], [held.astype(np.int32)], [total.astype(np.int32)],
    ]
    lists = [pa.array(row[0], pa.int64())]
    for (values,) in row[1:]:
        flat = values if isinstance(values, pa.Array) else pa.array(values)
        lists.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
    lists.append(pa.array([planes], pa.list_(_PACKED)))
    return pa.RecordBatch.from_arrays(lists, ["block", "doc_id", *_COUNTS, "groups_sha256", "pairs", "held", "links", "planes"])


def _index(byte_spec: str, piece_model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    aligner, number = Aligner(byte_spec, piece_model), TaskContext.get().partitionId() << 32
    docs, counts, digests, codes = [], [], [], []

    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        bounds = np.concatenate([[0], np.cumsum(np.asarray(pa.compute.binary_length(texts)))])
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + TEXTS_BYTES, "right")) - 1)
            stop = min(stop, len(texts), row + BLOCK_DOCS - len(digests))
            some, digest, (text, a, b) = aligner.align(texts[row:stop].to_pylist())
            codes.append((a << 40) | (b << 16) | (text + len(digests)))
            docs.append(batch.column("doc_id")[row:stop])
            counts.append(some)
            digests += digest
            row = stop
            if sum(map(len, codes)) >= BLOCK_LINKS or len(digests) == BLOCK_DOCS:
                yield _block(number, docs, counts, digests, codes)
                number += 1
                docs, counts, digests, codes = [], [], [], []
    if digests:
        yield _block(number, docs, counts, digests, codes)


def index_links(docs: DataFrame, byte_spec: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of all links, one row per block, as a stored table."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return materialize(rows.mapInArrow(partial(_index, byte_spec, piece_model), _BLOCK.format(rows.schema["doc_id"].dataType.simpleString())), "token-links")


def _id(pair: Column, shift: int) -> Column:
    return F.shiftright(pair, shift).bitwiseAND(F.lit((1 << 24) - 1)).cast("int")


def pair_scores(index: DataFrame) -> DataFrame:
    """``pair``, its ids ``a`` and ``b``, its ``documents`` and ``links`` in the corpus, and whether it is ``best`` for ``a``."""
    entries = index.select(F.inline(F.arrays_zip("pairs", "held", "links"))).toDF("pair", "held", "links")
    sums = entries.groupBy("pair").agg(F.sum("held").alias("documents"), F.sum("links").alias("links"))
    sums = sums.select("pair", _id(F.col("pair"), 24).alias("a"), _id(F.col("pair"), 0).alias("b"), "documents", "links")
    # An id has at most one row per id of the other vocabulary.
    return sums.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def _return_scores(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """Add up the scores of every document's links in one block."""
    if not len(blocks):
        return pa.table({})
    lists = {c: blocks[c].combine_chunks().flatten() for c in ("doc_id", *_COUNTS, "groups_sha256")}
    n = len(lists["doc_id"])
    scores = scores.sort_by("pair")
    documents, best = np.asarray(scores["documents"]), scores["best"].to_numpy().astype(np.int64)
    n_best, count_sum = np.zeros((2, n), np.int64)
    for k, plane in enumerate(blocks["planes"][0].as_py()):
        pair, doc = unpack(plane, n)
        weight = 1 << max(k - 1, 0)
        np.add.at(n_best, doc, best[pair] * weight)
        np.add.at(count_sum, doc, documents[pair] * weight)
    return pa.table({**lists, "n_best": n_best, "count_sum": count_sum}).select(["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_documents(docs: DataFrame, byte_spec: str, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256`` for every row."""
    index = index_links(docs, byte_spec, piece_model, doc_id, text)
    scores = pair_scores(index).select("pair", "documents", "best")
    answers = index.select(F.col("block").alias("of"), F.explode("pairs").alias("pair")).join(scores, "pair")
    blocks = index.select("block", "doc_id", *_COUNTS, "groups_sha256", "planes")
    id_type = index.schema["doc_id"].dataType.elementType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        _return_scores, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
