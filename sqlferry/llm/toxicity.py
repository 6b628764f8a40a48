"""Score texts for toxicity with a linear classifier on naive-Bayes-scaled character n-grams.

A text's features are the hashed character n-grams that occur in it (present or not), taken
from its lower-cased words with a mark at each word's start.  Every feature is scaled by its
naive Bayes log-count ratio, how much more often it occurs in toxic than in other labelled
texts, and a logistic regression is fitted on the scaled features.

Ratios come from all labelled texts given: each task counts into arrays of fixed size, which
Spark adds up slice by slice.  The regression itself is fitted on ``max_rows`` labelled texts
at most, those with the smallest hash of their id, so that one task can hold them.

Defined results: a text without words (NULL, empty, white space) gets the score of a text
without features.  Rows without a label do not train; repeated rows count each time.
Without any toxic or any other labelled text, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.arrays import Texts, mix, slices
from sqlferry.llm.vectors import sum_vectors
from sqlferry.llm.words import carry_row

BUCKETS = 1 << 18
SIZES = (4, 5, 6)
_U = np.uint64


def features(
    texts: Texts, buckets: int = BUCKETS, sizes: tuple[int, ...] = SIZES, used: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of every text, and their bounds; only those marked in ``used`` if it is given.

    N-grams are byte n-grams that start anywhere in a word or at the space before it and do not go past its end.
    """
    data, n = texts.data, len(texts.data)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    # Position 0 of the padded bytes stands for the space before the first word.
    code = np.concatenate([[32], np.where(gap, 32, data)]).astype(_U)
    stops = np.flatnonzero(np.concatenate([[False], gap, [True]]))
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    until = stops[np.searchsorted(stops, np.arange(n + 1), "right")]
    text_end = np.repeat(texts.starts[1:], np.diff(texts.starts)) + 1
    until[1:] = np.minimum(until[1:], text_end)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.starts))
    packed, whose = [], []
    key = np.zeros(n + 1, _U)
    for i in range(max(sizes)):
        key[: n + 1 - i] = (key[: n + 1 - i] << _U(8)) | code[i:]
        if i + 1 in sizes:
            at = np.flatnonzero(np.arange(1, n + 2 - (i + 1)) + i < until[1 : n + 2 - (i + 1)]) + 1
            bucket = (mix(key[at] + _U(i + 1)) % _U(buckets)).astype(np.int64)
            if used is not None:
                told = used[bucket]
                at, bucket = at[told], bucket[told]
            packed.append(bucket)
            whose.append(owner[at - 1])
    value, whose = np.concatenate(packed), np.concatenate(whose)
    both = np.sort(whose * buckets + value)
    both = both[np.diff(both, prepend=-1) != 0]
    return both % buckets, np.searchsorted(both, np.arange(len(texts) + 1) * buckets)


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Texts per label and feature; the last 64 cells begin with the number of texts per label."""
    counts, rows = np.zeros((2, BUCKETS), np.int64), np.zeros(64, np.int64)
    for batch in batches:
        label = np.asarray(batch.column("label"))
        rows[:2] += np.bincount(label, minlength=2)
        for row, texts in slices(batch.column("text")):
            value, bounds = features(texts)
            cell = np.repeat(label[row : row + len(texts)], np.diff(bounds)) * BUCKETS + value
            counts += np.bincount(cell, minlength=2 * BUCKETS).reshape(2, -1)
    return np.concatenate([counts.reshape(-1), rows])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            value, bounds = features(texts)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(value, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, len(texts)), lists], ["label", "features"])


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # log-count ratio times fitted coefficient, per feature bucket
    intercept: float

    def score(self, texts: Texts) -> np.ndarray:
        value, bounds = features(texts, used=self.weights != 0)
        total = np.concatenate([[0.0], np.cumsum(self.weights[value], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(total[bounds[1:]] - total[bounds[:-1]] + self.intercept, -40, 40)))


def _regress(label: np.ndarray, value: np.ndarray, bounds: np.ndarray, ratio: np.ndarray, penalty: float, steps: int):
    """Logistic regression by accelerated gradient steps; returns coefficients and intercept."""
    scaled = ratio[value]
    row = np.repeat(np.arange(len(label)), np.diff(bounds))
    norm = np.bincount(row, scaled**2, len(label)).max() + 1
    rate = 4 / norm
    w, b = np.zeros(len(ratio)), 0.0
    ahead_w, ahead_b = w, b
    for k in range(steps):
        z = np.bincount(row, ahead_w[value] * scaled, len(label)) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - label
        new_w = ahead_w - rate * (np.bincount(value, error[row] * scaled, len(ratio)) / len(label) ** 0.5 + penalty * ahead_w)
        new_b = ahead_b - rate * error.sum() / len(label) ** 0.5
        pace = k / (k + 3)
        ahead_w, ahead_b = new_w + pace * (new_w - w), new_b + pace * (new_b - b)
        w, b = new_w, new_b
    return w, b


def fit(
    labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 4000,
    penalty: float = 0.01, steps: int = 150, min_ratio: float = 1.0,
) -> ToxicityModel:
    """Fit on the rows of ``labelled`` whose ``label`` is 0 or 1.

    Features whose log-count ratio is below ``min_ratio`` either way say little and are left out.
    """
    rows = labelled.where(F.col(f"`{label}`").isin(0, 1)).select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").cast("int").alias("label")
    )
    cells = sum_vectors(rows.select("text", "label"), _count, 2 * BUCKETS + 64)
    counts, totals = cells[:-64].reshape(2, -1), cells[-64:-62]
    if not totals.all():
        return ToxicityModel(np.zeros(BUCKETS), -40.0)
    share = (counts + 0.5) / (totals[:, None] + 1.0)
    # A difference in shares that chance explains is shrunk towards none.
    spread = np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
    ratio = np.log(share[1] / share[0])
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - spread, 0)
    ratio[np.abs(ratio) < min_ratio] = 0
    # Both labels get half of the sample as far as they have rows.
    half = max_rows // 2
    order = F.xxhash64("doc_id", "text")
    sample = rows.where("label = 1").orderBy(order).limit(half).union(rows.where("label = 0").orderBy(order).limit(max_rows - half))
    got = sample.select("text", "label").mapInArrow(_featurize, "label int, features array<int>").toArrow()
    lists = got["features"].combine_chunks()
    label_, bounds, value = np.asarray(got["label"]).astype(float), np.asarray(lists.offsets), np.asarray(lists.flatten())
    keep = ratio[value] != 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds - bounds[0]]
    w, b = _regress(label_, value[keep], bounds, ratio, penalty, steps)
    # The sample holds more toxic texts than the labelled rows; the intercept makes up for it.
    odds = np.log(totals[1] / totals[0]) - np.log(max(label_.sum(), 1) / max((1 - label_).sum(), 1))
    return ToxicityModel((w * ratio).astype(np.float32), float(b + odds))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score`` for every row."""

    @F.pandas_udf("double")
    def scores(column):
        found = [model.score(texts) for _, texts in slices(pa.array(column, pa.large_string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return carry_row(docs).withColumn("score", scores(F.col(f"row.`{text}`").cast("string")))
