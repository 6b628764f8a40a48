"""Tell a text's languages as a mixture, and name the main one.

Every language has a table of character n-gram probabilities, counted over all labelled texts.
A text is a mixture of languages: each of its words was written in one of them.
Expectation-maximisation finds the proportions from the words' likelihoods.  Sets of the ``k``
strongest languages are compared by penalised likelihood (each further language must pay
``penalty`` times the logarithm of the word count), so that a few odd words do not add one.

Defined results: a text that is NULL or has no letter gets ``und`` and score 0, as does every
text when nothing was labelled.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.arrays import Texts, Words, mix, slices
from sqlferry.llm.vectors import sum_vectors
from sqlferry.llm.words import carry_row

BUCKETS = 1 << 15
SIZE = 4  # bytes per n-gram; the first of a word starts at the space before it
UNKNOWN = "und"
_U = np.uint64


def grams(texts: Texts) -> tuple[np.ndarray, Words]:
    """The n-gram bucket that ends at every byte, and the words; short ones reach back over the word's start."""
    code = texts.data.astype(_U)
    key = code.copy()
    for i in range(1, SIZE):
        key[i:] |= code[:-i] << _U(8 * i) if i < len(code) else key[:0]
    words = texts.words()
    # Bytes before the word are blanked, so that its neighbours do not matter.
    length = words.last - words.first
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    at = np.repeat(words.first, length) + inside
    seen = np.minimum(inside + 1, SIZE).astype(_U)
    mask = np.where(seen == SIZE, _U((1 << 8 * SIZE) - 1), (_U(1) << (_U(8) * seen)) - _U(1))
    return (mix((key[at] & mask) + (seen << _U(40))) % _U(BUCKETS)).astype(np.int64), words


@dataclass(frozen=True)
class LanguageModel:
    names: tuple[str, ...]
    table: np.ndarray  # log probability per n-gram bucket and language
    penalty: float

    def word_scores(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of every word under every language, and the texts' word bounds."""
        bucket, words = grams(texts)
        ends = np.cumsum(words.last - words.first)
        sums = np.zeros((len(bucket) + 1, len(self.names)))
        np.cumsum(self.table[bucket], axis=0, out=sums[1:])
        return np.diff(sums[np.concatenate([[0], ends]).astype(np.int64)], axis=0), words.bounds

    def _mixture(self, like: np.ndarray, owner: np.ndarray, count: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """EM from the proportions ``share``; returns the new ones and each text's log-likelihood."""
        total = np.ones(len(owner))
        for _ in range(steps):
            weighted = like * share[owner]
            total = weighted.sum(1)
            weighted /= total[:, None]
            share = np.stack([np.bincount(owner, weighted[:, k], len(count)) for k in range(like.shape[1])], 1) / np.maximum(count, 1)[:, None]
        return share, np.bincount(owner, np.log(total), len(count))

    def proportions(self, texts: Texts, steps: int = 6) -> np.ndarray:
        """Each text's proportions of the languages in its selected set; zero elsewhere."""
        score, bounds = self.word_scores(texts)
        count = np.diff(bounds)
        owner = np.repeat(np.arange(len(count)), count)
        top = score.max(1, keepdims=True) if len(score) else score[:, :1]
        # One word cannot rule a language out.
        like = np.maximum(np.exp(score - top), 1e-6)
        share, _ = self._mixture(like, owner, count, np.full((len(count), len(self.names)), 1 / len(self.names)), steps)
        rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
        best, chosen = np.full(len(count), -np.inf), np.zeros_like(share)
        for k in range(1, len(self.names) + 1):
            start = np.where(rank < k, np.maximum(share, 1e-9), 0)
            fitted, fit = self._mixture(like, owner, count, start / start.sum(1, keepdims=True), 1 if k == 1 else 2)
            fit = fit - self.penalty * (k - 1) * np.log(count + 1)
            better = fit > best
            if not better.any():
                break
            best, chosen = np.where(better, fit, best), np.where(better[:, None], fitted, chosen)
        return chosen


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", penalty: float = 2.0) -> LanguageModel:
    """Count n-grams per language over all rows with a language."""
    rows = labelled.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    names = tuple(sorted(r.lang for r in rows.select("lang").distinct().collect()))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0)), penalty)
    number = pa.array(names)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        import pyarrow.compute as pc

        counts = np.zeros(len(names) * BUCKETS, np.int64)
        for batch in batches:
            own = np.asarray(pc.index_in(batch.column("lang"), number))
            for row, texts in slices(batch.column("text")):
                bucket, words = grams(texts)
                length = np.bincount(words.owners(), words.last - words.first, len(texts)).astype(np.int64)
                counts += np.bincount(np.repeat(own[row : row + len(texts)], length) * BUCKETS + bucket, minlength=len(counts))
        return counts

    counts = sum_vectors(rows, count, len(names) * BUCKETS).reshape(len(names), BUCKETS) + 0.5
    return LanguageModel(names, np.log(counts / counts.sum(1, keepdims=True)).T.copy(), penalty)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``), ``lang_pred``, its proportion ``score``, and all ``languages`` found."""
    kind = "lang_pred string, score double, languages array<string>"

    @F.pandas_udf(kind)
    def main_language(column: pd.Series) -> pd.DataFrame:
        out = []
        for _, texts in slices(pa.array(column, pa.large_string())):
            if model.names:
                share = model.proportions(texts)
                main = share.argmax(1)
                found = [[model.names[k] for k in np.flatnonzero(s)] for s in share > 0.01]
                out.append(pd.DataFrame({"lang_pred": np.array(model.names, object)[main], "score": np.clip(share.max(1), 0, 1), "languages": found}))
            else:
                out.append(pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "languages": [[]] * len(texts)}))
        return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": [], "languages": []})

    value = F.col(f"row.`{text}`").cast("string")
    has_letter = F.coalesce(value.rlike(r"\p{L}"), F.lit(False))
    df = carry_row(docs).withColumn("has_letter", has_letter).withColumn("m", main_language(value))
    return df.select(
        "row", F.when(F.col("has_letter"), F.col("m.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("m.score")).otherwise(0.0).alias("score"),
        F.when(F.col("has_letter"), F.col("m.languages")).otherwise(F.array().cast("array<string>")).alias("languages"),
    )
