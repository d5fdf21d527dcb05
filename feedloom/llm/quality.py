"""Quality classifier: a factorisation machine over hashed words and the structure of whole texts.

Every feature has a weight and a short vector; a pair of features counts by the product of their
vectors. The sum over all pairs equals half of (square of the sum - sum of the squares), so a text is
scored in time linear in its distinct words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.storage import prepared
from feedloom.llm.words import split_words, structure

BUCKETS = 1 << 13
STRUCTURE = 10


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: structure and length first, then distinct hashed words."""
    counts, words = structure(text), split_words(text)
    n, chars = max(1, counts["n_words"]), max(1, counts["word_chars"])
    shares = [1.0, counts["n_symbols"] / n, 4 * counts["n_capitals"] / chars, counts["n_repeat_words"] / n,
              10 * counts["n_dup_lines"] / n, len(set(words)) / n, chars / n / 10, math.log1p(n) / 10,
              sum(a == b for a, b in zip(words, words[1:])) / n, math.log1p(len(text or "")) / 10]
    buckets, times = np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS, return_counts=True)
    values = np.log1p(times)
    values /= 4 * max(1.0, float(np.linalg.norm(values)))
    return np.append(np.arange(STRUCTURE), buckets + STRUCTURE), np.append(np.minimum(shares, 2.0), values)


@dataclass
class FactorisationMachine:
    """``table`` holds a row per feature: its weight, then its vector."""

    table: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts laid end to end, and the sums of their features' scaled rows."""
        rows = self.table[index] * value[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts)
        return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums

    def score(self, text: str | None) -> float:
        index, value = features(text)
        margin = self.margins(index, value, np.array([0]))[0][0]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 12, batch: int = 128,
        rate: float = 0.03, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, both labels weighing the same. Without rows, every score is 0.5."""
    draw = np.random.default_rng(7)
    model = FactorisationMachine(np.column_stack([np.zeros(BUCKETS + STRUCTURE),
                                                  draw.normal(0, 0.05, (BUCKETS + STRUCTURE, rank))]))
    if not rows:
        model.table[:] = 0
        return model
    labels = np.array([row[2] for row in rows], float)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    mean, square, step = np.zeros_like(model.table), np.zeros_like(model.table), 0
    for _ in range(epochs):
        for picked in np.array_split(draw.permutation(len(rows)), math.ceil(len(rows) / batch)):
            sizes = np.array([len(rows[i][0]) for i in picked])
            index, value = (np.concatenate([rows[i][k] for i in picked]) for k in (0, 1))
            margin, sums = model.margins(index, value, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[picked]) * balance[picked] / len(picked)
            each, owner = np.repeat(error, sizes) * value, np.repeat(np.arange(len(picked)), sizes)
            change = np.column_stack([each, each[:, None] * (sums[owner, 1:] - model.table[index, 1:] * value[:, None])])
            slope = np.stack([np.bincount(index, change[:, k], len(model.table)) for k in range(rank + 1)], 1)
            slope += decay * model.table
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            model.table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> FactorisationMachine:
    """Fit on labelled documents: ``labels`` has doc_id and quality (1 good, 0 poor).

    ``most_rows`` bounds the sample, which is drawn by a hash of doc_id; only its features reach the
    driver. Rows without a label or without a document are left out.
    """
    prepared(docs.sparkSession)
    drawn = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "quality").limit(most_rows))

    @F.pandas_udf("index array<int>, value array<float>")
    def extracted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(text) for text in texts], columns=["index", "value"])

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = rows.select("doc_id", "quality", extracted("text").alias("f")).orderBy("doc_id", "quality").toArrow()
    index, value = (found["f"].combine_chunks().field(name) for name in ("index", "value"))
    return fit([(np.asarray(a.values), np.asarray(b.values, float), y)
                for a, b, y in zip(index, value, found["quality"].to_pylist())])


def scored(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, from 0 to 1: higher means more likely good. Null and empty texts are scored too.

    Other columns and repeated rows stay as they are; ``score`` replaces a column of that name.
    """
    prepared(docs.sparkSession)
    model = FactorisationMachine(model.table.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.withColumn("score", score(F.col("text").cast("string")))
