"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate, and the L1 penalty leaves most of
the hashed features without a weight, so the fitted model is a short list that
is sent to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.samples import training_sample
from polarity.llm.words import plain_words

BUCKET_BITS = 20
MAX_TRAINING_ROWS = 16_000
MIN_ROWS = 3
PASSES = 10
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 1.0
#: Distance between the two words of a pair: neighbours, and one word skipped.
DISTANCES = (1, 2)
# Multipliers with well-spread bits (64-bit golden ratio and its like), one per feature kind.
_MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def features(text: bytes | None) -> np.ndarray:
    """Hash buckets of a text's words, word pairs and skip-pairs, repeats included."""
    words = plain_words(text)
    marks = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    kinds = [marks * _MIX[0]]
    for mix, distance in zip(_MIX[1:], DISTANCES):
        kinds.append((marks[:-distance] * _MIX[0] + marks[distance:]) * mix)
    return (np.concatenate(kinds) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The features that have a weight, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from a UTF-8 text to the probability that it is toxic; every feature counts once."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights

        def score(text: bytes | None) -> float:
            found = features(text)
            found = np.unique(found[table[found] != 0])
            return float(1 / (1 + np.exp(-np.clip(self.intercept + table[found].sum(), -30, 30))))

        return score


def train(rows: list[np.ndarray], labels: list[int], passes: int = PASSES) -> ToxicityModel:
    """FTRL-proximal over the distinct features of each row, in the order given, ``passes`` times.

    Features seen in fewer than ``MIN_ROWS`` rows are left out: they would learn
    single documents by heart.
    """
    size = (1 << BUCKET_BITS) + 1  # the last is the intercept, without L1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, L1)
    penalty[-1] = 0.0

    def weights(i: np.ndarray) -> np.ndarray:
        pull = np.sign(z[i]) * penalty[i] - z[i]
        return np.where(np.abs(z[i]) <= penalty[i], 0.0, pull / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    seen = np.zeros(size, np.int32)
    for row in rows:
        seen[row] += 1
    rows = [np.append(row[seen[row] >= MIN_ROWS], size - 1) for row in rows]
    for _ in range(passes):
        for i, y in zip(rows, labels):
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            step = (np.sqrt(n[i] + gradient * gradient) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - step * w
            n[i] += gradient * gradient
    every = weights(np.arange(size))
    kept = np.nonzero(every[:-1])[0]
    return ToxicityModel(kept.astype(np.int32), every[kept].astype(np.float32), float(every[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most about ``max_rows`` rows of ``docs`` that ``labels.toxic`` marks, outside the held-out fold.

    Features are made where the documents lie; one task then learns from the
    sample, which has a fixed bound.  Without any labelled row every score is
    one half.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), batch.column(2)],
                                             ["mark", "found", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            rows += [x.values.to_numpy() for x in batch.column(1)]
            marks += batch.column(2).to_pylist()
        model = train(rows, marks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.buckets, -1), pa.int32()), pa.array(np.append(model.weights, model.intercept), pa.float64())],
            ["bucket", "weight"])

    sample = training_sample(docs, labels, "toxic", max_rows).select("mark", F.col("text").cast("binary"), "label")
    found = sample.mapInArrow(extract, "mark long, found array<int>, label int")
    fitted = found.repartition(1).sortWithinPartitions("mark").mapInArrow(learn, "bucket int, weight double").toPandas()
    inner = fitted[fitted.bucket >= 0]
    return ToxicityModel(inner.bucket.to_numpy(np.int32), inner.weight.to_numpy(np.float32),
                         float(fitted.weight[fitted.bucket < 0].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is toxic.

    Null and empty texts get the score of a text without features; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = [score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")
