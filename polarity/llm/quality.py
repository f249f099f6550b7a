"""Document quality by compression against good and bad examples.

Two zstandard dictionaries are built, from good and from bad labelled texts.  A
text that the good one compresses better resembles good text; the difference of
the two sizes over their sum is turned into a probability.  Texts are compressed
in pieces, each on its own, since a dictionary helps only until the text's own
beginning serves as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from polarity.llm.samples import training_sample

MAX_TRAINING_ROWS = 16_000
DICTIONARY_BYTES = 250_000
PIECE_BYTES = 4_000
LEVEL = 3


def pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces of ``PIECE_BYTES``; an empty one is one piece."""
    return [text[at:at + PIECE_BYTES] for at in range(0, len(text) or 1, PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """A dictionary of good and of bad text, and the line from size difference to log-odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def measure(self):
        """A function from a UTF-8 text to the normalised difference: above 0 if the good dictionary fits better."""
        good, bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
                     for d in (self.good, self.bad))

        def difference(text: bytes | None) -> float:
            parts = pieces(text or b"")
            a, b = (sum(len(x.compress(part)) for part in parts) for x in (good, bad))
            return (b - a) / (a + b)

        return difference

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -30, 30)))


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary from the texts; too few or too alike for training, they are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, texts)) // 8)), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(texts)[-size:]


def calibrate(difference: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, by Newton's method with a small ridge."""
    if not len(difference):
        return 0.0, 0.0
    x = np.column_stack([difference / (difference.std() or 1.0), np.ones(len(difference))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3,
                                 x.T @ (weight * (label - p)) - 1e-3 * w)
        w += change
        if np.abs(change).max() < 1e-9:
            break
    return float(w[0] / (difference.std() or 1.0)), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from at most about ``max_rows`` rows of ``docs`` that ``labels.quality`` marks, half of them good,
    outside the held-out fold.

    Three quarters of the sample give the dictionaries, from whole texts in pieces of
    ``PIECE_BYTES``, the rest the calibration.  The
    driver receives two dictionaries and three numbers per row of the rest.
    """
    sample = training_sample(docs, labels, "quality", max_rows, even=True).withColumn("text", F.col("text").cast("binary"))

    def build(table: pa.Table) -> pa.Table:
        texts = [piece for t in table.sort_by("mark")["text"].to_pylist() if t for piece in pieces(t)]
        return pa.table({"label": table["label"][:1], "dictionary": [build_dictionary(texts)]})

    built = sample.where("mark % 4 > 0").groupBy("label").applyInArrow(build, "label int, dictionary binary").collect()
    found = {row.label: bytes(row.dictionary) for row in built}
    model = QualityModel(found.get(1, b""), found.get(0, b""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = model.measure()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([difference(t) for t in batch.column(0).to_pylist()], pa.float64()), *batch.columns[1:]],
                ["difference", "label", "weight"])

    pairs = sample.where("mark % 4 = 0").select("text", "label", "weight").mapInArrow(
        run, "difference double, label int, weight double").toPandas()
    return QualityModel(model.good, model.bad, *calibrate(*(pairs[c].to_numpy(float) for c in pairs)))


def score_quality(docs: DataFrame, model: QualityModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` in ``row``, and ``score``: the probability of good quality.

    Whole texts are compressed, piece by piece.  Null and empty texts compress alike under both
    dictionaries and get the score of no difference.
    """

    carried = "text" in carry  # then it is read from the row instead of being sent twice

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = model.measure()
        for batch in batches:
            texts = pc.struct_field(batch.column(0), "text").cast(pa.binary()) if carried else batch.column(1)
            scores = model.probability(np.array([difference(t.as_py()) for t in texts], float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])

    packed = docs.select(F.struct(*carry).alias("row"), *([] if carried else [F.col("text").cast("binary")]))
    return packed.mapInArrow(run, StructType([packed.schema["row"], StructField("score", DoubleType())]))
