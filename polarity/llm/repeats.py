"""Periodic runs: stretches of text that repeat the same few words over and over.

For each word, an earlier occurrence ``lag`` words back is a step on the
diagonal of that lag; steps on the same diagonal add up, and a diagonal that
ends after enough of them is a run.  Following every earlier occurrence would
take time with the square of a frequent word's count.  The diagonals are
therefore kept sparse: an occurrence counts only together with the words after
it, in blocks of 1, 2, 4, ... words, and for each block only the latest earlier
occurrence is followed.  A run with period ``q`` is found with blocks of ``q``
to ``2q - 1`` words, which recur inside it exactly ``q`` words apart, so no run is
missed, and a text of ``n`` words takes ``log n`` sorts at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_TIMES = 4


class _Numbers(dict):
    """Numbers the words in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by start and then period.

    A run repeats ``period`` words, its smallest period, over at least
    ``min_words`` words and ``min_times`` (3 or more) periods.
    """
    n, block, found = len(words), 1, []
    mark = np.fromiter(map(_Numbers().__getitem__, words), np.int64, n)  # which block begins at each word
    while len(mark) > 1 and (block // 2 + 1) * min_times <= n:
        order = np.argsort(mark, kind="stable")
        again = np.diff(mark[order]) == 0
        if not again.any():
            break  # no block recurs, so no longer one does
        lag = np.zeros(len(mark), np.int64)
        lag[order[1:]] = np.where(again, np.diff(order), 0)
        # Steps one after another with the same lag are on one diagonal.
        starts = np.flatnonzero(np.diff(lag, prepend=-1))
        steps = np.diff(starts, append=len(lag))
        period = lag[starts]
        length = steps + block - 1 + period
        good = (2 * period > block) & (period <= block) & (length >= np.maximum(min_words, min_times * period))
        found += zip((starts - period)[good].tolist(), length[good].tolist(), period[good].tolist())
        mark[order] = np.concatenate(([0], np.cumsum(~again)))
        mark = mark[:-block] * len(mark) + mark[block:]
        block *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def scan_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs``, over its whole text.

    Words are split at ASCII white space.  ``runs`` are as in ``find_runs``;
    ``collapsed`` is the text with each run cut to its first period, and one
    space between words.  A null or blank text has no runs and collapses to an
    empty one.  Repeated rows each get a row, an empty table gives none, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    names = [f.name for f in kind.value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = find_runs(words, min_words, min_times)
                runs.append([dict(zip(names, x)) for x in found])
                texts.append(b" ".join(collapse(words, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary())],
                ["doc_id", "runs", "collapsed"])

    scanned = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return scanned.withColumn("collapsed", F.col("collapsed").cast("string"))
