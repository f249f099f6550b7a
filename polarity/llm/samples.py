"""Labelled documents for fitting classifiers: which rows may be learnt from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: its id's checksum falls in one of four folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, even: bool = False) -> DataFrame:
    """``(mark, text, label, weight)`` of about ``max_rows`` labelled documents outside the held-out fold, at most.

    Rows are chosen by a hash of doc_id, ``mark``, so the choice does not depend
    on order or partitions.  With ``even``, each of the two labels has half of
    ``max_rows``; ``weight`` says how many labelled rows a row stands for.  The
    labels that are used are bounded by ``max_rows``, so they are sent to the
    documents, whose texts are not shuffled.  Null texts, labels and ids are not
    learnt from.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("mark"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    share = {y: min(1.0, max_rows / 2 / n if even else max_rows / total) for y, n in counts.items()}
    part = F.when(F.col("label") == 1, F.lit(share.get(1, 1.0))).otherwise(F.lit(share.get(0, 1.0)))
    chosen = known.where(F.col("mark") < part * (1 << 30)).withColumn("weight", 1 / part)
    return docs.where("text IS NOT NULL").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "mark", "text", "label", "weight")
