"""Mixing document sources to target weights by repeating and thinning them.

Every source gets a share of all words by its weight, at most ``max_repeats``
times what it has.  The share over the source's size is its repetition rate: a
document is taken ``floor(rate)`` times, and once more with a probability equal
to the fraction, decided by a hash of its doc_id and a seed.  Each source uses
the one of ``DRAWS`` seeds whose outcome is nearest to its target, which matters
where a few long documents make up a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.sources.tables import materialize

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
DRAWS = 32


def count_words(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, rate)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn.  Targets
    share the sum of all sizes by weight; where one passes ``max_repeats`` times
    the source's size it stops there, and the excess is shared again by weight
    until none is above.  Sorted by the ratio of limit to weight, the sources
    that stop are a prefix, so two running sums give the final share at once.
    """
    turns = F.array(*[F.lit(float(w)) for w in weights])
    every = Window.partitionBy()  # one row per source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(turns, (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", max_repeats * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    going = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(every) - stopped) / going)
    # The first source whose limit is not reached sets the share per unit of weight for all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                        F.struct((F.col("most") / F.col("weight")).alias("at"), F.col("level")))).over(every)
    target = F.least(F.col("most"), F.coalesce(free["level"] * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", target.alias("target"),
                          F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"))


def _copies(doc_id: Column, rate: Column, draw: Column | int) -> Column:
    """How often a document is taken: the whole part of the rate, and once more if its number is below the fraction."""
    seed = F.lit(draw) if isinstance(draw, int) else draw
    number = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (number < rate - F.floor(rate)).cast("long")).cast("int")


def repetitions(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``row`` (all columns of ``docs``), ``size``, ``source_size``,
    ``target``, ``rate`` and ``copies``.  The result depends on the rows only,
    not on their order, so reruns agree, and rows that share a doc_id and source
    share the draw.  A null text has size 0, a null source is a source like any
    other, null doc_ids share one draw.
    """
    same = F.col("source").eqNullSafe(F.col("of_source"))
    sizes = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    # Written first, so that Spark knows the size of what it joins.
    targets = materialize(source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source"), "targets")
    outcomes = sizes.join(targets, same).groupBy("of_source").agg(*[
        F.abs(F.sum(F.col("size") * _copies(F.col("doc_id"), F.col("rate"), k)) - F.first("target")).alias(f"off{k}")
        for k in range(DRAWS)])
    best = F.array_min(F.array(*[F.struct(F.col(f"off{k}").alias("off"), F.lit(k).alias("draw")) for k in range(DRAWS)]))
    drawn = outcomes.select(F.col("of_source").alias("source"), best["draw"].alias("draw"))
    targets = materialize(targets.join(drawn, same), "draws").drop("source")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source"), count_words(F.col("text")).alias("size"))
    return rows.join(targets, same, "left").select(
        "row", "size", "source_size", "target", "rate", _copies(F.col("row.doc_id"), F.col("rate"), F.col("draw")).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed table: the rows of ``docs``, each as often as :func:`repetitions` takes it, with the same columns."""
    taken = repetitions(docs, weights, max_repeats).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
