"""Exact top-k items per group without funnelling a group into one task.

A plain ``Window.partitionBy(group)`` ranking sends every distinct item of a
group to one task, which fails when a group (a class, a cluster) holds most of
the vocabulary.  Here the counts are first ranked inside ``salts`` sub-groups
chosen by a hash of the item, keeping the top ``k`` of each; the final ranking
per group then sees at most ``salts * k`` candidates.  The global top ``k`` of a
group is always among its sub-groups' top ``k``, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    counts: DataFrame,
    groups: Sequence[str],
    item: str,
    count: str = "n",
    k: int = 20,
    salts: int = 64,
) -> DataFrame:
    """The ``k`` items with the highest ``count`` per group, with ``rank`` 1..k.

    Ties are broken by the item in ascending order, so the result is fixed.
    """
    groups = list(groups)
    order = [F.col(count).desc(), F.col(item).asc()]
    salted = counts.withColumn("__salt", F.pmod(F.hash(F.col(item)), F.lit(salts)))
    local = Window.partitionBy(*groups, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select(*groups, "rank", item, count)
    )
