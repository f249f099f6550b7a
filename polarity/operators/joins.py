"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.sources.tables import materialize

HOT_SHARE = 0.001
SALTS = 32


def join_hot(many: DataFrame, one: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``many`` to ``one``, which has one row for each ``key``, when some keys may be very frequent in ``many``.

    A key with more than ``HOT_SHARE`` of the rows is dealt over ``SALTS`` groups,
    and its row of ``one`` is copied to each.  There are at most ``1 / HOT_SHARE``
    such keys whatever the size of the tables, so they are sent to all tasks.
    """
    counts = many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n"))
    limit = many.count() * HOT_SHARE
    hot = F.broadcast(materialize(counts.where(F.col("__n") > max(limit, SALTS)).select(key, F.lit(True).alias("__hot")), "hot-keys"))
    salt = F.when(F.col("__hot"), F.pmod(F.xxhash64(*many.columns), F.lit(SALTS))).otherwise(F.lit(0)).cast("int")
    salts = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = many.join(hot, key, "left").withColumn("__salt", salt).drop("__hot")
    copied = one.join(hot, key, "left").withColumn("__salt", F.explode(salts)).drop("__hot")
    return dealt.join(copied, [key, "__salt"], how).drop("__salt")
