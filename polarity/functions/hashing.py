"""Hash buckets for terms, computed by Spark SQL.

A term's bucket is Spark's ``hash`` (Murmur3 x86 32-bit, seed 42, over the
UTF-8 bytes, where each byte after the last full 4-byte block is mixed as a
block of its own) made non-negative modulo ``n``.  These are the buckets of the
RDD-based ``mllib.feature.HashingTF``; ``ml.feature.HashingTF`` hashes the
tail bytes differently and would give other buckets, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(term: Column, n: int) -> Column:
    """Bucket in ``[0, n)`` of one string term."""
    return F.pmod(F.hash(term), F.lit(n))


def buckets(terms: Column, n: int) -> Column:
    """Bucket of every term of an array, in order."""
    return F.transform(terms, lambda t: bucket(t, n))
