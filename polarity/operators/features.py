"""Hashed term-frequency features: long form for SQL, vector form for ``spark.ml``.

Both forms count raw terms per hash bucket, with no IDF and no normalisation;
colliding terms add up.  The vector form needs no fit: ``ml.feature.HashingTF``
counts into a sparse vector of width ``n`` inside the JVM.  It would hash strings
in another way (see ``polarity.functions.hashing``), but numbers in the same, so
it is given a number for each term that falls into the term's bucket.  Character
trigrams of plain texts are counted with numpy in Arrow batches (``with_trigram_tf``).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.hashing import bucket, buckets
from polarity.functions.text import char_ngrams, clean_text, tokenize

TermsFn = Callable[[Column], Column]


def word_terms(text: Column) -> Column:
    """Words of an already clean text: split on single spaces, no cleaning."""
    return tokenize(text)


def trigram_terms(raw_text: Column, emoticons: bool = False) -> Column:
    """Character trigrams of the cleaned raw text."""
    return char_ngrams(clean_text(raw_text, emoticons))


def cleaned_word_terms(raw_text: Column, emoticons: bool = False) -> Column:
    """Words of the cleaned raw text."""
    return tokenize(clean_text(raw_text, emoticons))


STOP_WORD_LANGUAGES = ("danish", "dutch", "english", "finnish", "french", "german", "hungarian",
                       "italian", "norwegian", "portuguese", "russian", "spanish", "swedish", "turkish")


def remove_stopwords(df: DataFrame, tokens: str, output: str = "words", language: str = "english",
                     case_sensitive: bool = False) -> DataFrame:
    """Add ``output``: the tokens without the stop words of ``language``.

    Uses Spark's ``StopWordsRemover`` and its built-in lists (181 English
    words); order and repeats of the other tokens are kept, empty tokens stay.
    Rows whose ``tokens`` is null must be removed first.
    """
    if language not in STOP_WORD_LANGUAGES:
        raise ValueError(f"no stop-word list for {language!r}; one of {STOP_WORD_LANGUAGES}")
    remover = StopWordsRemover(
        inputCol=tokens, outputCol=output, caseSensitive=case_sensitive,
        stopWords=StopWordsRemover.loadDefaultStopWords(language),
    )
    return remover.transform(df)


# By application and width, because finding them is a Spark job.
_BUCKET_NUMBERS: dict[tuple[str, int], str] = {}


def bucket_numbers(spark: SparkSession, n: int) -> Column:
    """An array of ``n`` integers, each of which hashes into the bucket at its place."""
    key = (SparkContext.getOrCreate().applicationId, n)
    if key not in _BUCKET_NUMBERS:
        # Forty numbers a bucket leave none empty: the chance is n / e^40.
        tried = spark.range(40 * n).select(F.col("id").cast("int").alias("i"))
        found = tried.groupBy(bucket(F.col("i"), n).alias("b")).agg(F.min("i").alias("i")).orderBy("b").collect()
        _BUCKET_NUMBERS[key] = ",".join(str(r.i) for r in found)
    return F.split(F.lit(_BUCKET_NUMBERS[key]), ",").cast("array<int>")


def with_hashed_tf(
    df: DataFrame, terms: Column, n: int, output: str = "features"
) -> DataFrame:
    """Add a sparse vector column of width ``n`` counting ``terms`` per bucket.

    Rows whose ``terms`` is null must be filtered out first.
    """
    tmp = "__bucket_numbers"
    numbers = bucket_numbers(df.sparkSession, n)
    with_numbers = df.withColumn(tmp, F.transform(terms, lambda t: F.get(numbers, bucket(t, n))))
    return HashingTF(numFeatures=n, inputCol=tmp, outputCol=output).transform(with_numbers).drop(tmp)


# The characters of cleaned texts.
PLAIN = f" ._{string.digits}{string.ascii_letters}"
# Characters counted at once, which bounds the memory of a task whose texts are long.
CHARACTERS_AT_ONCE = 1_000_000
# By application and width, because finding them is a Spark job.
_TRIGRAM_BUCKETS: dict[tuple[str, int], np.ndarray] = {}


def trigram_buckets(spark: SparkSession, n: int) -> np.ndarray:
    """The bucket of every term of up to three ``PLAIN`` characters.

    A term's place is a number of three digits, one for each character: its place in ``PLAIN`` from 1, or 0 for none.
    """
    key = (SparkContext.getOrCreate().applicationId, n)
    if key not in _TRIGRAM_BUCKETS:
        base = len(PLAIN) + 1
        letters = F.array(*[F.lit(c) for c in ("", *PLAIN)])
        term = F.concat(*[F.get(letters, (F.floor(F.col("id") / place) % base).cast("int")) for place in (base**2, base, 1)])
        found = spark.range(base**3).select("id", bucket(term, n).alias("bucket")).toArrow().sort_by("id")
        _TRIGRAM_BUCKETS[key] = found["bucket"].to_numpy().astype(np.min_scalar_type(n))
    return _TRIGRAM_BUCKETS[key]


def plain_trigram_tf(spark: SparkSession, text: Column, n: int) -> Column:
    """The vector of the trigrams (see ``char_ngrams``) of a text, or null if not all of its characters are ``PLAIN``."""
    table, base, at_once = trigram_buckets(spark, n), len(PLAIN) + 1, CHARACTERS_AT_ONCE
    digits = np.full(256, base, np.int32)  # base: another character
    digits[np.frombuffer(PLAIN.encode(), np.uint8)] = np.arange(1, base)

    def count(chars: np.ndarray, sizes: np.ndarray) -> pa.Array:
        row = np.repeat(np.arange(len(sizes)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))  # characters up to the end of the text
        first = digits[chars]
        other = np.bincount(row[first == base], minlength=len(sizes)) > 0
        second, third = np.append(first[1:], 0), np.append(first[2:], (0, 0))[:len(first)]
        term = (first * base + second * (left > 1)) * base + third * (left > 2)
        starts = ((left > 2) | (left == sizes[row])) & ~other[row]
        found, counts = np.unique(row[starts] * n + table[term[starts]], return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(sizes) + 1) * n).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(np.zeros(len(sizes), np.int8)), pa.array(np.full(len(sizes), n, np.int32)),
             pa.ListArray.from_arrays(ends, pa.array((found % n).astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.float64)))],
            names=["type", "size", "indices", "values"], mask=pa.array(other))

    def vectors(texts: pa.Array) -> pa.Array:
        stored = texts.cast(pa.large_string())
        _, places, data = stored.buffers()
        ends = np.frombuffer(places, np.int64)[stored.offset:stored.offset + len(stored) + 1] if len(stored) else np.zeros(1, int)
        chars = np.frombuffer(data or b"", np.uint8)
        cuts = [*np.flatnonzero(np.diff(ends[:-1] // at_once, prepend=-1)), len(stored)] if len(stored) else [0, 0]
        return pa.concat_arrays([count(chars[ends[a]:ends[b]], np.diff(ends[a:b + 1])) for a, b in zip(cuts, cuts[1:])])

    return F.arrow_udf(vectors, VectorUDT())(text)


def with_trigram_tf(df: DataFrame, text: str, n: int, output: str = "features") -> DataFrame:
    """What ``with_hashed_tf`` adds for the character trigrams of ``text``, in a fraction of the time for plain texts."""
    counted = df.withColumn("__plain", plain_trigram_tf(df.sparkSession, F.col(text), n))
    others = F.when(F.col("__plain").isNull(), char_ngrams(F.col(text))).otherwise(F.array().cast("array<string>"))
    both = with_hashed_tf(counted, others, n, "__other")
    return both.withColumn(output, F.coalesce("__plain", "__other")).drop("__plain", "__other")


def hashed_tf_long(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    terms_fn: TermsFn,
    n: int,
) -> DataFrame:
    """One row per (key, bucket) a term of the row falls in, with its count ``tf``.

    Rows equal in ``keys`` are copies, so each key counts once.  Finding them is
    the only shuffle: ``dropDuplicates(keys)`` keeps the first copy map-side before
    rows are hash-partitioned by ``keys`` (so even a key with a third of all
    rows moves as one row per task).  Terms are counted within their row, so a
    task holds the counts of one text at a time, however many rows it has.
    """
    keys = list(keys)
    rows = df.where(F.col(text).isNotNull()).select(*keys, text).dropDuplicates(keys)
    # Equal buckets stand together once sorted; a bucket's count is the way from its first place to the next bucket's.
    found = rows.select(*keys, F.array_sort(buckets(terms_fn(F.col(text)), n)).alias("__found"))
    first = F.transform("__found", lambda b, i: F.when((i == 0) | (b != F.get("__found", i - 1)), i))
    placed = found.select(*keys, "__found", F.filter(first, lambda i: i.isNotNull()).alias("__first"))
    counts = F.transform("__first", lambda i, k: F.struct(
        F.get("__found", i).cast("int").alias("bucket"),
        (F.coalesce(F.get("__first", k + 1), F.size("__found")) - i).cast("long").alias("tf")))
    return placed.select(*keys, F.inline(counts))
