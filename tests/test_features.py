"""Hash buckets, long and vector forms of term counts, and keyed splits."""

from __future__ import annotations

import struct
from collections import Counter

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from polarity.functions.hashing import bucket
from polarity.functions.text import char_ngrams
from polarity.operators import datasets as D
from polarity.operators import features
from polarity.operators.features import bucket_numbers, hashed_tf_long, with_hashed_tf, word_terms
from polarity.plans import queries

M32 = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & M32


def murmur_bucket(term: str, n: int) -> int:
    """Brute-force bucket: Murmur3 x86 32-bit, seed 42, tail bytes mixed one by one."""
    data = term.encode("utf-8")
    h = 42
    full = len(data) // 4 * 4
    blocks = [struct.unpack("<i", data[i:i + 4])[0] & M32 for i in range(0, full, 4)]
    blocks += [b if b < 128 else (b - 256) & M32 for b in data[full:]]
    for k in blocks:
        k = (k * 0xCC9E2D51) & M32
        k = _rotl(k, 15)
        k = (k * 0x1B873593) & M32
        h ^= k
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & M32
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & M32
    h ^= h >> 16
    signed = h - (1 << 32) if h >= 1 << 31 else h
    return signed % n


GOLDEN = {"": (1372, 3372), "a": (1170, 3170), "ab": (683, 6683), "abc": (1556, 7556),
          "good": (168, 6168), "bagus": (1857, 9857), "USER_MENTION": (435, 4435), "über": (30, 6030)}


def test_bucket_golden(spark):
    df = spark.createDataFrame([(t,) for t in GOLDEN], "t string")
    got = {r.t: (r.a, r.b) for r in df.select("t", bucket(F.col("t"), 2000).alias("a"),
                                               bucket(F.col("t"), 10000).alias("b")).collect()}
    assert got == GOLDEN
    assert {t: (murmur_bucket(t, 2000), murmur_bucket(t, 10000)) for t in GOLDEN} == GOLDEN


def test_bucket_matches_brute_force_on_real_words(spark, medium):
    words = (spark.read.parquet(f"{medium}/tweets_labelled.parquet")
             .select(F.explode(word_terms(F.col("tweets"))).alias("t")).distinct()
             .select("t", bucket(F.col("t"), 10000).alias("b")).collect())
    assert len(words) > 100
    assert all(murmur_bucket(r.t, 10000) == r.b for r in words)


def test_long_form_adds_up_and_ignores_copies(spark):
    # Made-up rows: id 1 twice (an exact copy), an empty text and a null text.
    rows = [(1, "a b a"), (1, "a b a"), (2, ""), (3, None), (4, "good good good")]
    df = spark.createDataFrame(rows, "id bigint, tweets string")
    got = {(r.id, r.bucket): r.tf for r in hashed_tf_long(df, ["id"], "tweets", word_terms, 2000).collect()}
    want = Counter()
    for i, t in dict(rows).items():
        if t is not None:
            for w in t.split(" "):
                want[(i, murmur_bucket(w, 2000))] += 1
    assert got == dict(want)
    assert got[(2, 1372)] == 1


def test_vector_equals_long_form(spark, small):
    lab = D.valid_rows(spark.read.parquet(f"{small}/tweets_labelled.parquet")).dropDuplicates(["id"])
    vec = with_hashed_tf(lab, word_terms(F.col("tweets")), 10000).select("id", "features").collect()
    from_vec = {(r.id, int(i)): int(v) for r in vec for i, v in zip(r.features.indices, r.features.values)}
    long_form = {(r.id, r.bucket): r.tf for r in queries.hashed_word_tf(spark, small).collect()}
    assert from_vec == long_form


def test_long_form_plan_has_one_shuffle_after_map_side_dedupe(spark, small):
    df = queries.hashed_trigram_tf(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_first" in plan


def test_terms_are_counted_within_their_row(spark, small):
    plan = queries.hashed_trigram_tf(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Generate")]


def test_vectors_of_odd_rows(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), ([],), (["good"],)], "terms array<string>")
    plain = with_hashed_tf(df, F.col("terms"), 2000)
    a, b = murmur_bucket("a", 2000), murmur_bucket("b", 2000)
    assert [r.features for r in plain.collect()] == [
        SparseVector(2000, {a: 2.0, b: 1.0}), SparseVector(2000, {}), SparseVector(2000, {168: 1.0})]


def test_keyed_split_laws(spark, medium):
    lab = spark.read.parquet(f"{medium}/tweets_labelled.parquet")
    a = {(r.id, r.side) for r in lab.select("id", D.split_side(F.col("id"), 0.7).alias("side")).collect()}
    b = {(r.id, r.side) for r in lab.repartition(7).select("id", D.split_side(F.col("id"), 0.7).alias("side"))
         .collect()}
    assert a == b
    assert len({i for i, _ in a}) == len(a)
    train, test = D.keyed_split(lab, [0.7, 0.3], "id")
    assert train.count() + test.count() == lab.count()
    assert train.join(test, "id").count() == 0
    key0 = spark.createDataFrame([(0,)], "id bigint").select(D.split_u(F.col("id")).alias("u")).first().u
    import hashlib
    assert abs(key0 - int(hashlib.md5(b"11:0").hexdigest()[:8], 16) / 2 ** 32) < 1e-12


def test_random_split_sizes(spark, medium):
    sizes = {r.side: r.n for r in queries.random_split(spark, medium).collect()}
    total = sizes["train"] + sizes["test"]
    usable = D.usable_labelled(spark.read.parquet(f"{medium}/tweets_labelled.parquet")).count()
    assert total == usable
    assert abs(sizes["train"] - 0.7 * total) <= 4 * (0.21 * total) ** 0.5


def test_bucket_numbers_hash_into_their_buckets(spark):
    for n in (1, 7, 2000):
        rows = spark.range(1).select(F.posexplode(bucket_numbers(spark, n)).alias("b", "number"))
        assert [r.b for r in rows.select(bucket(F.col("number"), n).alias("b")).collect()] == list(range(n))


def test_trigram_vectors_equal_the_hashed_terms(spark, small, monkeypatch):
    # Made-up texts: short ones, characters that no cleaned text has, and one longer than what is counted at once.
    texts = ["", "a", "ab", "abc", "aaaa aaaa", "USER_MENTION a.b_c 09", "über", "a\tb", "$x", "日本", "x\0y", "no more " * 40]
    posts = queries.clean_text(spark, small).where("tweets IS NOT NULL").select("tweets")
    df = posts.union(spark.createDataFrame([(t,) for t in texts], "tweets string")).coalesce(1)
    monkeypatch.setattr(features, "CHARACTERS_AT_ONCE", 100)
    both = features.with_trigram_tf(with_hashed_tf(df, char_ngrams("tweets"), 2000, "want"), "tweets", 2000, "got")
    rows = both.select("tweets", "want", "got").collect()
    assert len(rows) > len(texts)
    assert [r.tweets for r in rows if r.want != r.got] == []
    plain = df.select("tweets", features.plain_trigram_tf(spark, F.col("tweets"), 2000).alias("v")).where("v IS NULL")
    assert {r.tweets for r in plain.collect()} == {"über", "a\tb", "$x", "日本", "x\0y"}
