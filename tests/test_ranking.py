"""Salted top-k per group against a brute-force ranking."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from polarity.operators.ranking import top_k_per_group
from polarity.plans import queries


def _brute(pairs, k):
    out = {}
    for g in {g for g, _ in pairs}:
        c = Counter(i for gg, i in pairs if gg == g)
        ranked = sorted(c.items(), key=lambda t: (-t[1], t[0]))[:k]
        out[g] = [(r + 1, i, n) for r, (i, n) in enumerate(ranked)]
    return out


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    # Made-up items: group 0 holds most rows and many ties.
    pairs = [(0, f"w{i % 97}") for i in range(3000)] + [(1, f"w{i % 5}") for i in range(40)] + [(2, "solo")]
    counts = spark.createDataFrame(pairs, "g int, item string").groupBy("g", "item").agg(F.count("*").alias("n"))
    got = {}
    for r in top_k_per_group(counts, ["g"], "item", "n", k=7, salts=8).collect():
        got.setdefault(r.g, []).append((r["rank"], r.item, r.n))
    assert {g: sorted(v) for g, v in got.items()} == _brute(pairs, 7)


def test_class_word_frequencies(spark, small):
    df = queries.class_word_frequencies(spark, small)
    lab = spark.read.parquet(f"{small}/tweets_labelled.parquet")
    rows = {r.id: r for r in lab.collect() if r.label in (0, 1, 2) and r.tweets is not None}
    pairs = []
    for r in rows.values():
        tokens = r.tweets.rstrip(" ").split(" ") if r.tweets.strip(" ") else []
        pairs += [(r.label, w) for w in tokens if w]
    want = _brute(pairs, 20)
    got = {}
    for r in df.collect():
        got.setdefault(r.label, []).append((r["rank"], r.word, r.n))
    assert {g: sorted(v) for g, v in got.items()} == want
