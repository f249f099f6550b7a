"""Property tests on generated text: the fast cleaner, tokenizing and splits."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polarity.functions import text as T
from polarity.operators import datasets as D

# Generated posts mix the characters the cleaner treats specially.
ALPHABET = st.sampled_from(list("aZx d.:;()<3*@#$_-'\"rtw/é😀\t\n\x0b") + ["http://", "www.", "RT ", "rt", "..."])
POSTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=60)


def java_split(s: str) -> list[str]:
    """Java String.split(" "): trailing empty tokens dropped, none at all for all-space text."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=POSTS)
def test_cleaner_forms_agree_and_tokenize_is_java_split(spark, posts):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(posts)], "i int, t string")
    rows = df.select(
        "i", "t",
        T.clean_text(F.col("t")).alias("fast"), T.clean_text_by_tokens(F.col("t")).alias("slow"),
        T.clean_text(F.col("t"), True).alias("fast_e"), T.clean_text_by_tokens(F.col("t"), True).alias("slow_e"),
        T.tokenize(F.col("t")).alias("tokens"),
    ).collect()
    for r in rows:
        assert r.fast == r.slow and r.fast_e == r.slow_e
        assert r.tokens == java_split(r.t)
        assert "  " not in r.fast and r.fast == r.fast.strip(" ") and r.fast.isascii()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=200),
       parts=st.integers(min_value=1, max_value=9))
def test_keyed_split_is_complete_disjoint_and_partition_free(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    one = {tuple(r) for r in df.select("id", D.split_side(F.col("id"), 0.7).alias("s")).collect()}
    many = {tuple(r) for r in df.repartition(parts).select("id", D.split_side(F.col("id"), 0.7).alias("s"))
            .collect()}
    assert one == many
    train, test = D.keyed_split(df, [0.7, 0.3], "id")
    assert train.count() + test.count() == len(ids)
    assert {r.id for r in train.collect()}.isdisjoint({r.id for r in test.collect()})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), min_size=2, max_size=80))
def test_metrics_equal_mllib_on_random_pairs(spark, pairs):
    from pyspark.mllib.evaluation import MulticlassMetrics

    from polarity.operators import metrics as M

    df = spark.createDataFrame(pairs, "label bigint, prediction bigint")
    mm = MulticlassMetrics(spark.sparkContext.parallelize([(float(p), float(a)) for a, p in pairs]))
    s = M.metrics_summary(df).first()
    assert abs(s.accuracy - mm.accuracy) < 1e-12
    assert abs(s.weighted_precision - mm.weightedPrecision) < 1e-12
    assert abs(s.weighted_recall - mm.weightedRecall) < 1e-12
    assert abs(s.weighted_f1 - mm.weightedFMeasure()) < 1e-12
    if len({a for a, _ in pairs}) > 1:
        assert abs(s.weighted_fpr - mm.weightedFalsePositiveRate) < 1e-12
    for r in M.metrics_report(df).collect():
        assert abs(r.precision - mm.precision(float(r.label))) < 1e-12
        assert abs(r.recall - mm.recall(float(r.label))) < 1e-12
        assert abs(r.f1 - mm.fMeasure(float(r.label))) < 1e-12
