"""Fitted models: invariants checked against brute force, and save/reload."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from polarity.operators import datasets as D
from polarity.operators.models import (
    ClusterModel,
    FeatureSpec,
    SentimentModel,
    fit_kmeans,
    iteration_input,
    kmeans_partitions,
    placed_vectors,
)
from polarity.plans import jobs, queries


def _dense(v, n):
    out = np.zeros(n)
    out[v.indices] = v.values
    return out


def test_pseudo_label_rows_are_nearest_their_centre(spark, small):
    raw = spark.read.parquet(f"{small}/tweets_raw.parquet")
    pseudo = jobs.pseudo_label(raw)
    rows = pseudo.rows
    assert rows.count() == D.valid_rows(raw).count()
    centres = dict(pseudo.model.centers())
    spec = FeatureSpec(2000, "chars")
    feats = spec.featurize(rows, "tweets", "f").select("label", "f", "tweet_id", "fetched_at").collect()
    for r in feats:
        x = _dense(r.f, 2000)
        d = {c: float(np.sum((x - np.array(m)) ** 2)) for c, m in centres.items()}
        assert d[r.label] <= min(d.values()) + 1e-9
    # Each centre is the mean of its rows' vectors.
    for c, m in centres.items():
        members = [_dense(r.f, 2000) for r in feats if r.label == c]
        if members:
            assert np.allclose(np.mean(members, axis=0), m, rtol=1e-4, atol=1e-9)
    # Public ids follow the smallest (tweet_id, fetched_at) of each cluster.
    firsts = {}
    for r in feats:
        key = (r.tweet_id, r.fetched_at)
        if r.label not in firsts or key < firsts[r.label]:
            firsts[r.label] = key
    assert sorted(firsts, key=firsts.get) == sorted(firsts)
    pseudo.release()


def test_classifier_predicts_arg_max_and_beats_majority(spark, medium):
    lab = spark.read.parquet(f"{medium}/tweets_labelled.parquet")
    report = jobs.classify_holdout(lab)
    model = report.model
    usable = D.usable_labelled(lab)
    test = usable.where(D.split_u(F.col("id")) >= 0.7)
    assert report.scored.count() == test.count()
    acc = report.summary.first().accuracy
    train = usable.where(D.split_u(F.col("id")) < 0.7)
    majority = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    assert acc > majority
    weights = model.classifier.coefficientMatrix.toArray()
    assert weights.shape == (3, 10000)
    sample = model.spec.featurize(test.limit(50), "tweets", "f").collect()
    scored = {r.id: r.prediction for r in report.scored.collect()}
    for r in sample:
        margins = weights @ _dense(r.f, 10000)
        assert int(np.argmax(margins)) == int(scored[r.id])


def test_sentiment_model_roundtrip(spark, small, scratch):
    lab = spark.read.parquet(f"{small}/tweets_labelled.parquet")
    model = jobs.classify_holdout(lab).model
    path = f"{scratch}/model"
    model.save(path)
    again = SentimentModel.load(spark, path)
    assert again.spec == model.spec
    rows = D.usable_labelled(lab).select("id", "tweets")
    a = {r.id: r.prediction for r in model.predict(rows).collect()}
    b = {r.id: r.prediction for r in again.predict(rows).collect()}
    assert a == b


def test_cluster_model_roundtrip_keeps_numbering(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/tweets_raw.parquet")
    pseudo = jobs.pseudo_label(raw)
    path = f"{scratch}/clusters"
    pseudo.model.save(path)
    again = ClusterModel.load(spark, path)
    assert again.numbering == pseudo.model.numbering and again.spec == pseudo.model.spec
    posts = D.valid_rows(raw).select(*jobs.RAW_KEYS, "tweets")
    got = {(r.tweet_id, r.fetched_at): r.cluster for r in again.assign(posts).collect()}
    want = {(r.tweet_id, r.fetched_at): r.label for r in pseudo.rows.collect()}
    assert got == want


def test_model_roundtrip_query(spark, small):
    rows = queries.model_roundtrip(spark, small)
    assert rows.where(F.col("before") != F.col("after")).count() == 0
    assert rows.where(~F.col("after").isin(0.0, 1.0, 2.0)).count() == 0


def test_classify_lexical_ignores_label_column(spark, small):
    lab = spark.read.parquet(f"{small}/tweets_labelled.parquet")
    scrambled = lab.withColumn("label", F.lit(None).cast("bigint"))
    a = {tuple(r) for r in jobs.classify_holdout(lab, label="label_lexical").scored.collect()}
    b = {tuple(r) for r in jobs.classify_holdout(scrambled, label="label_lexical").scored.collect()}
    assert a == b


def test_cluster_words_laws(spark, small):
    rows = queries.cluster_words(spark, small)
    lab = spark.read.parquet(f"{small}/tweets_labelled.parquet")
    assert rows.count() == D.valid_rows(lab).count()
    cont = queries.cluster_label_contingency(spark, small)
    assert cont.agg(F.sum("n")).first()[0] == rows.count()


def test_pmml_export(spark, small):
    doc = queries.kmeans_pmml_export(spark, small).first().pmml
    assert "<PMML" in doc and doc.count("<Cluster ") == 3


def test_large_fits_get_larger_tasks():
    assert [kmeans_partitions(n) for n in (0, 80_000, 800_000, 8_000_000, 48_000_000)] == [8, 8, 32, 96, 192]


def test_clusters_are_fitted_without_a_pass_to_choose_the_solver(spark):
    rows = spark.createDataFrame([(SparseVector(9, {i: 1.0}),) for i in range(9)], ["features"])
    assert fit_kmeans(rows, k=2).getSolver() == "row"


def test_clustering_leaves_the_memory_to_the_fit(spark):
    posts = spark.createDataFrame([(1, "one text"), (2, "another")], "id long, tweets string")
    vectors = placed_vectors(posts, FeatureSpec(n=50, mode="chars"), ["id"])
    level = vectors.storageLevel
    vectors.unpersist()
    assert level.useDisk and not level.useMemory


def test_classifiers_leave_the_memory_to_the_fit(spark):
    kept, rows = iteration_input(spark.range(100))
    level, n = kept.storageLevel, rows.count()
    kept.unpersist()
    assert level.useDisk and not level.useMemory and n == 100
