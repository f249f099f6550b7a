"""Tuning, cluster comparison and the reports over latest fetches, against plain recounts."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from polarity.cli import run
from polarity.operators.datasets import split_u
from polarity.operators.models import FeatureSpec, measure_clusters, placed_vectors, with_copies
from polarity.plans import jobs, queries
from polarity.sources import feed
from polarity.sources.tables import read_table
from polarity.streaming import feed as stream


class ByLastWord:
    """Stands in for a fitted model: the class is the last word of the text."""

    def predict(self, rows):
        return rows.withColumn("prediction", F.element_at(F.split("tweets", " "), -1).cast("double"))


def _posts(spark, rows):
    kind = "tweet_id long, fetched_at timestamp, created_at timestamp, user_id long, reply_to long, tweets string"
    day = dt.datetime(2026, 3, 1, 23, 30)
    return spark.createDataFrame([(t, day + dt.timedelta(hours=f), day + dt.timedelta(days=d), u, r, x)
                                  for t, f, d, u, r, x in rows], kind)


def test_replies_count_once_for_the_answered_author(spark):
    posts = _posts(spark, [
        (1, 0, 0, 10, None, None), (2, 0, 0, 10, None, "mine 0"), (3, 0, 0, 11, 1, "old 0"), (3, 5, 0, 11, 1, "new 2"),
        (3, 5, 0, 11, 1, "new 2"), (4, 0, 0, 10, 2, "self 1"), (5, 0, 0, 12, 99, "lost 1"), (6, 0, 0, 12, 2, "gone 1"), (6, 1, 0, 12, 2, None)])
    found = {tuple(r) for r in jobs.reply_sentiment(posts, ByLastWord()).collect()}
    assert found == {(10, 2, 0, 1, 1), (None, 1, 0, 1, 0)}


def test_unseen_words_by_day(spark):
    posts = _posts(spark, [
        (1, 0, 0, 1, None, "Good good morning"), (1, 1, 0, 1, None, "good good evening"), (2, 0, 0, 1, None, "!!!"),
        (3, 0, 1, 1, None, "unheard words"), (4, 0, 1, 1, None, None)])
    train = spark.createDataFrame([("good Evening",), ("morning",)], "tweets string")
    rows = {tuple(r) for r in jobs.vocabulary_drift(posts, train).collect()}
    assert rows == {(dt.date(2026, 3, 1), 2, 3, 1, 1), (dt.date(2026, 3, 2), 1, 2, 2, 1)}


def test_tuning_scores_every_row_by_models_that_never_saw_it(spark, small):
    labelled = read_table(spark, small, "tweets_labelled")
    tuning = jobs.tune_classifier(labelled, penalties=(0.01, 1.0), folds=3)
    usable = labelled.where("label IN (0, 1, 2) AND tweets IS NOT NULL")
    assert [r["count"] for r in tuning.scored.groupBy("penalty").count().collect()] == [usable.count()] * 2
    fold = F.floor(split_u(F.col("id")) * 3)
    assert tuning.scored.where(F.col("fold") != fold).count() == 0
    again = jobs.fit_sentiment(usable.where(fold != 1), FeatureSpec(10000), reg=1.0).predict(usable.where(fold == 1))
    expected = sorted(tuple(r) for r in again.select("id", "prediction").collect())
    got = tuning.scored.where("fold = 1 AND penalty = 1").select("id", "prediction").collect()
    assert sum(a == tuple(b) for a, b in zip(expected, sorted(got), strict=True)) >= 0.99 * len(got)
    assert tuning.penalty == max(tuning.accuracy, key=tuning.accuracy.get)


def test_cluster_measures_equal_all_pairs(spark, small):
    spec = FeatureSpec(50, "chars")
    kept = placed_vectors(jobs.clean_posts(read_table(spark, small, "tweets_raw")), spec, jobs.RAW_KEYS)
    cost, silhouette, sizes, centres = measure_clusters(kept, 4)
    x = np.array([r[0].toArray() for r in with_copies(kept).select("__features").collect()])
    centres = np.array(centres)
    near = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = near.argmin(axis=1)
    assert np.isclose(cost, near.min(axis=1).sum()) and np.bincount(own).tolist() == sizes
    assert np.allclose(centres, [x[own == k].mean(axis=0) for k in range(len(centres))], atol=1e-4)
    apart = ((x[:, None] - x) ** 2).sum(axis=2)
    mean = np.array([apart[:, own == k].sum(axis=1) / sizes[k] for k in range(len(sizes))]).T
    n = np.array(sizes)[own]
    a = mean[np.arange(len(x)), own] * n / np.maximum(n - 1, 1)
    mean[np.arange(len(x)), own] = np.inf
    b = mean.min(axis=1)
    assert np.isclose(silhouette, np.where((n > 1) & (a != b), (b - a) / np.maximum(np.maximum(a, b), 1e-12), 0).mean())
    kept.unpersist()


def test_hourly_counts_take_each_post_once(spark, small, scratch):
    run(["tune", "--labelled", f"{small}/tweets_labelled.parquet", "--output", f"{scratch}/tuned"])
    messages = read_table(spark, small, "media_feed")
    # The second half arrives first, then everything again under other offsets.
    late = messages.withColumn("offset", F.col("offset") + 1_000_000)
    for part in (messages.where("offset % 2 = 1"), late):
        part.write.mode("append").parquet(f"{scratch}/landing")
        run(["stream-hourly", "--model", f"{scratch}/tuned/model", "--landing", f"{scratch}/landing",
             "--output", f"{scratch}/live", "--once"])
    got = stream.read_hourly(spark, f"{scratch}/live/hours").toPandas().set_index("hour").sort_index()
    posts = feed.valid_messages(feed.parse_messages(messages.dropDuplicates(["value"])))
    posts = posts.where("tweets IS NOT NULL AND created_at IS NOT NULL").select(F.date_trunc("hour", "created_at").alias("hour")).toPandas()
    assert got.n_posts.to_dict() == posts.groupby("hour").size().to_dict()
    assert (got.n_0 + got.n_1 + got.n_2 == got.n_posts).all()
