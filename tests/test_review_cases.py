"""Cases that once went wrong: feed values, long white space, cluster stability and latest fetches."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from polarity.functions.text import clean_text
from polarity.plans import jobs, queries
from polarity.sources import feed
from polarity.sources.tables import read_table

YEAR = dt.datetime(2026, 2, 1, 9, 3, 37, 758000)


def test_feed_values(spark):
    # Made-up messages, some deliberately broken.
    cases = {
        '{"id":1,"created_at":99999999999999999}': (None, None), '{"id":1} {"id":2}': ("malformed", None),
        '{"id":1},{"id":2}': ("malformed", None), '{"id":1,"created_at":"10:15"}': (None, None),
        '{"id":1,"created_at":1769936617758.0}': (None, YEAR), '{"id":"12\\n"}': ("bad_id", None),
        '{"id":1,"created_at":1769936617758}': (None, YEAR), ' {"id":"-7"} ': (None, None), '[{"id":1}]': ("malformed", None),
    }
    rows = [(None, bytearray(v.encode()), "t", 0, i, None, 0) for i, v in enumerate(cases)]
    got = feed.parse_messages(spark.createDataFrame(rows, feed.MESSAGE_SCHEMA)).withColumn(
        "at", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSS")).orderBy("offset").collect()
    for row, (value, (reason, at)) in zip(got, cases.items(), strict=True):
        assert (row.reason, row.at) == (reason, at and at.isoformat(" ", "milliseconds")), value


def test_long_inner_space_is_cleaned_fast(spark):
    df = spark.createDataFrame([("a" + " " * 50_000 + "b ",)], "t string").select(clean_text(F.col("t")).alias("t"))
    df.collect()
    start = time.perf_counter()
    assert df.collect()[0].t == "a b"
    assert time.perf_counter() - start < 2


def test_clusters_do_not_depend_on_partitions(spark, small):
    raw = read_table(spark, small, "tweets_raw")
    found = []
    for parts in (1, 4, 8):
        pseudo = jobs.pseudo_label(raw.repartition(parts))
        found.append(sorted(map(tuple, pseudo.rows.select("tweet_id", "fetched_at", "label").collect())))
        pseudo.release()
    assert found[0] == found[1] == found[2]
    first = {}
    for tweet, _, label in found[0]:
        first.setdefault(label, tweet)
    assert list(first) == sorted(first)


def test_pmml_has_the_published_ids(spark, small):
    import re

    text = queries.kmeans_pmml_export(spark, small).first().pmml
    arrays = [[float(x) for x in a.split()] for a in re.findall(r"<Array[^>]*>([^<]+)</Array>", text)]
    assert arrays == [list(r.center) for r in queries.fit_clusters(spark, small).collect()]


def test_latest_fetch_and_shares(spark, small):
    scores = queries.latest_fetch_scores(spark, small).toPandas()
    raw = read_table(spark, small, "tweets_raw").select("tweet_id", "fetched_at", "tweets", "user_id").toPandas()
    last = raw.sort_values("fetched_at").drop_duplicates("tweet_id", keep="last").dropna(subset=["tweets"])
    assert sorted(scores.tweet_id) == sorted(last.tweet_id)
    shares = queries.user_sentiment_share(spark, small).toPandas().set_index("user_id")
    assert shares.n_posts.to_dict() == last.groupby("user_id").size().to_dict()
    assert (abs(shares[["share_0", "share_1", "share_2"]].sum(axis=1) - 1) < 1e-9).all()


def test_five_clusters_can_be_learnt(spark, small):
    report = jobs.cluster_then_classify(read_table(spark, small, "tweets_raw"), k=5)
    assert report.scored.where("prediction BETWEEN 0 AND 4").count() > 0
