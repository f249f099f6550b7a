"""Streaming jobs equal their batch results across restarts."""

from __future__ import annotations

from collections import Counter

from polarity.operators.models import SentimentModel
from polarity.plans import jobs, queries
from polarity.sources import feed
from polarity.sources.tables import read_table
from polarity.streaming import feed as stream

KEYS = ["topic", "partition", "offset"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _unique_keys(df):
    return df.groupBy(*KEYS).count().where("count > 1").count() == 0


def test_ingest_stream_quarantine(spark, medium, tmp_path):
    messages = read_table(spark, medium, "media_feed")
    landing = str(tmp_path / "landing")
    messages.write.parquet(landing)
    w = str(tmp_path)
    for _ in range(2):
        stream.ingest(stream.feed_stream(spark, landing), f"{w}/posts", f"{w}/q", f"{w}/ckpt").awaitTermination()
    got = stream.read_quarantine(spark, f"{w}/q")
    assert _rows(got) == _rows(queries.quarantine_feed(spark, medium))
    total = got.count() + stream.read_ingested(spark, f"{w}/posts").count()
    assert total == messages.count()


def test_stream_assign_equals_batch_assignment(spark, medium, tmp_path):
    pseudo = jobs.pseudo_label(read_table(spark, medium, "tweets_raw"))
    path = str(tmp_path / "model")
    pseudo.model.save(path)
    messages = read_table(spark, medium, "media_feed")
    landing = str(tmp_path / "landing")
    messages.write.parquet(landing)
    w = str(tmp_path)
    stream.assign(stream.feed_stream(spark, landing), path, f"{w}/out", f"{w}/ckpt").awaitTermination()
    got = stream.read_sink(spark, f"{w}/out")
    batch = pseudo.model.assign(stream.posts_with_text(messages), output="label").select(
        *KEYS, "tweet_id", "label")
    assert _rows(got.select(*KEYS, "tweet_id", "label")) == _rows(batch)
    assert feed.POST_SCHEMA.fieldNames()[:3] == KEYS


def test_score_stream_equals_batch_scoring(spark, medium, tmp_path):
    report = jobs.classify_holdout(read_table(spark, medium, "tweets_labelled"))
    path = str(tmp_path / "model")
    report.model.on_raw_text().save(path)
    model = SentimentModel.load(spark, path)
    messages = read_table(spark, medium, "media_feed")
    landing = str(tmp_path / "landing")
    messages.write.parquet(landing)
    w = str(tmp_path)
    for _ in range(2):
        stream.score(stream.feed_stream(spark, landing), path, f"{w}/out", f"{w}/ckpt").awaitTermination()
    got = stream.read_sink(spark, f"{w}/out")
    batch = model.predict(stream.posts_with_text(messages)).select(*KEYS, "tweet_id", "prediction")
    assert _unique_keys(got)
    assert _rows(got.select(*KEYS, "tweet_id", "prediction")) == _rows(batch)


def test_hours_are_counted_in_all_partitions(spark, small, tmp_path):
    w = str(tmp_path)
    jobs.classify_holdout(read_table(spark, small, "tweets_labelled")).model.save(f"{w}/model")
    read_table(spark, small, "media_feed").write.parquet(f"{w}/landing")
    query = stream.hourly_sentiment(stream.feed_stream(spark, f"{w}/landing"), f"{w}/model", f"{w}/hours", f"{w}/ckpt")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2  # finding copies, counting
