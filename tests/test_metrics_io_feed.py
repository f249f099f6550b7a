"""Metrics on known matrices, JSON/LIBSVM round trips, and feed parsing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from polarity.operators import metrics as M
from polarity.plans import queries
from polarity.sources import feed


def _pairs(spark, matrix):
    rows = [(a, p) for a, line in enumerate(matrix) for p, n in enumerate(line) for _ in range(n)]
    return spark.createDataFrame(rows, "label bigint, prediction bigint")


def test_metrics_on_known_matrix(spark):
    scored = _pairs(spark, [[3, 1, 0], [0, 2, 1], [2, 0, 1]])
    rep = {r.label: r for r in M.metrics_report(scored).collect()}
    assert [round(rep[c].precision, 6) for c in range(3)] == [0.6, 0.666667, 0.5]
    assert [round(rep[c].recall, 6) for c in range(3)] == [0.75, 0.666667, 0.333333]
    assert [round(rep[c].fpr, 6) for c in range(3)] == [0.333333, 0.142857, 0.142857]
    assert [round(rep[c].f1, 6) for c in range(3)] == [0.666667, 0.666667, 0.4]
    s = M.metrics_summary(scored).first()
    assert (s.n, round(s.accuracy, 6), round(s.weighted_precision, 6), round(s.weighted_recall, 6),
            round(s.weighted_f1, 6), round(s.weighted_fpr, 6)) == (10, 0.6, 0.59, 0.6, 0.586667, 0.219048)
    wide = [tuple(r) for r in M.confusion_matrix_wide(scored).orderBy("label").collect()]
    assert wide == [(0, 3, 1, 0), (1, 0, 2, 1), (2, 2, 0, 1)]


def test_metric_edge_cases(spark):
    # (prediction, label) pairs (0,0) (2,0) (0,1) (0,1): class 1 is never predicted right.
    scored = spark.createDataFrame([(0, 0), (0, 2), (1, 0), (1, 0)], "label bigint, prediction bigint")
    s = M.metrics_summary(scored).first()
    assert (s.n, s.accuracy, round(s.weighted_precision, 6), s.weighted_recall, round(s.weighted_f1, 6),
            s.weighted_fpr) == (4, 0.25, 0.166667, 0.25, 0.2, 0.5)
    assert [r.label for r in M.class_labels(scored).collect()] == [0, 1]
    one_class = spark.createDataFrame([(0, 0), (0, 1)], "label bigint, prediction bigint")
    rep = M.metrics_report(one_class).collect()
    assert len(rep) == 1 and rep[0].precision == 1.0 and rep[0].recall == 0.5 and rep[0].fpr is None
    assert M.metrics_summary(one_class).first().weighted_fpr is None
    empty = spark.createDataFrame([], "label bigint, prediction bigint")
    e = M.metrics_summary(empty).first()
    assert e.n == 0 and e.accuracy is None


def test_metrics_match_mllib(spark, medium):
    from pyspark.mllib.evaluation import MulticlassMetrics

    pairs = queries._lexical_pairs(spark, medium)
    mm = MulticlassMetrics(pairs.select(F.col("prediction").cast("double"), F.col("label").cast("double")).rdd
                           .map(tuple))
    s = M.metrics_summary(pairs).first()
    assert abs(s.accuracy - mm.accuracy) < 1e-12
    assert abs(s.weighted_precision - mm.weightedPrecision) < 1e-12
    assert abs(s.weighted_f1 - mm.weightedFMeasure()) < 1e-12
    assert abs(s.weighted_fpr - mm.weightedFalsePositiveRate) < 1e-12
    for r in M.metrics_report(pairs).collect():
        assert abs(r.precision - mm.precision(float(r.label))) < 1e-12
        assert abs(r.recall - mm.recall(float(r.label))) < 1e-12


def test_metrics_read_scored_rows_once(spark, medium):
    plan = M.metrics_report(queries._lexical_pairs(spark, medium))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("FileScan") == 1


def _messages(spark, values):
    rows = [(None, v if v is None else v.encode("utf-8") if isinstance(v, str) else v, "media.posts", 0, i,
             None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, feed.MESSAGE_SCHEMA)


def test_feed_parsing_reasons_and_types(spark):
    # Made-up messages covering each way a value can be good or bad.
    good = {"id": 7, "created_at": "2026-02-01T09:03:37.758Z", "user": {"id": 5, "screen_name": "ana"},
            "lang": "en", "tweets": "hi @bo", "source": "web", "retweet_count": 2, "withheld": True}
    values = [
        json.dumps(good),
        json.dumps({**good, "id": "8", "created_at": 1769936617758}),
        json.dumps({**good, "id": 1.5}),
        json.dumps({**good, "id": "12x"}),
        json.dumps({**good, "id": 123456789012345678901234}),
        '{"id": 9, "tweets": "cut',
        None,
        b"\xff\xfe{}",
        "[1, 2]",
        json.dumps({"id": 10, "lang": 3, "retweet_count": "5", "user": "x"}),
        json.dumps({"tweets": "no id"}),
        '{"id": 11} trailing',
        '  {"id": 12}\n ',
    ]
    parsed = feed.parse_messages(_messages(spark, values))
    got = {r.offset: r for r in parsed.collect()}
    assert [got[i].reason for i in range(len(values))] == [
        None, None, "bad_id", "bad_id", "bad_id", "malformed", "null_value", "malformed", "malformed",
        None, "bad_id", "malformed", None]
    r0 = got[0]
    assert (r0.tweet_id, r0.user_id, r0.screen_name, r0.lang, r0.tweets, r0.source, r0.retweet_count) == \
        (7, 5, "ana", "en", "hi @bo", "web", 2)
    assert r0.created_at.isoformat() == "2026-02-01T09:03:37.758000"
    assert got[1].tweet_id == 8 and got[1].created_at.isoformat() == "2026-02-01T09:03:37.758000"
    assert (got[9].lang, got[9].retweet_count, got[9].user_id) == (None, None, None)
    assert got[7].raw.startswith("�")
    valid = feed.valid_messages(parsed).count()
    bad = feed.quarantined_messages(parsed).count()
    assert valid + bad == len(values)


def test_ingest_and_quarantine_cover_feed(spark, medium):
    total = spark.read.parquet(f"{medium}/media_feed.parquet").count()
    ok = queries.ingest_feed(spark, medium)
    bad = queries.quarantine_feed(spark, medium)
    assert ok.count() + bad.count() == total
    assert ok.join(bad, ["topic", "partition", "offset"]).count() == 0


def test_infer_feed_schema(spark, medium):
    rows = [tuple(r) for r in queries.infer_feed_schema(spark, medium).orderBy("position").collect()]
    names = [r[1] for r in rows]
    assert names == sorted(names)
    types = {r[1]: r[2] for r in rows}
    assert types["_corrupt_record"] == "string"
    assert types["user"] == "struct<id:bigint,screen_name:string>"
    assert types["id"] == "string"
    assert types["retweet_count"] == "bigint"
