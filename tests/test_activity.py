"""Sessions and sentiment shifts from streams that stop and restart, against plain recounts."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from polarity.plans import jobs
from polarity.sources.feed import MESSAGE_SCHEMA, parse_messages
from polarity.sources.tables import read_table
from polarity.streaming import activity
from polarity.streaming import feed as stream

START = dt.datetime(2026, 3, 1)
MINUTE = dt.timedelta(minutes=1)


def land(rows, time, parts, folder, start):
    """Write ``rows`` to ``folder`` in order of ``time``, running the queries of ``start()`` after each part and once more."""
    low, high = rows.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    for i in range(parts + 1):
        if i < parts:
            at = F.floor((F.unix_micros(time) - low) * parts / (high - low + 1))
            rows.where(at == i).write.mode("append").parquet(folder)
        for query in start():
            query.awaitTermination()


def every_session(posts):
    """Sessions and late posts of (value, user, created_at, arrived_at)."""
    first = {}
    for value, user, at, arrived in posts:
        first[value] = min(first.get(value, (user, at, arrived)), (user, at, arrived), key=lambda p: p[2])
    by_user, late = defaultdict(list), set()
    for user, at, arrived in first.values():
        if arrived - at > 10 * MINUTE:
            late.add((user, at, arrived))
        else:
            by_user[user].append(at)
    sessions = set()
    for user, times in by_user.items():
        times.sort()
        starts = [i for i, t in enumerate(times) if i == 0 or t - times[i - 1] >= 60 * MINUTE]
        sessions |= {(user, times[i], times[j - 1], j - i) for i, j in zip(starts, [*starts[1:], len(times)])}
    return sessions, late


def follow_authors(spark, messages, parts, scratch):
    land(messages, "timestamp", parts, f"{scratch}/landing", lambda: activity.author_sessions(
        stream.feed_stream(spark, f"{scratch}/landing"), f"{scratch}/sessions", f"{scratch}/late", f"{scratch}/checkpoint"))
    late = activity.read_late_posts(spark, f"{scratch}/late").select("user_id", "created_at", "arrived_at")
    return [tuple(r) for r in activity.read_sessions(spark, f"{scratch}/sessions").collect()], [tuple(r) for r in late.collect()]


@pytest.mark.parametrize("parts", [1, 4])
def test_sessions_do_not_depend_on_batches(spark, scratch, parts):
    rng = random.Random(6)
    posts, rows = [], []
    for i in range(400):
        at = START + rng.randrange(0, 2000, 5) * MINUTE
        waits = sorted(rng.choice([0, 1, 9, 10, 11, 500]) for _ in range(rng.choice([1, 1, 2])))
        user = rng.choice([7, rng.randrange(30)])
        value = json.dumps({"id": i, "user": {"id": user}, "created_at": at.isoformat() + "Z"}).encode()
        posts += [(value, user, at, at + w * MINUTE) for w in waits]
    rows = [(None, value, "t", 0, n, arrived, 0) for n, (value, _, _, arrived) in enumerate(posts)]
    rows += [(None, b"{", "t", 1, 0, START, 0), (None, None, "t", 1, 1, START, 0), (None, b'{"id": 1}', "t", 1, 2, START, 0)]
    sessions, late = every_session(posts)
    got, got_late = follow_authors(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), parts, scratch)
    assert len(got) == len(set(got)) and set(got) == sessions
    assert len(got_late) == len(set(got_late)) and set(got_late) == late


def test_stored_sessions_equal_a_plain_recount(spark, small, scratch):
    messages = read_table(spark, small, "media_feed")
    valid = parse_messages(messages).where("reason IS NULL AND user_id IS NOT NULL AND created_at IS NOT NULL")
    posts = [(r.raw, r.user_id, r.created_at, r.broker_time) for r in valid.collect()]
    got, _ = follow_authors(spark, messages, 3, scratch)
    assert set(got) == every_session(posts)[0] and len(got) == len(set(got))


def every_alert(posts):
    """Alerts of one topic's (posted_at, post_id, prediction), followed in that order."""
    found, seen, up, down = {}, [], 0.0, 0.0
    for _, post, prediction in sorted(posts):
        found[post], x = None, prediction - 1
        if len(seen) < 64:
            seen.append(x)
            continue
        level = sum(seen) / 64
        up, down = max(0, up + x - level - 0.25), max(0, down - x + level - 0.25)
        if up > 20 or down > 20:
            found[post] = "up" if up > 20 else "down"
            seen, up, down = [], 0.0, 0.0
    return found


@pytest.fixture(scope="module")
def model(spark):
    """A small model of made-up posts, and one text for each class it predicts."""
    texts = {0: "bad awful", 1: "table chair", 2: "good great"}
    rows = [(i, i % 3, texts[i % 3]) for i in range(60)]
    fitted = jobs.fit_sentiment(spark.createDataFrame(rows, "id long, label long, tweets string"), jobs.FeatureSpec(100))
    return fitted, texts


@pytest.mark.parametrize("parts", [1, 4])
def test_shifts_raise_one_alert_each(spark, scratch, model, parts):
    fitted, texts = model
    fitted.save(f"{scratch}/model")
    rng, rows, expected = random.Random(9), [], {}
    moods = {"calm": lambda i: 1, "noisy": lambda i: rng.choice([0, 1, 2]), "rising": lambda i: 0 if i < 150 else 2,
             "both": lambda i: 1 if i < 100 else 2 if i < 250 else 0}
    for t, (topic, mood) in enumerate(moods.items()):
        posts = []
        for i in range(400):
            posted = START + i * 2 * MINUTE
            wait = rng.choice([0, 1, 30, 60, 61, 900])
            kind = mood(i)
            post = (t * 1000 + i, posted, posted + wait * MINUTE, 1, topic, texts[kind].upper())
            rows += [post] * rng.choice([1, 1, 1, 2])
            if wait <= 60:
                posts.append((posted, post[0], kind))
        expected |= {post: (topic, alert) for post, alert in every_alert(posts).items()}
    rows += [(9001, START, START, 1, None, "bad"), (9002, START, START, 1, "calm", None)]
    table = spark.createDataFrame(rows, activity.TOPIC_SCHEMA)
    land(table, "arrived_at", parts, f"{scratch}/landing", lambda: activity.sentiment_shifts(
        activity.topic_stream(spark, f"{scratch}/landing"), f"{scratch}/model", f"{scratch}/shifts", f"{scratch}/late", f"{scratch}/checkpoint"))
    got = activity.read_shifts(spark, f"{scratch}/shifts").collect()
    assert len(got) == len(expected) and {r.post_id: (r.topic, r.alert) for r in got} == expected
    alerts = defaultdict(list)
    for post, (topic, alert) in sorted(expected.items()):
        alerts[topic] += [alert] if alert else []
    assert alerts["calm"] == [] and alerts["rising"] == ["up"] and alerts["both"][0] == "up" and "down" in alerts["both"]
    late = {r.post_id for r in activity.read_late_topic_posts(spark, f"{scratch}/late").collect()}
    assert late == {r[0] for r in rows if r[2] - r[1] > 60 * MINUTE}
