"""Streaming jobs that follow authors and topics over time.

- ``author_sessions``: each author's sessions of activity in the post topic.
- ``sentiment_shifts``: alerts when the predicted sentiment of a topic changes lastingly.

Both take posts in order of arrival and put them in order of their own time.
A post that arrives too late for that goes to a table of its own.  What can no
longer change is written once; what still can, such as a session that may go on,
is written anew with each micro-batch that touches its author or topic, and readers
take the latest version.  Each micro-batch has a folder named after its id, which a
replay after a failure replaces.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polarity.operators.models import SentimentModel
from polarity.sources.feed import parse_messages
from polarity.streaming.feed import BATCH_COLUMN

TOPIC_SCHEMA = "post_id long, posted_at timestamp, arrived_at timestamp, user_id long, topic string, tweets string"

SECOND = 1_000_000  # times are kept in microseconds
SESSION_GAP = 3600 * SECOND
SESSION_LATENESS = 600 * SECOND
SHIFT_LATENESS = 3600 * SECOND
# How far the order of arrival may be off between partitions of the source.
DISORDER = "10 minutes"

FIRST_POSTS = 64
SLACK = 0.25
ALERT_ABOVE = 20


def topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream of posts on watched topics from a folder where Parquet files land in order of arrival."""
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(path)


def _write(rows: DataFrame, table: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_latest(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The final rows of ``table``, and each key's other rows from the last micro-batch that touched it."""
    rows = spark.read.parquet(table)
    last = rows.groupBy(key).agg(F.max(BATCH_COLUMN).alias("__last"))
    return rows.join(last, key).where(F.col("final") | (F.col(BATCH_COLUMN) == F.col("__last"))).drop(BATCH_COLUMN, "__last", "final")


def _keyed(rows: DataFrame, key: str, output: str, step: Callable[[Any, pd.DataFrame, int], tuple[list, Any, int | None]]) -> DataFrame:
    """Run ``step`` for each ``key`` with new rows or a timer that ran out.

    ``step(state, new rows, watermark)`` returns rows for ``output``, the next state (None:
    forget the key) and when to call again without new rows, all times in microseconds.
    """
    names = [part.split()[0] for part in output.split(", ")]

    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else None
        new = pd.DataFrame() if state.hasTimedOut else pd.concat(list(batches))
        watermark = state.getCurrentWatermarkMs() * 1000
        out, held, again = step(held, new, watermark)
        if held is None:
            if state.exists:
                state.remove()
        else:
            state.update((json.dumps(held),))
            if again is not None:
                state.setTimeoutTimestamp(max(again, watermark) // 1000 + 1)
        yield pd.DataFrame([(*group, *row) for row in out], columns=names)

    return rows.groupBy(key).applyInPandasWithState(run, output, "held string", "append", GroupStateTimeout.EventTimeTimeout)


def merge_sessions(held: list | None, new: pd.DataFrame, watermark: int) -> tuple[list, list | None, int | None]:
    """Add posts to an author's open sessions, ``[start, end, posts]``, and close those that no timely post can reach."""
    times = [] if new.empty else [[t, t, 1] for t in new["at"].tolist()]
    merged: list[list[int]] = []
    for start, end, n in sorted((held or []) + times):
        if merged and start - merged[-1][1] < SESSION_GAP:
            merged[-1][1] = max(merged[-1][1], end)
            merged[-1][2] += n
        else:
            merged.append([start, end, n])
    closes = lambda s: s[1] + SESSION_GAP + SESSION_LATENESS
    left = [s for s in merged if closes(s) > watermark]
    out = [(*s, closes(s) <= watermark) for s in merged]
    return out, left or None, min(map(closes, left), default=None)


def author_sessions(messages: DataFrame, table: str, late: str, checkpoint: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Group each author's posts into sessions that end after an hour without a post.

    Messages with the same value are one post, which arrived with the first of
    them.  Posts that arrived over ten minutes after they were written go to
    ``late``.  A digest of every post is kept, since a post can be sent again at any time.
    """
    parsed = parse_messages(messages.withWatermark("timestamp", DISORDER))
    posts = parsed.where("reason IS NULL AND user_id IS NOT NULL AND created_at IS NOT NULL").withColumn("digest", F.sha2("raw", 256))
    at, arrived = F.unix_micros("created_at"), F.unix_micros("broker_time")
    # A post is timely if one of its copies is.
    timely = posts.where(arrived - at <= SESSION_LATENESS).dropDuplicates(["digest"]).select(
        "user_id", "broker_time", at.alias("at"))
    sessions = _keyed(timely, "user_id", "user_id long, session_start long, session_end long, n_posts long, final boolean", merge_sessions)
    first = posts.groupBy("digest").agg(
        F.min("broker_time").alias("arrived_at"), *[F.first(c).alias(c) for c in ("tweet_id", "user_id", "created_at")])
    first = first.where(F.unix_micros("arrived_at") - F.unix_micros("created_at") > SESSION_LATENESS)
    return [_write(sessions, table, f"{checkpoint}/sessions", available_now),
            _write(first, late, f"{checkpoint}/late", available_now, mode="update")]


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, session_start, session_end, n_posts`` as of the latest micro-batch."""
    time = lambda c: F.timestamp_micros(c).alias(c)
    return _read_latest(spark, table, "user_id").select("user_id", time("session_start"), time("session_end"), "n_posts")


def read_late_posts(spark: SparkSession, table: str) -> DataFrame:
    """``tweet_id, user_id, created_at, arrived_at`` of the posts that came too late for a session."""
    return spark.read.parquet(table).drop(BATCH_COLUMN).distinct().drop("digest")


def follow_mood(mood: list, x: int) -> tuple[list, str | None]:
    """Take one post into account: the next ``[posts, their sum, up, down]``, and ``up`` or ``down`` if it raises an alert.

    The first posts of a topic set the level.  After them, deviations beyond
    ``SLACK`` add up on each side, and a sum above ``ALERT_ABOVE`` is a lasting change.
    """
    n, total, up, down = mood
    if n < FIRST_POSTS:
        return [n + 1, total + x, 0.0, 0.0], None
    off = x - total / FIRST_POSTS
    up, down = max(0.0, up + off - SLACK), max(0.0, down - off - SLACK)
    if max(up, down) > ALERT_ABOVE:
        return [0, 0, 0.0, 0.0], "up" if up > ALERT_ABOVE else "down"
    return [n, total, up, down], None


def watch_topic(held: list | None, new: pd.DataFrame, watermark: int) -> tuple[list, list, int | None]:
    """Follow a topic's posts in order of ``(posted_at, post_id)``, waiting until no timely one can come before them."""
    mood, waiting = held or ([0, 0, 0.0, 0.0], [])
    if not new.empty:
        waiting = sorted(waiting + list(map(list, zip(new["at"].tolist(), new["post_id"].tolist(), new["prediction"].tolist()))))
    out, settled, now = [], 0, mood
    for at, post, prediction in waiting:
        now, alert = follow_mood(now, int(prediction) - 1)
        final = at + SHIFT_LATENESS < watermark
        if final:
            mood, settled = now, settled + 1
        out.append((post, prediction, alert or "", final))
    waiting = waiting[settled:]
    return out, [mood, waiting], waiting[0][0] + SHIFT_LATENESS + 1 if waiting else None


def sentiment_shifts(posts: DataFrame, model_path: str, table: str, late: str, checkpoint: str,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Score the posts of each topic with a saved model and mark those at which its mood has changed lastingly.

    Posts without a topic or text do not count, and a ``post_id`` counts once.  Posts that arrived over
    an hour after they were written go to ``late``.
    """
    model = SentimentModel.load(posts.sparkSession, model_path).on_raw_text()
    once = posts.withWatermark("arrived_at", DISORDER).dropDuplicates(["post_id"])
    at = F.unix_micros("posted_at")
    timely = F.unix_micros("arrived_at") - at <= SHIFT_LATENESS
    scored = model.predict(once.where("topic IS NOT NULL AND tweets IS NOT NULL").where(timely)).select(
        "topic", "arrived_at", "post_id", "prediction", at.alias("at"))
    alerts = _keyed(scored, "topic", "topic string, post_id long, prediction double, alert string, final boolean", watch_topic)
    return [_write(alerts, table, f"{checkpoint}/alerts", available_now),
            _write(once.where(~timely), late, f"{checkpoint}/late", available_now)]


def read_shifts(spark: SparkSession, table: str) -> DataFrame:
    """``post_id, topic, prediction, alert`` for every counted post as of the latest micro-batch."""
    return _read_latest(spark, table, "topic").select("post_id", "topic", "prediction", F.nullif("alert", F.lit("")).alias("alert"))


def read_late_topic_posts(spark: SparkSession, table: str) -> DataFrame:
    """The posts that came too late to be followed, as they arrived."""
    return spark.read.parquet(table).drop(BATCH_COLUMN)
