"""Structured Streaming jobs over the post topic.

The source is Kafka in production (``feed_stream(spark, kafka={...})``) or a
folder where Parquet files of messages land (``feed_stream(spark, path)``);
both give the Kafka columns of ``MESSAGE_SCHEMA``.  Every job
checkpoints its progress and writes with an exactly-once sink,
so it can be stopped and restarted at any point without losing or repeating
a message:

- ``ingest``: typed rows of valid messages and a quarantine of the rest.  Both
  tables are written from one parse per micro-batch, into a folder named after
  the batch id with overwrite, so a batch that is replayed after a failure
  replaces its own output instead of adding to it.
- ``clean``: cleaned texts of valid messages.
- ``score``: sentiment predictions with a saved ``SentimentModel``.
- ``assign``: cluster ids with a saved ``ClusterModel``.
- ``hourly_sentiment``: hourly counts of predicted classes, each post once.

``clean``, ``score`` and ``assign`` use Spark's file sink, whose commit log makes appends exactly
once; read the tables back with ``read_sink``.

Late messages are kept, so no job has a watermark.  Only ``hourly_sentiment``
has state: one digest per post and one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.functions.text import clean_text
from polarity.operators.models import ClusterModel, SentimentModel
from polarity.sources.feed import (
    MESSAGE_SCHEMA,
    POST_SCHEMA,
    QUARANTINE_COLUMNS,
    parse_messages,
    quarantined_messages,
    valid_messages,
)

BATCH_COLUMN = "batch_id"


def feed_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of messages from Kafka options or from a landing folder of Parquet files."""
    if kafka:
        return spark.readStream.format("kafka").options(**kafka).load()
    if path is None:
        raise ValueError("give a landing folder or Kafka options")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start(table)


def ingest(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse each micro-batch once and write valid rows and rejected messages."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            valid_messages(parsed).write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
            quarantined_messages(parsed).write.mode("overwrite").parquet(
                f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows ``ingest`` wrote, without its batch folders' column."""
    return spark.read.schema(POST_SCHEMA).parquet(table).select(*POST_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected messages ``ingest`` wrote."""
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


def posts_with_text(messages: DataFrame) -> DataFrame:
    """Valid messages with a text, as ``topic, partition, offset, tweet_id, tweets`` (raw text)."""
    valid = valid_messages(parse_messages(messages)).where(F.col("tweets").isNotNull())
    return valid.select("topic", "partition", "offset", "tweet_id", "tweets")


def clean(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream cleaned texts of valid messages into a Parquet table."""
    posts = posts_with_text(messages).withColumn("tweets", clean_text(F.col("tweets")))
    return _start(posts, table, checkpoint, available_now)


def score(messages: DataFrame, model_path: str, table: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Stream one sentiment prediction per valid message with a text."""
    spark = messages.sparkSession
    model = SentimentModel.load(spark, model_path).on_raw_text()
    scored = model.predict(posts_with_text(messages))
    return _start(scored.select("topic", "partition", "offset", "tweet_id", "prediction"),
                  table, checkpoint, available_now)


def assign(messages: DataFrame, model_path: str, table: str, checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    """Stream the cluster id of each valid message with a text."""
    spark = messages.sparkSession
    model = ClusterModel.load(spark, model_path)
    assigned = model.assign(posts_with_text(messages), output="label")
    return _start(assigned.select("topic", "partition", "offset", "tweet_id", "label"),
                  table, checkpoint, available_now)


def hourly_sentiment(messages: DataFrame, model_path: str, table: str, checkpoint: str,
                     available_now: bool = True, classes: int = 3) -> StreamingQuery:
    """Keep the number of posts of each predicted class up to date for every UTC hour they were written in.

    Messages with the same value are one post that was sent again and count
    once.  A post may arrive at any time after its hour, so the digest of every
    post is kept; use the RocksDB state store for topics that outgrow memory.
    Each micro-batch writes all hours into a folder named after the batch id,
    which a replay replaces; ``read_hourly`` takes the latest one.
    """
    model = SentimentModel.load(messages.sparkSession, model_path).on_raw_text()
    once = messages.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"])
    posts = valid_messages(parse_messages(once)).where("tweets IS NOT NULL AND created_at IS NOT NULL")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600).alias("hour")
    counts = model.predict(posts).groupBy(hour).agg(
        F.count("*").alias("n_posts"), *[F.count_if(F.col("prediction") == c).alias(f"n_{c}") for c in range(classes)])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The few hours are gathered after they are counted; coalesce would count them all in one task.
        batch.repartition(1).write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The hourly counts after the latest micro-batch that ``hourly_sentiment`` wrote."""
    rows = spark.read.parquet(table)
    latest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == latest).drop(BATCH_COLUMN)


def read_sink(spark: SparkSession, table: str) -> DataFrame:
    """A file-sink table; Spark reads only the files its commit log lists."""
    return spark.read.parquet(table)
