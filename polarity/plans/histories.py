"""Posts in their time: the current state of each post, what an author said before, and who used a hashtag when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.plans.jobs import latest_fetches
from polarity.sources.tables import materialize

SLICE = "id_slice"
# Ids are time-ordered with milliseconds above 22 other bits, so a slice holds the posts of one day.
IDS_PER_SLICE = 86_400_000 << 22
# Standard error of 0.8%.
SKETCH_BITS = 14


def utc_day(at: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def upsert_posts(batch: DataFrame, table: str) -> None:
    """Bring the stored table of current posts up to date with a batch of fetches.

    The table keeps the latest fetch of each post.  It is divided by ranges of
    ``tweet_id``, which never change for a post, and only ranges that the batch
    touches are read and replaced.  Batches may come in any order, and one that is
    applied again, also after a failure halfway, leaves the same table.
    """
    spark = batch.sparkSession
    batch = batch.withColumn(SLICE, F.floor(F.col("tweet_id") / IDS_PER_SLICE))
    touched = [r[0] for r in batch.select(SLICE).distinct().collect()]  # days with fetched posts
    if not touched:
        return
    if _exists(spark, table):
        batch = batch.unionByName(spark.read.schema(batch.schema).parquet(table).where(F.col(SLICE).isin(touched)))
    merged = latest_fetches(batch, [c for c in batch.columns if c not in ("tweet_id", "fetched_at")]).select(*batch.columns)
    # Written elsewhere first: a table cannot be replaced while it is read.
    materialize(merged, "upsert").repartition(SLICE).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(SLICE).parquet(table)


def _exists(spark: SparkSession, table: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The posts that ``upsert_posts`` stored, one row each."""
    return spark.read.parquet(table).drop(SLICE)


def message_context(posts: DataFrame, raw: DataFrame) -> DataFrame:
    """``post_id, user_id, previous_id, previous_at, previous_tweets``: what each post's author had last posted before.

    Previous posts come from ``raw``, each by its latest fetch; the one with the
    greatest ``created_at`` before ``posted_at`` counts, and the greatest id of
    equals.  Copies of a ``post_id`` count once.

    Each author's posts are ordered day by day, and the last one of earlier days
    is carried over, so an author who writes a large part of all posts is not
    ordered in one task.
    """
    earlier = materialize(latest_fetches(raw, ["user_id", "created_at", "tweets"]), "earlier-posts")
    post = F.struct(F.col("created_at").alias("at"), F.col("tweet_id").alias("id")).alias("post")
    asked = posts.dropDuplicates(["post_id"])
    kind = "struct<at:timestamp,id:bigint>"
    events = earlier.select("user_id", F.col("created_at").alias("at"), post, F.lit(None).cast("bigint").alias("post_id")).unionByName(
        asked.select("user_id", F.col("posted_at").alias("at"), F.lit(None).cast(kind).alias("post"), "post_id"))
    events = materialize(events.withColumn("day", utc_day(F.col("at"))), "author-days")
    days = events.groupBy("user_id", "day").agg(F.max("post").alias("post"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", F.lit(None).cast("timestamp").alias("at"), F.last("post", ignorenulls=True).over(before).alias("post"),
                          F.lit(None).cast("bigint").alias("post_id"), "day")
    # Within a day: what was carried over, then by time; at the same time the asking post comes first.
    order = Window.partitionBy("user_id", "day").orderBy(
        F.col("at").asc_nulls_first(), F.col("post_id").isNull(), F.col("post.id")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.unionByName(carried).withColumn("post", F.last("post", ignorenulls=True).over(order)).where("post_id IS NOT NULL")
    texts = earlier.select(F.col("tweet_id").alias("previous_id"), F.col("tweets").alias("previous_tweets"))
    return found.select("post_id", "user_id", F.col("post.id").alias("previous_id"), F.col("post.at").alias("previous_at")).join(
        texts, "previous_id", "left").select("post_id", "user_id", "previous_id", "previous_at", "previous_tweets")


def hashtag_days(raw: DataFrame) -> DataFrame:
    """``tag, day, n_posts, users``: the posts with each hashtag on each UTC day, and a sketch of their authors.

    Sketches of any days can be merged, which ``audience`` does.  Each post
    counts once, by its latest fetch, and once for each different tag; case does not
    matter, and empty tags do not count.
    """
    posts = latest_fetches(raw, ["user_id", "created_at", "hashtags"])
    tags = F.array_distinct(F.transform("hashtags", F.lower))
    tagged = posts.select("user_id", utc_day(F.col("created_at")).alias("day"), F.explode(tags).alias("tag")).where("tag != ''")
    return tagged.groupBy("tag", "day").agg(
        F.count("*").alias("n_posts"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def audience(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``tag, authors``: about how many authors used each tag from ``first`` to ``last``, from stored ``hashtag_days`` alone."""
    return summaries.where(F.col("day").between(first, last)).groupBy("tag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("authors"))


def hashtag_audience(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``tag, day, n_posts, authors, authors_7d`` for each row of ``hashtag_days``.

    The last column covers the ``days`` days that end with ``day``.
    """
    reached = summaries.select("tag", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "users")
    merged = reached.groupBy("tag", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias(f"authors_{days}d"))
    return summaries.join(merged, ["tag", "day"]).select(
        "tag", "day", "n_posts", F.hll_sketch_estimate("users").cast("double").alias("authors"), f"authors_{days}d")
