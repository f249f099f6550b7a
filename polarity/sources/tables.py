"""Reading the post tables and choosing folders for intermediate output.

Tables are Parquet, one folder or file per table under a base path.  Column
pruning and filters reach the scan because callers select and filter before
any action.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RAW = "tweets_raw"
LABELLED = "tweets_labelled"
FEED = "media_feed"
TOPICS = "topic_posts"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a coarsely split scan over the cluster's cores before heavy per-row work.

    A Parquet file with few row groups is read by few tasks, which would leave
    most cores idle while texts are cleaned and hashed.  When the scan has fewer
    partitions than the default parallelism, rows are dealt round-robin, which
    stays even however many copies of one key there are; otherwise, the normal
    case for large tables, the plan is left alone, so no shuffle is added at
    scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that the cluster names in
    ``spark.checkpoint.dir``.  Only in local mode, and only when nothing is set,
    a fresh local folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate output")
    local = tempfile.mkdtemp(prefix="polarity-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared work folder."""
    base = work_dir(spark)
    return f"{base}/polarity/{name}-{uuid.uuid4().hex[:12]}"



def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh work folder and read it back.

    The result no longer depends on caches or on the lineage that produced it,
    so a lost executor costs a re-read, not a re-fit.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
