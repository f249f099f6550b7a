"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, folder of tables)`` and returns a table; ``run``
writes each one to the shared work folder and hands it to the next.  All stages
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.decontaminate import find_leaks
from polarity.llm.mixing import mix_sources
from polarity.llm.quality import fit_quality, score_quality
from polarity.llm.queries import END_ID, GOOD_FROM, vocabulary_path
from polarity.llm.simhash import near_duplicates
from polarity.llm.token_store import read_tokens, write_tokens
from polarity.sources.tables import materialize, read_table

# The Python workers keep what other stages need too, so they remember fewer words than for tokenising alone.
MEMO_WORDS = 50_000
# Rows are whole texts; Spark's 10,000 a batch would be held several times over in each executor.
BATCH_ROWS = 500
ROW = "__row"


def _limit_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at once to Python workers, from now on in this session."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that it stays the same; a doc_id may be null or occur twice."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    """Numbered ``docs`` without the numbers in ``dropped.doc_id``, written first so that its size decides the join."""
    dropped = materialize(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped")
    return docs.join(dropped, ROW, "left_anti").select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; documents without text go with them if it says so."""
    _limit_batches(spark)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, carry=docs.columns).where(F.col("score") >= GOOD_FROM).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; documents without words are near duplicates too."""
    _limit_batches(spark)
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return _without(rows, groups.where("doc_id != component_id"), docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; those without text stay."""
    _limit_batches(spark)
    rows = _numbered(docs)
    leaks = find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, leaks, docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents towards its share of the corpus; a null source is one of its own."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them; one without text has the end mark alone."""
    _limit_batches(spark)
    return read_tokens(write_tokens(docs, vocabulary_path(), END_ID, memo_words=MEMO_WORDS))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", keep_clean_of_benchmarks),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
