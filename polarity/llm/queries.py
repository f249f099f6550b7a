"""Named queries: each operator over its whole table, ``(spark, base) -> DataFrame``.

``base`` is the folder with ``documents.parquet``, ``labels.parquet`` and the
other tables.  What the operators return is reduced to ids, numbers and
checksums that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.collocations import mine_collocations
from polarity.llm.decontaminate import find_leaks
from polarity.llm.embeddings import near_vectors
from polarity.llm.licenses import FIXED_NOTICES, scan_licenses
from polarity.llm.mixing import repetitions
from polarity.llm.perspectives import rotate_perspectives
from polarity.llm.quality import fit_quality, score_quality
from polarity.llm.resharding import reshard
from polarity.llm.samples import held_out
from polarity.llm.secret_scan import scan_secrets
from polarity.llm.simhash import near_duplicates
from polarity.llm.token_store import read_tokens, write_tokens
from polarity.llm.toxicity import fit_toxicity, score_toxicity
from polarity.sources.tables import read_table, table_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 8
TOXIC_FROM, GOOD_FROM = 0.3, 0.7


def vocabulary_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def dialogue_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, with training masks."""
    return rotate_perspectives(read_table(spark, base, "conversations"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its group of near duplicates."""
    return near_duplicates(read_table(spark, base, "documents"))


def token_positions(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and report position, length and checksum of each from the files."""
    return read_tokens(write_tokens(read_table(spark, base, "documents"), vocabulary_path(), END_ID))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, a checksum of the pattern spans, and all spans."""
    found = scan_secrets(read_table(spark, base, "documents"))
    spans = lambda x: F.array_join(F.transform(x, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans(F.filter("findings", lambda f: f["kind"] != "literal")), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"))


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's number of near duplicates with its label, and its group."""
    return near_vectors(read_table(spark, base, "embeddings"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    return repetitions(read_table(spark, base, "documents").select("doc_id", "source", "text")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from three of four folds of the labels."""
    docs = read_table(spark, base, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, base, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how well it matches."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The documents in eight shards of nearly equal bytes, reached from the table's files by moving the fewest."""
    placed = reshard(spark, table_path(base, "documents"), SHARDS)
    return placed.select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of good quality, learnt from three of four folds of the labels."""
    docs = read_table(spark, base, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, base, "labels")))
    return scores.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """Which licences each document names, where the fixed notices stand, and how far its use is restricted."""
    fixed = F.filter("statements", lambda s: (s["kind"] == "notice") & s["phrase"].isin(*FIXED_NOTICES))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(c, lambda s: s["labels"])))), ",")
    return scan_licenses(read_table(spark, base, "documents")).withColumn("fixed", fixed).select(
        "doc_id", "n_words", F.size("fixed").cast("long").alias("n_base"),
        F.array_min("fixed.word").alias("first_word"), F.array_max("fixed.word").alias("last_word"),
        labels(F.col("fixed")).alias("base_labels"), labels(F.col("statements")).alias("labels"),
        F.col("restriction").alias("score"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Each language's best collocations of two and three words."""
    return mine_collocations(read_table(spark, base, "documents"))
