"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``r`` bits agree in two of ``r + 2``
blocks of bits, so each fingerprint goes to the buckets of all its pairs of
blocks and no link is lost.  The fingerprints of a bucket form BK-trees of
bounded size: children are keyed by their Hamming distance to the parent, and a
search follows only the edges within the radius.  A tree travels by shuffle to
the fingerprints that ask it, not to every executor, because all trees together
grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.operators.graphs import connected_components
from polarity.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
TREE_NODES = 4096
BITS = 64
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The 8-byte SimHash of a UTF-8 text; zero if it has no words.

    A-Z are lower-cased, words are split at ASCII white space, every run of
    ``shingle_words`` words counts as often as it occurs, and a shorter text is
    one shingle.  A bit is set if more than half of the XXH64 hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42)
                           for a, b in zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist())])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(starts)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of each document's whole text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = b"".join(fingerprint(text.as_py(), shingle_words) for text in batch.column(1))
            bits = np.frombuffer(marks, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, bits long")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.marks: list[int] = []
        self.children: list[dict[int, int]] = []

    def search(self, mark: int, radius: int) -> list[int]:
        """Positions of all fingerprints within ``radius`` bits of ``mark``."""
        found, todo = [], [0] if self.marks else []
        while todo:
            at = todo.pop()
            distance = (self.marks[at] ^ mark).bit_count()
            if distance <= radius:
                found.append(at)
            children = self.children[at]
            for edge in range(max(0, distance - radius), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found

    def add(self, mark: int) -> None:
        """Insert a fingerprint."""
        new = len(self.marks)
        self.marks.append(mark)
        self.children.append({})
        at = 0
        while at != new:
            at = self.children[at].setdefault((self.marks[at] ^ mark).bit_count(), new)


def _bucket_keys(bits, radius: int) -> list:
    """The bucket of each pair of blocks: which pair it is, and the bits of both blocks."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    cut = [F.shiftrightunsigned(bits, lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return [F.struct(F.lit(n).alias("pair"), cut[i].alias("x"), cut[j].alias("y"))
            for n, (i, j) in enumerate(combinations(range(blocks), 2))]


def near_links(marks: DataFrame, max_bits: int = MAX_BITS, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    ``marks`` has one row ``(doc_id, bits)`` per distinct fingerprint.  Within a
    tree only links that join two groups are returned, so a large group of near
    copies gives about as many links as members.  A bucket with more than
    ``tree_nodes`` fingerprints is dealt over several trees, and each fingerprint
    asks its own tree and those before it.
    """
    keyed = marks.select("doc_id", "bits", F.explode(F.array(*_bucket_keys(F.col("bits"), max_bits))).alias("key"))
    keyed = keyed.select("doc_id", "bits", "key.*")
    key = ["pair", "x", "y"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    dealt = keyed.join(shared, key).withColumn(
        "own", F.pmod(F.xxhash64("bits"), F.ceil(F.col("n") / tree_nodes).cast("long")))
    asked = dealt.select(*key, F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("tree"), "own", "bits", "doc_id")
    asked = asked.withColumn("own", F.col("own") == F.col("tree"))
    # The tree's own fingerprints come first, then those of other trees that only ask.
    ordered = asked.repartition(*key, "tree").sortWithinPartitions(*key, "tree", F.desc("own"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree, docs, group = None, BKTree(), [], []

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for batch in batches:
            a, b = [], []
            for pair, x, y, number, own, mark, doc in zip(*(c.to_pylist() for c in batch.columns)):
                mark &= (1 << BITS) - 1
                if current != (pair, x, y, number):
                    current, tree, docs, group = (pair, x, y, number), BKTree(), [], []
                found = tree.search(mark, max_bits)
                if own:
                    tree.add(mark)
                    docs.append(doc)
                    group.append(len(group))
                    found.append(len(group) - 1)
                elif found:
                    a.append(doc)
                    b.append(docs[found[0]])
                for other in found[1:]:
                    one, two = root(found[0]), root(other)
                    if one != two:
                        group[two] = one
                        a.append(docs[found[0]])
                        b.append(docs[other])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints link, directly or over others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``copies`` (rows with that fingerprint) and ``component_id``, the
    smallest doc_id of the group, so a document stays if both are equal.

    Null and empty texts have fingerprint zero and link like any other.  A row
    without a doc_id takes the group of its fingerprint, or a null component_id
    if no row with that fingerprint has an id.  Other columns are ignored.
    """
    marks = materialize(fingerprints(docs, shingle_words), "fingerprints")
    classes = materialize(marks.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
                          "fingerprint-classes")
    links = near_links(classes.where("first IS NOT NULL").select(F.col("first").alias("doc_id"), "bits"), max_bits)
    groups = connected_components(links)
    grouped = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "bits", "copies", F.coalesce("component", "first").alias("component_id"))
    return marks.join(grouped, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "copies", "component_id")
