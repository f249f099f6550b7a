"""Word pairs and triples that occur together far more often than their parts suggest.

Phrases grow word by word.  The count of a phrase's first part bounds the score
of everything that begins with it, and the count of its last part the score of
everything that ends with it, so only phrases that can still reach the best ones
are grown.  The frontier is the best-scored pairs of each language: triples are
counted only where they could score as high as the frontier's last pair, or could
replace a pair of the frontier.  A language is settled once enough phrases score
at or above that level; for the others the frontier moves on and they are counted
again.

Which phrases may grow is sent to the tasks as a table of hashed marks of fixed size.
Two phrases that share a slot only cause some needless counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.operators.ranking import top_k_per_group
from polarity.sources.tables import materialize

MIN_COUNT = 10
TOP = 2000
COVER_PERCENT = 50
SCALE = 1_000_000
NO_LANGUAGE = "und"

SLOTS = 1 << 24
CHUNK_BYTES = 2 << 20
SALTS = 16
# What a phrase may do: begin a longer one, end a longer one, be replaced by a longer one.
BEGINS, ENDS, REPLACED = 1, 2, 4

# A-Z in lower case, a line break for each character that ends a piece, a space for a tab.
_PIECES = bytes(ord("\n") if chr(i) in ".,;:!?\n\v\f\r" else 32 if i == 9 else i + 32 if 65 <= i <= 90 else i for i in range(256))


class _Numbers(dict):
    """Numbers the words in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def count_in_texts(texts: list[bytes], words: int, marks: np.ndarray, language: bytes) -> tuple[list[bytes], np.ndarray]:
    """The phrases of ``words`` (1 to 3) words that ``marks`` admits, and how often each occurs."""
    numbers, sequence = _Numbers(), []
    for text in texts:
        for piece in text.translate(_PIECES).split(b"\n"):
            if found := piece.split():
                sequence += map(numbers.__getitem__, found)
                sequence.append(-1)
    names, sequence = list(numbers), np.array(sequence, np.int64)
    if words == 1:
        return names, np.bincount(sequence[sequence >= 0], minlength=len(names))
    parts, part = names, sequence  # the phrases of one word less, and which of them begins where
    if words == 3:
        whole = np.flatnonzero((sequence[:-1] >= 0) & (sequence[1:] >= 0))
        keys, inverse = np.unique(sequence[whole] * len(names) + sequence[whole + 1], return_inverse=True)
        first, second = np.divmod(keys, len(names))
        parts = [names[i] + b" " + names[j] for i, j in zip(first.tolist(), second.tolist())]
        part = np.full(len(sequence), -1)
        part[whole] = inverse
    seed = xxhash.xxh64_intdigest(language, 42)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in parts), np.uint64, len(parts))
    mark = np.append(marks[hashes & np.uint64(SLOTS - 1)], 0)[part]  # the last one is for -1
    left, right = mark[:-1], mark[1:]
    grown = ((left & BEGINS > 0) & (right & ENDS > 0)) | ((left | right) & REPLACED > 0)
    at = np.flatnonzero(grown & (part[:-1] >= 0) & (part[1:] >= 0))
    keys, counts = np.unique(part[at] * max(1, len(names)) + sequence[at + words - 1], return_counts=True)
    first, last = np.divmod(keys, max(1, len(names)))
    return [parts[i] + b" " + names[j] for i, j in zip(first.tolist(), last.tolist())], counts


def count_phrases(texts: DataFrame, words: int, marks: bytes = b"\0") -> DataFrame:
    """``(lang, phrase, a)``: how often each admitted phrase occurs in ``texts`` (columns ``lang``, ``text``)."""
    sent = texts.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(sent.value, np.uint8)
        held: dict[bytes, list[bytes]] = {}
        size: dict[bytes, int] = {}

        def count(language: bytes) -> pa.RecordBatch:
            phrases, counts = count_in_texts(held.pop(language), words, marks, language)
            size.pop(language)
            return pa.RecordBatch.from_arrays(
                [pa.array([language] * len(phrases), pa.binary()), pa.array(phrases, pa.binary()),
                 pa.array(counts, pa.int64())], ["lang", "phrase", "a"])

        for batch in batches:
            for language, text in zip(batch.column(0), batch.column(1)):
                language, text = language.as_py(), text.as_py()
                held.setdefault(language, []).append(text)
                size[language] = size.get(language, 0) + len(text)
                if size[language] > CHUNK_BYTES:
                    yield count(language)
                elif sum(size.values()) > 2 * CHUNK_BYTES:
                    yield count(max(size, key=size.get))
        for language in list(held):
            yield count(language)

    counted = texts.select(F.col("lang").cast("binary"), F.col("text").cast("binary")).mapInArrow(
        run, "lang binary, phrase binary, a long")
    return counted.groupBy(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("a").alias("a"))


def mark_slots(phrases: DataFrame, mark: Column) -> bytes:
    """The table of marks for ``phrases`` (columns ``lang``, ``phrase``); it has ``SLOTS`` bytes however many there are."""
    slot = F.xxhash64("lang", "phrase").bitwiseAND(SLOTS - 1).cast("int").alias("slot")
    found = phrases.select(slot, mark.cast("byte").alias("mark")).where("mark > 0").groupBy("slot").agg(
        F.bit_or("mark").alias("mark")).toArrow()
    marks = np.zeros(SLOTS, np.uint8)
    marks[found["slot"].to_numpy()] = found["mark"].to_numpy()
    return marks.tobytes()


def add_count(phrases: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """``phrases`` with the count of ``part`` as ``name``; the rows of a frequent part are dealt over ``SALTS`` keys."""
    known = counts.select(F.col("lang"), F.col("phrase").alias("part"), F.col("a").alias(name),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")
    return phrases.withColumn("part", part).withColumn("salt", salt).join(known, ["lang", "part", "salt"]).drop("part", "salt")


def ratio(a: Column, b: Column) -> Column:
    """``floor(SCALE * a / b)``, exact for products beyond 64 bits."""
    return F.call_function("div", a * F.lit(SCALE), b)


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` best-scored phrases of two or three words for each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` occurrences of the
    phrase, ``l`` and ``r`` of its two parts, ``n`` words in the language, and
    ``score = floor(SCALE * a * a / (l * r))`` for the cut that scores lowest (the
    first of equals).  Equal scores are ranked by ``a`` and then by the phrase's
    bytes.  Phrases need ``min_count`` occurrences; they do not cross sentence
    punctuation or line breaks.  A pair is left out if one triple with it accounts
    for ``COVER_PERCENT`` of its occurrences.

    A null language counts as ``und``; null and empty texts have no phrases;
    repeated rows count each time.  An empty table gives no rows, and columns other than
    ``lang`` and ``text`` are ignored.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    big = lambda c: F.col(c).cast("decimal(38,0)")
    words = materialize(count_phrases(texts, 1), "words")
    totals = materialize(words.groupBy("lang").agg(F.sum("a").alias("n")), "word-totals")
    words = words.where(F.col("a") >= min_count)
    pairs = count_phrases(texts, 2, mark_slots(words, F.lit(BEGINS | ENDS))).where(F.col("a") >= min_count)
    pairs = add_count(pairs, F.substring_index("phrase", " ", 1), words, "l")
    pairs = add_count(pairs, F.substring_index("phrase", " ", -1), words, "r")
    pairs = materialize(pairs.withColumn("score", ratio(big("a") * big("a"), big("l") * big("r"))), "pairs")

    done, open_languages, depth = [], totals.select("lang"), 2 * top
    while True:
        last = top_k_per_group(pairs.join(open_languages, "lang"), ["lang"], "phrase", "score", depth)
        level = materialize(open_languages.join(last.where(F.col("rank") == depth), "lang", "left").select(
            "lang", F.coalesce("score", F.lit(0)).alias("level")), "levels")
        reach = lambda c: F.col(c) >= F.col("level")
        frontier = pairs.join(level, "lang").withColumn("begins", ratio(big("a"), big("l"))).withColumn(
            "ends", ratio(big("a"), big("r")))
        marks = mark_slots(frontier, sum(F.when(reach(c), F.lit(m)).otherwise(F.lit(0)) for c, m in (
            ("begins", BEGINS), ("ends", ENDS), ("score", REPLACED))))
        triples = materialize(count_phrases(texts.join(level, "lang"), 3, marks).where(F.col("a") >= min_count), "triples")

        head, tail = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
        front, back = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
        cut = add_count(add_count(triples, head, words, "l1"), tail, words, "r2")
        for name, part in (("r1", back), ("l2", front)):
            known = pairs.select("lang", F.col("phrase").alias("part"), F.col("a").alias(name))
            cut = cut.withColumn("part", part).join(known, ["lang", "part"]).drop("part")
        cuts = [F.struct(ratio(big("a") * big("a"), big(f"l{k}") * big(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                         F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
        scored = cut.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        covers = triples.select("lang", F.explode(F.array(front, back)).alias("phrase"), F.col("a").alias("longer"))
        covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        kept = pairs.join(covers, ["lang", "phrase"], "left").where(
            F.coalesce(F.col("longer") * 100 < F.col("a") * COVER_PERCENT, F.lit(True))).drop("longer")
        found = kept.unionByName(scored).join(level, "lang").where(reach("score")).select(
            "lang", F.struct("phrase", "l", "r").alias("found"), F.struct("score", "a").alias("best"))
        best = materialize(top_k_per_group(found, ["lang"], "found", "best", top), "collocations")
        settled = level.join(best.where(F.col("rank") == top).select("lang", "rank"), "lang", "left").withColumn(
            "settled", F.col("rank").isNotNull() | (F.col("level") == 0))
        settled = materialize(settled, "settled")
        done.append(best.join(settled.where("settled"), "lang", "left_semi"))
        open_languages = settled.where("NOT settled").select("lang")
        if open_languages.isEmpty():
            break
        depth *= 4
    return reduce(DataFrame.unionByName, done).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "found.phrase", "best.a", "found.l", "found.r", "n", "best.score")
