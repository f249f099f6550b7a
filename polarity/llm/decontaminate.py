"""Benchmark passages in documents, by latent semantic retrieval and alignment.

The benchmark's items are cut into passages of ``WINDOW`` words and weighted by
TF-IDF, with document frequencies counted over the whole corpus.  A randomised
SVD gives the latent space.  Every document is cut the same way at every
``STRIDE``-th word; windows near a passage are candidates, unless too few of the
item's words are around for a match, and a candidate counts if its longest common word subsequence with the item is long enough, or
somewhat shorter but with the item's answer in it.

Shorter items say too little for that and are found word for word.  Characters
of scripts that put no spaces between words count as words.

Items are indexed in blocks of bounded size.  The documents are read twice for up
to ``PASS_ITEMS`` items: once to count words, once to search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import plain_words

WINDOW, STRIDE = 16, 4
MIN_ITEM_WORDS = 8
BLOCK_ITEMS, PASS_ITEMS = 1_000, 10_000
LATENT = 128
POWER_ROUNDS = 3
MIN_COSINE = 0.6
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
_TASKS, _AT_ONCE = 4, 64
_SENTENCE = re.compile(rb"[.?!\n]+")
# UTF-8 of Thai and Lao, and of Chinese and Japanese characters.
_UNSPACED = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}")


def split_words(text: bytes | None) -> list[bytes]:
    """The plain words of a UTF-8 text, with each character of a script without spaces as a word of its own."""
    return plain_words(_UNSPACED.sub(rb" \g<0> ", text) if text and not text.isascii() else text)


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words, and the last of them that hold the answer."""

    item_id: int | None
    words: list[bytes]
    answer: int


@dataclass(frozen=True)
class Index:
    """The latent space of one block of items."""

    items: list[Item]
    terms: dict[bytes, int]
    codes: np.ndarray  # terms of all items' words, one item after the other
    first: np.ndarray  # where each item begins in codes
    space: np.ndarray  # terms x dimensions, weighted; the last row is zero, for all other words
    passages: np.ndarray  # passages x dimensions, of length 1
    owner: np.ndarray  # item and word offset of each passage

    def possible(self, codes: np.ndarray) -> np.ndarray:
        """Which items can have a common subsequence of ``PARAPHRASE`` of their length with these words, by the words alone."""
        seen = np.zeros(len(self.terms) + 1, np.int32)
        seen[codes] = 1
        length = np.diff(self.first, append=len(self.codes))
        return np.add.reduceat(seen[self.codes], self.first) >= PARAPHRASE * length - 1e-6


def as_item(item_id: int | None, text: bytes) -> Item:
    """The last sentence is the answer, or the last five words if it has fewer than three."""
    words = split_words(text)
    tail = [split_words(s) for s in _SENTENCE.split(text)]
    last = len(next((s for s in reversed(tail) if s), []))
    return Item(item_id, words, last if last >= 3 else min(5, len(words)))


def window_starts(n: int, stride: int) -> np.ndarray:
    """Starts of windows over ``n`` words; the last one ends with the text."""
    last = max(0, n - WINDOW)
    return np.append(np.arange(0, last, stride), last)


def common_share(item: list[bytes], other: list[bytes]) -> float:
    """Length of the longest common subsequence over the item's length, one bit per word of the item."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in other:
        match = row & masks.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return 1 - row.bit_count() / len(item) if item else 0.0


def document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> np.ndarray:
    """In how many documents each term occurs, and at the end the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[[terms[w] for w in terms.keys() & set(split_words(text.as_py()))]] += 1
            counts[-1] += batch.num_rows
        seen = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["term", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(terms) + 1)
    for term, n in found.collect():  # one row per term of the items
        counts[term] = n
    return counts


def latent_space(passages: DataFrame, terms: int, dimensions: int = LATENT, rounds: int = POWER_ROUNDS) -> np.ndarray:
    """Leading right singular vectors (terms x dimensions) of passages given as ``(term, weight)`` arrays.

    Randomised subspace iteration: each task multiplies its own passages with
    the current basis and back, and the sums are made orthogonal again.
    """
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((terms, min(dimensions, terms))))[0]
    passages = passages.repartition(_TASKS)
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for term, weight in zip(batch.column(0), batch.column(1)):
                    i, w = term.values.to_numpy(), weight.values.to_numpy()
                    total[i] += np.outer(w, w @ basis[i])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = passages.mapInArrow(multiply, "part binary").collect()  # _TASKS rows
        basis = np.linalg.qr(sum(np.frombuffer(p.part).reshape(basis.shape) for p in parts))[0]
    return basis


def number_terms(items: list[Item]) -> dict[bytes, int]:
    """A number for each of the items' words, from 0 in their order."""
    return {w: i for i, w in enumerate(sorted({w for item in items for w in item.words}))}


def build_indexes(docs: DataFrame, items: list[Item], block_items: int = BLOCK_ITEMS) -> list[Index]:
    """The items in blocks of nearly equal size, their words weighted by how rare they are in ``docs``."""
    known = number_terms(items)
    counts = document_frequencies(docs, known) if items else np.zeros(1)
    weight = np.log((counts[-1] + 2) / (counts[:-1] + 1))
    blocks = -(-len(items) // block_items)
    return [_build_index(docs.sparkSession, items[k::blocks], known, weight) for k in range(blocks)]


def _build_index(spark: SparkSession, items: list[Item], known: dict[bytes, int], weights: np.ndarray) -> Index:
    """The index of one block, given the weights of all ``known`` words."""
    terms = number_terms(items)
    weight = weights[[known[w] for w in terms]]
    owner, rows = [], []
    coded = [np.array([terms[w] for w in item.words]) for item in items]
    for k, codes in enumerate(coded):
        for start in window_starts(len(codes), WINDOW // 2).tolist():
            term, n = np.unique(codes[start:start + WINDOW], return_counts=True)
            tfidf = n * weight[term]
            owner.append((k, start))
            rows.append((term.tolist(), (tfidf / (np.linalg.norm(tfidf) or 1.0)).tolist()))
    passages = spark.createDataFrame(rows, "term array<int>, weight array<double>")
    space = latent_space(passages, len(terms)).astype(np.float32)
    placed = np.stack([np.array(w, np.float32) @ space[t] for t, w in rows])
    placed /= np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
    space = np.vstack([space * weight[:, None], np.zeros(space.shape[1])]).astype(np.float32)
    first = np.cumsum([0, *map(len, coded[:-1])])
    return Index(items, terms, np.concatenate(coded), first, space, placed, np.array(owner))


def slack(item: Item) -> int:
    """How many words before and after its expected place an item is looked for."""
    return STRIDE + len(item.words) // 4


def match_exactly(words: list[bytes], items: dict[bytes, list[Item]]) -> list[Item]:
    """The items, given by their first words, whose words follow each other somewhere in ``words``."""
    found = {id(item): item for i, word in enumerate(words) if word in items
             for item in items[word] if words[i:i + len(item.words)] == item.words}
    return list(found.values())


def match_document(words: list[bytes], index: Index) -> dict[int, tuple[float, float, float]]:
    """Position in the block of each item found among a text's words, with cosine, common share and answer share."""
    found: dict[int, tuple[float, float, float]] = {}
    if not words:
        return found
    other = len(index.terms)
    get = index.terms.get
    codes = np.array([get(w, other) for w in words])
    starts = window_starts(len(words), STRIDE)
    reach = max(len(item.words) + slack(item) for item in index.items)
    checked: dict[int, int] = {}
    codes = np.append(codes, np.full(WINDOW, other))
    for k in range(0, len(starts), _AT_ONCE):
        some = starts[k:k + _AT_ONCE]
        # No item lies further than reach from a window that leads to it.
        passages = np.nonzero(index.possible(codes[max(0, some[0] - reach):some[-1] + reach])[index.owner[:, 0]])[0]
        if not len(passages):
            continue
        placed = index.space[codes[some[:, None] + np.arange(WINDOW)]].sum(axis=1)
        cosine = placed @ index.passages[passages].T / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
        for i, p in zip(*np.nonzero(cosine >= MIN_COSINE)):
            number, offset = index.owner[passages[p]].tolist()
            item, begin = index.items[number], int(starts[k + i]) - offset
            if checked.get(number) == begin or found.get(number, (0, 0, 0))[1] == 1:
                continue
            checked[number] = begin
            near = words[max(0, begin - slack(item)): begin + len(item.words) + slack(item)]
            share = common_share(item.words, near)
            if share >= PARAPHRASE:
                answer = common_share(item.words[-item.answer:], near)
                if share >= VERBATIM or answer >= ANSWER:
                    found[number] = max(found.get(number, (0, 0, 0)), (float(cosine[i, p]), share, answer), key=lambda x: x[1])
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, common, answer)``: one row for each item found in each document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.  Whole
    texts are searched; case and ASCII punctuation do not matter.  Items with
    fewer than ``MIN_ITEM_WORDS`` words are found where all of them follow each
    other, so an item of a single word is found wherever that word is.  Null items,
    items without words, and null and empty documents give nothing; repeated items
    and rows give a result each.  Other columns are ignored, and a table without
    rows gives none.
    """
    spark = docs.sparkSession
    kind = "doc_id long, item_id long, cosine double, common double, answer double"
    usable = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    passes = -(-usable.count() // PASS_ITEMS)
    results = []
    for number in range(passes):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        items = sorted((as_item(r.item_id, bytes(r.text)) for r in rows), key=lambda x: (x.item_id or 0, x.words))
        short: dict[bytes, list[Item]] = {}
        for item in items:
            if 0 < len(item.words) < MIN_ITEM_WORDS:
                short.setdefault(item.words[0], []).append(item)
        items = [x for x in items if len(x.words) >= MIN_ITEM_WORDS]
        if not items and not short:
            continue
        shared = spark.sparkContext.broadcast((build_indexes(docs, items), short))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            indexes, short = shared.value
            for batch in batches:
                out = []
                for doc, text in zip(*batch.columns):
                    words = split_words(text.as_py())
                    for index in indexes:
                        out += [(doc.as_py(), index.items[n].item_id, *scores) for n, scores in match_document(words, index).items()]
                    if short:
                        out += [(doc.as_py(), item.item_id, 1.0, 1.0, 1.0) for item in match_exactly(words, short)]
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                    ["doc_id", "item_id", "cosine", "common", "answer"])

        results.append(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, kind))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], kind)
