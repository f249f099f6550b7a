"""Token ids in files of directly addressable codes.

An id is cut into chunks of 8 bits.  Level 0 holds the lowest chunk of every id
and a bitmap that says which ids go on; level 1 holds the next chunk of those,
and so on.  A directory of ranks every 512 bits turns a position in one level
into the position in the next, so any single id is read from a few bytes,
without decoding its neighbours.

A file is a row of segments of ``SEGMENT_IDS`` ids, then the index of its
documents, then a footer::

    segment   per level: chunks, bitmap, ranks (uint32 per 512 bits)
    index     doc_id int64, is-null uint8, first position uint64, one array after the other
    footer    JSON: documents, ids, index offset, levels of each segment with their offsets
    tail      footer length uint32, magic ``DACT``
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.sources.tables import materialize, new_output_dir

SEGMENT_IDS = 1 << 20
RANK_BITS = 512
MAGIC = b"DACT"
MEMO_WORDS = 1_000_000  # about 250 MB in each Python worker, which keeps them between tasks
# A space between other white space, or at the end after some, belongs to a longer piece; U+001C to
# U+001F are white space to Python only.
_UNSAFE = re.compile(r"\s \s|\s \Z|[\x1c-\x1f]")


def encode_levels(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """The chunks, continuation bitmap and ranks of each level; the last level has no bitmap."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        chunks, more = (rest & 255).astype(np.uint8).tobytes(), rest > 255
        if not more.any():
            return [*levels, (chunks, b"", b"")]
        bitmap = np.packbits(more, bitorder="little")
        starts = np.arange(0, len(rest), RANK_BITS)
        ranks = np.cumsum(np.add.reduceat(more, starts, dtype=np.uint32), dtype=np.uint32)
        levels.append((chunks, bitmap.tobytes(), np.concatenate(([0], ranks[:-1])).astype("<u4").tobytes()))
        rest = rest[more] >> 8


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it.  Spark's name for S3, ``s3a``, is known too."""
    path = re.sub("^s3a:", "s3:", path)
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else re.sub("^file:/*", "/", path))


class TokenWriter:
    """Writes documents' ids to one file, holding one segment in memory."""

    def __init__(self, sink) -> None:
        self.sink, self.at, self.total = sink, 0, 0
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.segments: list[list[list[int]]] = []
        self.docs: list[int | None] = []
        self.starts: list[int] = []

    def _put(self, data: bytes) -> int:
        at, self.at = self.at, self.at + len(data)
        self.sink.write(data)
        return at

    def _flush(self, least: int) -> None:
        while self.held >= least and self.held:
            ids = np.concatenate(self.parts)
            now, rest = ids[:SEGMENT_IDS], ids[SEGMENT_IDS:]
            self.segments.append([[self._put(part) for part in level] for level in encode_levels(now)])
            self.parts, self.held = [rest], len(rest)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.total)
        self.parts.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        self._flush(SEGMENT_IDS)

    def close(self) -> None:
        self._flush(0)
        index = self._put(np.array([d or 0 for d in self.docs], "<i8").tobytes())
        self._put(np.array([d is None for d in self.docs], np.uint8).tobytes())
        self._put(np.array(self.starts, "<u8").tobytes())
        footer = json.dumps({"documents": len(self.docs), "ids": self.total, "index": index, "segments": self.segments}).encode()
        self._put(footer + struct.pack("<I", len(footer)) + MAGIC)
        self.sink.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str) -> None:
        system, inner = open_filesystem(path)
        self.source = system.open_input_file(inner)
        size = self.source.size()
        length, magic = struct.unpack("<I4s", self.source.read_at(8, size - 8))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        footer = json.loads(self.source.read_at(length, size - 8 - length))
        self.total, self.segments, n = footer["ids"], footer["segments"], footer["documents"]
        index = self.source.read_at(17 * n, footer["index"])
        self.nulls = np.frombuffer(index, np.uint8, n, 8 * n).astype(bool)
        self.docs = np.frombuffer(index, "<i8", n)
        self.starts = np.append(np.frombuffer(index, "<u8", n, 9 * n).astype(np.int64), self.total)

    def _read(self, offset: int, first: int, last: int) -> np.ndarray:
        return np.frombuffer(self.source.read_at(last - first, offset + first), np.uint8)

    def _rank(self, level: list[int], position: int) -> int:
        """How many of the level's first ``position`` ids go on."""
        block = max(0, position - 1) // RANK_BITS
        before = int.from_bytes(self.source.read_at(4, level[2] + 4 * block), "little")
        first = block * RANK_BITS // 8
        bits = np.unpackbits(self._read(level[1], first, (position + 7) // 8), bitorder="little")
        return before + int(bits[: position - 8 * first].sum())

    def _range(self, levels: list[list[int]], start: int, stop: int) -> np.ndarray:
        out = self._read(levels[0][0], start, stop).astype(np.uint32)
        if len(levels) > 1 and stop > start:
            bits = np.unpackbits(self._read(levels[0][1], start // 8, (stop + 7) // 8), bitorder="little")
            more = bits[start % 8: start % 8 + stop - start].astype(bool)
            if more.any():
                first = self._rank(levels[0], start)
                out[more] |= self._range(levels[1:], first, first + int(more.sum())) << 8
        return out

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` up to ``stop`` of the file."""
        parts = [self._range(self.segments[k], max(0, start - k * SEGMENT_IDS), min(SEGMENT_IDS, stop - k * SEGMENT_IDS))
                 for k in range(start // SEGMENT_IDS, -(-stop // SEGMENT_IDS))]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's ``k``-th document."""
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))

    def close(self) -> None:
        self.source.close()


@lru_cache(maxsize=2)
def tokenizer(path: str, memo_words: int = MEMO_WORDS) -> Callable[[str], bytes]:
    """A function that encodes a text to little-endian unsigned 32-bit ids.

    The ids are those of the tokenizers library for the whole text, without
    special tokens around it.  A byte-level vocabulary never merges across the
    start of a word or from letters into punctuation, so the ids of words seen
    before, up to ``memo_words``, are kept in memory; texts with unusual white space and other kinds of
    vocabulary are encoded in one go.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    model = Tokenizer.from_file(path)
    split = model.pre_tokenizer
    by_word = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and model.normalizer is None
    # The same vocabulary for a space and letters, which need no further splitting.
    letters = Tokenizer.from_file(path)
    letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    memo: dict[str, bytes] = {}
    tails: dict[str, bytes] = {}

    def raw(texts: list[str], using=model) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in using.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> dict[str, bytes]:
        """The ids of each word after a space."""
        stems = {w: w.rstrip(string.punctuation) for w in words}
        whole = [w for w, stem in stems.items() if not stem.isalpha()]
        known = dict(zip(whole, raw([" " + w for w in whole])))
        new = list({stem for stem in stems.values() if stem.isalpha() and stem not in memo})
        plain = dict(zip(new, raw([" " + stem for stem in new], letters)))
        for w, stem in stems.items():
            if w not in known:
                tail = w[len(stem):]
                if tail and tail not in tails:
                    tails[tail] = raw([tail])[0]
                known[w] = (plain.get(stem) or memo[stem]) + tails.get(tail, b"")
        return known | plain

    def encode(text: str) -> bytes:
        if not by_word or _UNSAFE.search(text):
            return raw([text])[0]
        first, *words = text.split(" ")
        ids = [memo.get(w) for w in words]
        if None in ids:
            new = encode_words([w for w, known in zip(words, ids) if known is None])
            ids = [new[w] if known is None else known for w, known in zip(words, ids)]
            if len(memo) < memo_words:
                memo.update(new)
            if len(tails) > memo_words // 10:
                tails.clear()
        return raw([first])[0] + b"".join(ids)

    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                 memo_words: int = MEMO_WORDS) -> DataFrame:
    """Encode the whole texts of ``docs`` and write them in ascending doc_id order.

    Every document ends with ``end_id``.  Returns the manifest, one row per
    file: ``file, first_id, documents, ids, start`` (ids in the files before
    it).  Only files in the manifest count: a task that is repeated leaves a
    file under another name behind.  Python workers remember the ids of up to
    ``memo_words`` words: fewer take less memory and more time.

    A null text is empty, so it gives the end id alone; null doc_ids come first,
    rows with the same doc_id stay next to each other.  An empty table gives an
    empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_output_dir(spark, "tokens")
    # The hash keeps a doc_id with very many rows from falling to one task.
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text")).repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(tokenizer_file, memo_words), np.array([end_id], "<u4").tobytes()
        system, inner = open_filesystem(folder)
        writer, first, path = None, (None, None), f"{uuid.uuid4().hex}.dac"
        for batch in batches:
            for k in range(batch.num_rows):
                doc = batch.column(0)[k].as_py()
                if writer is None:
                    system.create_dir(inner, recursive=True)
                    writer, first = TokenWriter(system.open_output_stream(f"{inner}/{path}")), (doc, batch.column(2)[k].as_py())
                writer.add(doc, np.frombuffer(encode(batch.column(1)[k].as_py()) + end, "<u4"))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{folder}/{path}", "first_id": first[0], "mark": first[1], "documents": len(writer.docs), "ids": writer.total}],
                schema=pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("mark", pa.int64()),
                                  ("documents", pa.int64()), ("ids", pa.int64())]))

    files = materialize(ordered.mapInArrow(run, "file string, first_id long, mark long, documents long, ids long"), "token-files")
    # One row per file, so a single window over all of them stays small.
    before = Window.orderBy("first_id", "mark").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "first_id", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                crc, ids = [], file.ids(0, 0)
                low = 0
                for start, stop in zip(file.starts[:-1].tolist(), file.starts[1:].tolist()):
                    if stop > low + len(ids):  # the next documents together, a segment's worth at least
                        low, ids = start, file.ids(start, max(stop, min(file.total, start + SEGMENT_IDS)))
                    crc.append(zlib.crc32(ids[start - low: stop - low].astype("<u4").tobytes()))
                file.close()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.docs, pa.int64(), mask=file.nulls), pa.array(file.starts[:-1] + before, pa.int64()),
                     pa.array(np.diff(file.starts), pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("file", "start")
    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
