"""The named queries over whole tables, each against a plain calculation of the same result."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from polarity.llm import queries
from polarity.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, medium):
    """Text by id; a missing text is empty."""
    return {r.doc_id: r.text or "" for r in read_table(spark, medium, "documents").select("doc_id", "text").collect()}


def smallest_reachable(ids: list[int], links: np.ndarray) -> list[int]:
    """For each row of a symmetric link matrix, the smallest id that its links lead to."""
    group = np.array(ids)
    while True:
        lower = np.minimum(group, np.where(links, group[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == group).all():
            return group.tolist()
        group = lower


def test_secret_spans(spark, medium, texts):
    patterns = {"assign": (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", 8),
                "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}
    rows = queries.secret_spans(spark, medium).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in rows)
    for row in rows:
        found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[row.doc_id], re.A) if len(m[1]) >= least]
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        counts = Counter(kind for *_, kind in found)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in patterns)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_simhash_groups(spark, medium, texts):
    rows = sorted(queries.simhash_groups(spark, medium).collect())
    marks = []
    for row in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        marks.append(sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes)))
        assert row.fingerprint == f"{marks[-1]:016x}"
    bits = np.array(marks, np.uint64)
    links = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    assert [r.component_id for r in rows] == smallest_reachable([r.doc_id for r in rows], links)


def test_vector_groups(spark, medium):
    rows = sorted(read_table(spark, medium, "embeddings").select("vec_id", "label", "embedding").collect())
    rows = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding]
    vectors = np.array([r.embedding for r in rows], float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r.label for r in rows])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, False)
    got = {r.vec_id: r for r in queries.vector_groups(spark, medium).collect()}
    assert [got[r.vec_id].n_links for r in rows] == links.sum(axis=1).tolist()
    assert [got[r.vec_id].component_id for r in rows] == smallest_reachable([r.vec_id for r in rows], links)


def test_source_mix(spark, medium, texts):
    rows = queries.source_mix(spark, medium).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    assert abs(sum(r.taken for r in rows) / sum(sizes.values()) - 1) < 0.05


def test_document_shards(spark, medium, texts):
    rows = queries.document_shards(spark, medium).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts.items()}
    held = Counter()
    for r in rows:
        held[r.shard] += r["size"]
    assert set(held) == set(range(8)) and max(held.values()) < 1.01 * min(held.values())
    assert sorted((r.shard, r.slot) for r in rows) == [(j, k) for j in range(8) for k in range(sum(r.shard == j for r in rows))]


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)])
def test_scores_of_held_out_documents(spark, medium, texts, query, label, least):
    known = dict(read_table(spark, medium, "labels").select("doc_id", label).dropna().collect())
    rows = query(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= least) for r in rows)
    judged = [r.predicted == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert np.mean(judged) > 0.9


def test_benchmark_leaks_include_every_verbatim_copy(spark, medium, texts):
    plain = lambda text: " " + " ".join(re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ", text).lower().split()) + " "
    items = {r.item_id: plain(r.text) for r in read_table(spark, medium, "benchmark").select("item_id", "text").dropna().collect()}
    copies = {(i, k) for i, text in texts.items() for whole in [plain(text)] for k, item in items.items() if item in whole}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, medium).collect()}
    assert copies and copies <= found
