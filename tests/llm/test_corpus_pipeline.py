"""Stages of the corpus pipeline on rows with null, repeated and shared ids.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    return " ".join("".join(random.Random(seed * 1000 + i).choices("abcdefgh", k=5)) for i in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], KIND)


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rows = [(i, prose(1, 50)) for i in (1, 1, 1, None, None, 5)] + [(1, prose(2, 50)), (7, prose(3, 50)), (7, prose(4, 50)), (8, None), (9, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, docs_of(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted([prose(i, 50) for i in (1, 2, 3, 4)] + [""])
    assert corpus_pipeline.keep_one_of_each(spark, docs_of(spark, []), "").count() == 0


def test_only_the_rows_with_a_benchmark_item_go(spark, tmp_path):
    item = prose(9, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{prose(1, 30)} {item}"), (1, prose(2, 50)), (None, item), (None, prose(3, 50)), (4, None)]
    kept = corpus_pipeline.keep_clean_of_benchmarks(spark, docs_of(spark, rows), str(tmp_path))
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", prose(2, 50), prose(3, 50)])
