"""The command line runs the jobs from paths and refuses existing outputs."""

from __future__ import annotations

import os

import pytest

from polarity.cli import run


def test_jobs_from_paths(spark, small, scratch):
    raw, lab = f"{small}/tweets_raw.parquet", f"{small}/tweets_labelled.parquet"
    run(["pseudo-label", "--raw", raw, "--output", f"{scratch}/pl"])
    parts = [f for f in os.listdir(f"{scratch}/pl/pseudo_labels") if f.endswith(".json")]
    assert 1 <= len(parts) <= 2
    counts = spark.read.json(f"{scratch}/pl/row_counts").first()
    assert counts.clean + counts.rejected == spark.read.parquet(raw).count()
    run(["classify", "--labelled", lab, "--label", "label_lexical", "--output", f"{scratch}/cl"])
    summary = spark.read.json(f"{scratch}/cl/summary").first()
    assert summary.n == spark.read.parquet(f"{scratch}/cl/predictions").count()
    run(["cross-evaluate", "--labelled", lab, "--pseudo", f"{scratch}/pl/pseudo_labels", "--output", f"{scratch}/cx"])
    assert spark.read.parquet(f"{scratch}/cx/predictions").count() == \
        spark.read.json(f"{scratch}/pl/pseudo_labels").count()
    with pytest.raises(Exception):
        run(["pseudo-label", "--raw", raw, "--output", f"{scratch}/pl"])
