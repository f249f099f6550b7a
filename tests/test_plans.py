"""Plan checks: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from polarity.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

CHEAP = ["select_text", "valid_rows", "row_counts", "clean_text", "clean_text_emoticons", "char_trigrams",
         "cleaning_marker_counts", "preview_rows", "tokenize_words", "keep_words", "join_words",
         "remove_stopwords", "validate_labelled", "hashed_word_tf", "hashed_trigram_tf", "training_examples",
         "split_sizes", "random_split", "metrics_report", "metrics_summary", "confusion_matrix_wide",
         "ingest_feed", "quarantine_feed", "class_word_frequencies"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_in_plan(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["classify_primary", "cluster_then_classify", "score_tweets"])
def test_no_python_in_model_plans(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, small):
    counts = _plan(queries.row_counts(spark, small))
    assert "ReadSchema: struct<tweets:string>" in counts
    summary = _plan(queries.metrics_summary(spark, small))
    assert "ReadSchema: struct<label:bigint,label_lexical:bigint>" in summary
    assert "PushedFilters: [IsNotNull(label), In(label, [0,1,2])" in summary
