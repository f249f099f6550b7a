"""Named queries against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from polarity.plans import queries
from polarity.plans.oracles import ORACLES

from helpers import diff, duckdb_rows, normalise_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, medium, name):
    got = normalise_rows(spark_rows(getattr(queries, name)(spark, medium)))
    want = normalise_rows(duckdb_rows(medium, ORACLES[name]))
    assert sum(got.values()) == sum(want.values()), f"row counts differ\n{diff(got, want)}"
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["clean_text", "drop_retweet_marker", "validate_labelled",
                                  "metrics_summary", "tokenize_words", "squeeze_whitespace",
                                  "ingest_feed", "quarantine_feed", "hashed_word_tf", "char_trigrams",
                                  "tag_positive_emoticons", "clean_text_emoticons", "cleaning_marker_counts"])
def test_query_matches_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = normalise_rows(spark_rows(getattr(queries, name)(spark, odd)))
    want = normalise_rows(duckdb_rows(odd, ORACLES[name]))
    assert got == want, diff(got, want)
