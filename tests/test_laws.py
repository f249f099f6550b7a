"""Laws of the cluster, stop-word and prediction queries, checked against brute force."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from polarity.operators import datasets as D
from polarity.plans import queries


def test_remove_stopwords_matches_brute_force(spark, small):
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assert len(stop) == 181
    got = {r.id: r.words for r in queries.remove_stopwords(spark, small).collect()}
    lab = spark.read.parquet(f"{small}/tweets_labelled.parquet").where("tweets IS NOT NULL").collect()
    for r in lab:
        tokens = r.tweets.rstrip(" ").split(" ") if r.tweets.strip(" ") or r.tweets == "" else []
        assert got[r.id] == [t for t in tokens if t.lower() not in stop]


def test_assign_clusters_covers_every_post(spark, small):
    assigned = queries.assign_clusters(spark, small)
    raw = spark.read.parquet(f"{small}/tweets_raw.parquet")
    assert assigned.count() == D.valid_rows(raw).count()
    assert assigned.where(~F.col("cluster").isin(0, 1, 2)).count() == 0


def test_cluster_then_classify_learns_the_clusters(spark, medium):
    from polarity.plans import jobs

    pseudo = queries._pseudo(spark, medium)
    report = jobs.cluster_then_classify(None, pseudo=pseudo)
    rows = pseudo.rows
    test = rows.where(D.split_u(F.col("tweet_id")) >= 0.8)
    assert report.scored.count() == test.count()
    assert {tuple(r) for r in report.scored.select("tweet_id", "fetched_at").collect()} == \
        {tuple(r) for r in test.select("tweet_id", "fetched_at").collect()}
    # The training clusters are learnt: the model reproduces them at least as well as
    # always answering the largest cluster would.
    train = rows.where(D.split_u(F.col("tweet_id")) < 0.8)
    scored_train = jobs.score(report.model, train, ["tweet_id", "fetched_at"])
    majority = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    hits = scored_train.where(F.col("label") == F.col("prediction")).count() / scored_train.count()
    assert hits >= majority


def test_predict_labelled_laws(spark, small):
    rows = queries.predict_labelled(spark, small)
    usable = D.usable_labelled(spark.read.parquet(f"{small}/tweets_labelled.parquet"))
    assert rows.count() == usable.count()
    train = rows.where(~F.col("in_test"))
    majority = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    assert train.where(F.col("label") == F.col("prediction")).count() / train.count() > majority
    test_ids = {r.id for r in queries.classify_primary(spark, small).collect()}
    assert test_ids == {r.id for r in rows.where("in_test").collect()}


def test_score_tweets_gives_equal_texts_equal_predictions(spark, small):
    scores = queries.score_tweets(spark, small)
    cleaned = queries.clean_text(spark, small)
    joined = scores.join(cleaned, ["tweet_id", "fetched_at"])
    assert joined.groupBy("tweets").agg(F.countDistinct("prediction").alias("k")).where("k > 1").count() == 0


def test_classify_lexical_beats_the_largest_class(spark, medium):
    scored = queries.classify_lexical(spark, medium)
    usable = D.usable_labelled(spark.read.parquet(f"{medium}/tweets_labelled.parquet"), "label_lexical")
    train = usable.where(D.split_u(F.col("id")) < 0.7)
    test = usable.where(D.split_u(F.col("id")) >= 0.7)
    assert scored.count() == test.count()
    majority = train.groupBy("label_lexical").count().agg(F.max("count")).first()[0] / train.count()
    accuracy = scored.where(F.col("label") == F.col("prediction")).count() / scored.count()
    assert accuracy > majority


def test_stop_words_of_another_language(spark):
    from polarity.operators.features import remove_stopwords

    # Made-up German tokens.
    df = spark.createDataFrame([(1, ["Der", "Hund", "und", "", "die", "Katze"])], "id int, tokens array<string>")
    words = remove_stopwords(df, "tokens", language="german").first().words
    assert words == ["Hund", "", "Katze"]
