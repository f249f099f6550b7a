"""Jobs that help annotators: labels to check, posts to label next, and scores that can be read as probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions.text import clean_text
from polarity.operators.datasets import CLASSES, split_u, usable_labelled
from polarity.operators.models import FeatureSpec, SentimentModel
from polarity.plans.jobs import TRAIN_WEIGHT, fold_vectors, latest_posts, score_folds
from polarity.sources.tables import materialize

# Keeps the probabilities of posts that the model never saw from being 0 or 1 throughout.
LABEL_PENALTY = 0.001


@dataclass
class LabelErrors:
    """Each labelled post with the class its text suggests, and how labels and suggestions meet."""

    rows: DataFrame  # id, label, fold, p_0, p_1, p_2, suggested, suspect

    @property
    def confusion(self) -> DataFrame:
        """``label, suggested, n``: how many posts of each label are suggested each class (null: none)."""
        return self.rows.groupBy("label", "suggested").agg(F.count("*").alias("n"))


def label_errors(labelled: DataFrame, label: str = "label", folds: int = 5, n: int = 10000, seed: int = 11,
                 reg: float = LABEL_PENALTY) -> LabelErrors:
    """Find posts whose label their text contradicts, by models that never saw the text.

    A class is confident about a post if its probability is at least the mean
    that it has over the posts labelled with it.  The likeliest confident class is
    ``suggested`` (the lower of equals; null if none is), and a post with
    another label is ``suspect``.  Equal texts share a fold, so a wrong label
    cannot confirm itself through a copy.  Copies of an ``id`` count once; rows
    without a text or with a label that is no class are left out.
    """
    rows = usable_labelled(labelled, label).select("id", F.col(label).alias("label"), "tweets").dropDuplicates(["id"])
    vectors = fold_vectors(rows.withColumn("text", F.col("tweets")), "text", FeatureSpec(n=n, mode="raw"), folds, seed)
    scored = materialize(score_folds(vectors.drop("text"), folds, reg, probabilities="p"), "label-scores")
    means = scored.groupBy("label").agg(*[F.avg(F.col("p")[c]).alias(f"t{c}") for c in CLASSES]).collect()
    threshold = {r.label: r[f"t{r.label}"] for r in means}  # one number per class; a class without posts suggests nothing
    confident = [F.when(F.col("p")[c] >= t, F.struct(F.col("p")[c].alias("p"), F.lit(-c).alias("c"))) for c, t in threshold.items()]
    best = reduce(lambda a, b: F.greatest(a, b), [*confident, F.lit(None)]) if confident else F.lit(None).cast("struct<p:double,c:int>")
    found = scored.withColumn("suggested", (-best["c"]).cast("bigint"))
    return LabelErrors(found.select(
        "id", "label", "fold", *[F.col("p")[c].alias(f"p_{c}") for c in CLASSES], "suggested",
        F.coalesce(F.col("suggested") != F.col("label"), F.lit(False)).alias("suspect")))


@dataclass
class Calibration:
    """Scored posts with calibrated scores, and the fitted curve, which takes a ``score`` column of other posts."""

    rows: DataFrame  # id, side, label, prediction, score, calibrated
    curve: IsotonicRegressionModel


def calibrated_scores(labelled: DataFrame, model: SentimentModel, label: str = "label", fit_below: float = 0.85,
                      seed: int = 11) -> Calibration:
    """Learn how often the model is right at each score, from test rows that it was not trained on.

    ``score`` is the probability of the predicted class.  The curve is the
    non-decreasing function with the least squared error against hits and misses
    on side ``fit``, the test rows drawn below ``fit_below``; the others have side
    ``check``.  Tasks pool neighbouring scores first, and only what is left is
    merged in one place.  Without test rows on side ``fit`` there is nothing to
    learn from, and an error is raised.
    """
    u = split_u(F.col("id"), seed)
    test = usable_labelled(labelled, label).where(u >= TRAIN_WEIGHT).select(
        "id", F.when(u < fit_below, "fit").otherwise("check").alias("side"), F.col(label).cast("double").alias("label"), "tweets")
    scored = materialize(model.predict(test, probabilities="p").select(
        "id", "side", "label", "prediction", F.array_max("p").alias("score")), "test-scores")
    hits = scored.where("side = 'fit'").groupBy("score").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("hit"), F.count("*").cast("double").alias("n"))
    if hits.isEmpty():
        raise ValueError("no test rows to calibrate on")
    curve = IsotonicRegression(featuresCol="score", labelCol="hit", weightCol="n", predictionCol="calibrated").fit(hits)
    return Calibration(curve.transform(scored), curve)


def label_next(raw: DataFrame, labelled: DataFrame, model: SentimentModel, k: int = 500) -> DataFrame:
    """The ``k`` raw posts that the model, which takes cleaned texts, is least sure about.

    Returns ``tweet_id, tweets, n_posts, margin``, one row per cleaned text:
    the smallest id and the number of posts with it, each post taken by its latest
    fetch.  ``margin`` is the lead of the likeliest class over the next.  Empty
    texts and texts that are labelled already are left out.
    """
    texts = latest_posts(raw, []).select("tweet_id", clean_text(F.col("tweets")).alias("tweets")).where("tweets != ''")
    texts = texts.groupBy("tweets").agg(F.min("tweet_id").alias("tweet_id"), F.count("*").alias("n_posts"))
    new = texts.join(labelled.select("tweets").distinct(), "tweets", "left_anti")
    p = F.sort_array("p", asc=False)
    scored = model.predict(new, probabilities="p").withColumn("margin", p[0] - p[1])
    return scored.select("tweet_id", "tweets", "n_posts", "margin").orderBy("margin", "tweets").limit(k)
