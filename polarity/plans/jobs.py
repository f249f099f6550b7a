"""End-to-end sentiment jobs over DataFrames.

Each job takes input DataFrames and returns models and result DataFrames; the
command line in ``polarity.cli`` wraps them with input and output paths.

- ``pseudo_label``: clean raw posts, cluster their hashed character trigrams
  (k-means, k = 3) and label each cleaned text with its cluster id.
- ``cluster_words``: cluster labelled posts by hashed word counts, no cleaning.
- ``classify_holdout``: keyed hold-out evaluation of a three-class logistic
  model on one label column of the labelled corpus.
- ``cluster_then_classify``: pseudo-label, then learn the cluster ids from word
  features.  It measures how learnable the clusters are, not sentiment,
  because clustering happens before the split.
- ``cross_evaluate``: learn sentiment from labelled posts and score every
  pseudo-labelled post against its cluster id.  Cluster ids and classes are
  never aligned, so its accuracy depends on how the clusters are numbered.
- ``tune_classifier``: cross-validate penalties of the sentiment model.
- ``compare_cluster_counts``: fit several numbers of clusters and compare them.
- ``reply_sentiment``, ``vocabulary_drift``: reports over each post's latest fetch.

Every job's scored rows carry ``label`` and ``prediction`` as doubles, and its
``Report`` adds the confusion matrix and per-class and summary metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions.text import clean_text, tokenize
from polarity.operators import metrics
from polarity.operators.datasets import CLASSES, split_u, usable_labelled, valid_rows
from polarity.operators.models import (
    ClusterFit,
    ClusterModel,
    FeatureSpec,
    SentimentModel,
    classify,
    fit_classifier,
    fit_clusters,
    measure_clusters,
    placed_vectors,
)
from polarity.sources.tables import materialize

RAW_KEYS = ["tweet_id", "fetched_at"]
PENALTIES = (0.0, 0.01, 0.1, 1.0)
TRAIN_WEIGHT = 0.7
# Between the many short rounds of one fit the cores wait for the driver; other fits use them meanwhile.
FITS_AT_ONCE = 5


@dataclass
class Report:
    """A fitted model, the scored test rows and their evaluation."""

    model: object
    scored: DataFrame

    @property
    def confusion(self) -> DataFrame:
        return metrics.confusion_matrix(self.scored).orderBy("label", "prediction")

    @property
    def per_label(self) -> DataFrame:
        return metrics.metrics_report(self.scored)

    @property
    def summary(self) -> DataFrame:
        return metrics.metrics_summary(self.scored)


@dataclass
class PseudoLabels:
    """The cluster model of ``pseudo_label`` and its labelled rows."""

    model: ClusterModel
    rows: DataFrame  # tweet_id, fetched_at, tweets (cleaned), label
    fit: ClusterFit | None = None

    def release(self) -> None:
        """Drop the cached rows behind ``rows``."""
        if self.fit is not None:
            self.fit.release()


def clean_posts(raw: DataFrame, text: str = "tweets", emoticons: bool = False,
                keys: list[str] = RAW_KEYS) -> DataFrame:
    """Rows with a text, as ``keys..., tweets`` holding the cleaned text."""
    return valid_rows(raw, text).select(*keys, clean_text(F.col(text), emoticons).alias("tweets"))


def as_pseudo_labels(assigned: DataFrame, keys: list[str] = RAW_KEYS) -> DataFrame:
    """Name the output of a clustering: ``keys..., tweets, label`` with the cluster id as label."""
    return assigned.select(*keys, "tweets", F.col("cluster").alias("label"))


def pseudo_label(
    raw: DataFrame,
    k: int = 3,
    n: int = 2000,
    seed: int = 11,
    max_iter: int = 100,
    tol: float = 1e-4,
    emoticons: bool = False,
    text: str = "tweets",
    keys: list[str] = RAW_KEYS,
) -> PseudoLabels:
    """Cluster cleaned raw posts by hashed character trigrams; label = cluster id.

    Rows with a null text are rejected (see ``row_counts``).  Exact repeats stay
    and get equal labels.  Clusters are numbered by their smallest key.
    """
    cleaned = clean_posts(raw, text, emoticons, keys)
    fit = fit_clusters(cleaned, FeatureSpec(n=n, mode="chars"), order=list(keys),
                       text="tweets", k=k, max_iter=max_iter, tol=tol, seed=seed)
    rows = as_pseudo_labels(fit.rows, list(keys))
    # The model was fitted on cleaned texts; the one handed out takes raw posts.
    return PseudoLabels(fit.model.on_raw_text(emoticons), rows, fit)


def cluster_words(
    labelled: DataFrame,
    k: int = 3,
    n: int = 2000,
    seed: int = 11,
    max_iter: int = 100,
    tol: float = 1e-4,
    text: str = "tweets",
    label: str = "label",
) -> ClusterFit:
    """Cluster labelled posts by hashed counts of their words split on spaces.

    No cleaning, so case and punctuation matter; labels are carried, not used.
    The fit's ``rows`` are ``id, label, tweets, cluster``; ``release`` it when done.
    """
    rows = valid_rows(labelled, text).select("id", F.col(label).alias("label"), text)
    return fit_clusters(rows, FeatureSpec(n=n, mode="raw"), order=["id"], text=text,
                        k=k, max_iter=max_iter, tol=tol, seed=seed)


def fit_sentiment(
    train: DataFrame,
    spec: FeatureSpec,
    text: str = "tweets",
    label: str = "label",
    classes: int = 3,
    max_iter: int = 100,
    tol: float = 1e-6,
    reg: float = 0.0,
) -> SentimentModel:
    """Fit the three-class logistic model on the hashed words of ``text``."""
    examples = spec.featurize(train.select(F.col(label).alias("label"), text), text, "features")
    classifier = fit_classifier(examples, classes=classes, max_iter=max_iter, tol=tol, reg=reg)
    return SentimentModel(classifier, spec)


def score(model: SentimentModel, rows: DataFrame, keys: list[str], label: str = "label",
          text: str = "tweets") -> DataFrame:
    """``keys..., label, prediction`` with both as doubles."""
    scored = model.predict(rows.select(*keys, F.col(label).alias("__label"), text), text)
    return scored.select(*keys, F.col("__label").cast("double").alias("label"), "prediction")


def training_side(labelled: DataFrame, label: str = "label", train_weight: float = TRAIN_WEIGHT, seed: int = 11) -> DataFrame:
    """The usable rows that ``classify_holdout`` learns from."""
    return usable_labelled(labelled, label).where(split_u(F.col("id"), seed) < train_weight)


def classify_holdout(
    labelled: DataFrame,
    label: str = "label",
    n: int = 10000,
    train_weight: float = TRAIN_WEIGHT,
    seed: int = 11,
    text: str = "tweets",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> Report:
    """Train on the keyed ``train_weight`` side of the usable rows, score the rest.

    Usable rows have a class in ``label`` and a non-null text; the split draw
    depends on ``id`` only, so copies of a row fall on one side.  Only the
    chosen label column plays a part.
    """
    usable = usable_labelled(labelled, label, text).select("id", F.col(label).alias("label"), text)
    u = split_u(F.col("id"), seed)
    train = usable.where(u < train_weight)
    test = usable.where(u >= train_weight)
    model = fit_sentiment(train, FeatureSpec(n=n, mode="raw"), text=text, max_iter=max_iter, tol=tol)
    return Report(model, score(model, test, ["id"], text=text))


def cluster_then_classify(
    raw: DataFrame,
    k: int = 3,
    n: int = 2000,
    train_weight: float = 0.8,
    seed: int = 11,
    pseudo: PseudoLabels | None = None,
) -> Report:
    """Pseudo-label raw posts, then learn the cluster ids from cleaned-word features.

    The split is keyed on ``tweet_id``; an empty cleaned text is the one word ``""``.
    """
    pseudo = pseudo or pseudo_label(raw, k=k, n=n, seed=seed)
    u = split_u(F.col("tweet_id"), seed)
    train = pseudo.rows.where(u < train_weight)
    test = pseudo.rows.where(u >= train_weight)
    model = fit_sentiment(train, FeatureSpec(n=n, mode="raw"), classes=k)
    return Report(model, score(model, test, RAW_KEYS))


def fold_vectors(rows: DataFrame, key: str, spec: FeatureSpec, folds: int = 5, seed: int = 11) -> DataFrame:
    """``rows`` with ``fold``, drawn from the value of ``key``, and ``features`` instead of the text, as a written table.

    Every fit to some of the folds then reads the same vectors.
    """
    fold = F.floor(split_u(F.col(key), seed) * folds).cast("int")
    return materialize(spec.featurize(rows.withColumn("fold", fold), "tweets", "features").drop("tweets"), "fold-vectors")


def score_folds(vectors: DataFrame, folds: int = 5, reg: float = 0.0, probabilities: str | None = None) -> DataFrame:
    """Every row of ``fold_vectors`` with the prediction of a model fitted to the other folds.

    If all other folds are empty, there is nothing to learn from and all classes are equally likely.
    """
    first = vectors.select("features").first()
    blank = vectors.sparkSession.createDataFrame(
        [(float(c), SparseVector(first[0].size if first else 1, {})) for c in CLASSES], ["label", "features"])
    filled = {r.fold for r in vectors.select("fold").distinct().collect()}

    @inheritable_thread_target(vectors.sparkSession)
    def fit(k: int) -> LogisticRegressionModel:
        return fit_classifier(vectors.where(F.col("fold") != k) if filled - {k} else blank, reg=reg)

    with ThreadPool(min(folds, FITS_AT_ONCE)) as pool:
        models = pool.map(fit, range(folds), chunksize=1)
    return reduce(DataFrame.unionByName, [
        classify(model, vectors.where(F.col("fold") == k), probabilities=probabilities).drop("features")
        for k, model in enumerate(models)])


@dataclass
class Tuning:
    """Cross-validated scores of several penalties and the model refitted with the best one."""

    scored: DataFrame  # id, penalty, fold, label, prediction
    accuracy: dict[float, float]  # by penalty
    penalty: float
    model: SentimentModel


def tune_classifier(
    labelled: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
    label: str = "label",
    n: int = 10000,
    seed: int = 11,
) -> Tuning:
    """Score every usable row by models that never saw its ``id``, once for each penalty.

    The fold follows from ``id`` alone, so copies of a row stay together.  The
    most accurate penalty, the smallest of equals, is fitted to all usable rows.
    """
    spec = FeatureSpec(n=n, mode="raw")
    rows = usable_labelled(labelled, label).select("id", F.col(label).cast("double").alias("label"), "tweets")
    vectors = fold_vectors(rows, "id", spec, folds, seed)
    scored = [score_folds(vectors, folds, penalty).select(
        "id", F.lit(float(penalty)).alias("penalty"), "fold", "label", "prediction") for penalty in penalties]
    result = materialize(reduce(DataFrame.unionByName, scored), "tuning")
    right = result.groupBy("penalty").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    accuracy = {r.penalty: r.accuracy for r in right.orderBy("penalty").collect()}
    best = max(accuracy, key=accuracy.get)
    return Tuning(result, accuracy, best, SentimentModel(fit_classifier(vectors, reg=best), spec))


def compare_cluster_counts(raw: DataFrame, counts: Sequence[int] = range(2, 9), n: int = 2000, seed: int = 11) -> DataFrame:
    """Cluster the raw posts as ``pseudo_label`` does, once for each number of clusters, and measure each fit.

    Returns one row per count: ``k, cost, silhouette, sizes, centers`` (see
    ``measure_clusters``).  The posts are cleaned and hashed once.
    """
    vectors = placed_vectors(clean_posts(raw), FeatureSpec(n=n, mode="chars"), RAW_KEYS)
    try:
        rows = [(k, *measure_clusters(vectors, k, seed)) for k in counts]
    finally:
        vectors.unpersist()
    return raw.sparkSession.createDataFrame(
        rows, "k int, cost double, silhouette double, sizes array<bigint>, centers array<array<double>>")


def latest_fetches(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``tweet_id, fetched_at`` and ``columns`` of the latest fetch of each post.

    The aggregate combines map-side, so a post fetched very often moves as one row per task.
    """
    latest = raw.groupBy("tweet_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by(F.struct(*columns), "fetched_at").alias("post"))
    return latest.select("tweet_id", "fetched_at", "post.*")


def latest_posts(raw: DataFrame, columns: Sequence[str] = ("user_id",)) -> DataFrame:
    """The latest fetch of each post with its ``tweets`` and ``columns``, unless its text is null."""
    return latest_fetches(raw, [*columns, "tweets"]).where("tweets IS NOT NULL")


def reply_sentiment(raw: DataFrame, model: SentimentModel, classes: int = 3) -> DataFrame:
    """How each author is answered: ``user_id, n_replies`` and the replies of each predicted class.

    Replies to posts that ``raw`` lacks count for the author null.  They are
    counted per answered post before the join, so a post that draws very many
    replies is one row there.
    """
    replies = model.predict(latest_posts(raw, ["reply_to"]).where("reply_to IS NOT NULL"))
    names = ["n_replies", *(f"n_{c}" for c in range(classes))]
    answered = replies.groupBy("reply_to").agg(
        F.count("*").alias("n_replies"), *[F.count_if(F.col("prediction") == c).alias(f"n_{c}") for c in range(classes)])
    authors = latest_fetches(raw, ["user_id"]).select(F.col("tweet_id").alias("reply_to"), "user_id")
    return answered.join(authors, "reply_to", "left").groupBy("user_id").agg(*[F.sum(c).alias(c) for c in names])


def vocabulary_drift(raw: DataFrame, train: DataFrame) -> DataFrame:
    """How much of each UTC day's wording is missing from the texts of ``train``.

    Returns ``day, n_posts, n_words, n_unseen`` (words not in ``train``, repeats
    counted) and ``n_blind`` (posts without any known word).  Each post counts
    once, by its latest fetch.
    """
    # Written first, so that Spark knows the size of what it joins.
    known = materialize(train.select(F.explode(tokenize(F.col("tweets"))).alias("word")).distinct(), "known-words")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    posts = latest_posts(raw, ["created_at"]).select("tweet_id", day.alias("day"), clean_text(F.col("tweets")).alias("text"))
    words = posts.select("tweet_id", "day", F.explode_outer(
        F.when(F.col("text") != "", tokenize(F.col("text")))).alias("word"))
    marked = words.join(known.withColumn("known", F.lit(True)), "word", "left")
    by_post = marked.groupBy("tweet_id", "day").agg(F.count("word").alias("words"), F.count("known").alias("seen"))
    return by_post.groupBy("day").agg(
        F.count("*").alias("n_posts"), F.sum("words").alias("n_words"),
        F.sum(F.col("words") - F.col("seen")).alias("n_unseen"), F.count_if(F.col("seen") == 0).alias("n_blind"))


def author_shares(scored: DataFrame, classes: int = 3) -> DataFrame:
    """``user_id, n_posts`` and the share of each predicted class, from rows with ``user_id`` and ``prediction``."""
    shares = [F.avg((F.col("prediction") == c).cast("double")).alias(f"share_{c}") for c in range(classes)]
    return scored.groupBy("user_id").agg(F.count("*").alias("n_posts"), *shares)


def cross_evaluate(
    labelled: DataFrame,
    pseudo_rows: DataFrame,
    label: str = "label",
    n: int = 2000,
    train_weight: float = 0.8,
    seed: int = 11,
) -> Report:
    """Learn ``label`` from the keyed training side of the labelled corpus, then
    score every pseudo-labelled row (``tweet_id, fetched_at, tweets, label``)
    against its cluster id.  The rest of the labelled corpus is unused.
    """
    usable = usable_labelled(labelled, label).select("id", F.col(label).alias("label"), "tweets")
    train = usable.where(split_u(F.col("id"), seed) < train_weight)
    model = fit_sentiment(train, FeatureSpec(n=n, mode="raw"))
    test = pseudo_rows.where(F.col("tweets").isNotNull())
    return Report(model, score(model, test, RAW_KEYS))
