"""Cluster and sentiment models that carry their feature settings.

A model is only useful with the exact features it was fitted on, so each
wrapper keeps the feature width, the text handling (see ``TEXT_MODES``), the
emoticon choice and, for clusters, the numbering of the cluster
ids.  ``save`` writes the ``spark.ml`` model and a one-row settings file with
Spark, so any file system Spark can write (HDFS, object stores) works.

Fits are ``spark.ml`` estimators.  They persist their own training vectors for
the iterations and release them afterwards; everything upstream is
deterministic, so a lost executor's blocks are simply recomputed.  What they are
given is kept on disk (``READ_FEW_TIMES``), so that the memory is left to the
vectors that every iteration reads.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from polarity.functions.text import char_ngrams, clean_text
from polarity.operators.features import (
    cleaned_word_terms,
    trigram_terms,
    with_hashed_tf,
    with_trigram_tf,
    word_terms,
)
from polarity.sources.tables import new_output_dir

# raw: words of the text as given; chars: character trigrams of the text as given;
# clean: words of the cleaned text; trigrams: character trigrams of the cleaned text.
TEXT_MODES = ("raw", "chars", "clean", "trigrams")
# The mode that gives the same terms from raw posts as a mode gives from cleaned ones.
ON_RAW_TEXT = {"raw": "clean", "chars": "trigrams"}


def text_terms(text: Column, mode: str, emoticons: bool = False) -> Column:
    """Terms of a text column for a text mode."""
    if mode == "raw":
        return word_terms(text)
    if mode == "chars":
        return char_ngrams(text)
    if mode == "clean":
        return cleaned_word_terms(text, emoticons)
    if mode == "trigrams":
        return trigram_terms(text, emoticons)
    raise ValueError(f"text mode must be one of {TEXT_MODES}, not {mode!r}")


def _write_settings(spark: SparkSession, settings: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("error").text(path)


def _read_settings(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


@dataclass
class FeatureSpec:
    """How a text column becomes a hashed term-count vector."""

    n: int
    mode: str = "raw"
    emoticons: bool = False

    def featurize(self, df: DataFrame, text: str = "tweets", output: str = "features") -> DataFrame:
        """Add the feature vector; rows with a null text must be removed first.

        Modes that clean first compute the cleaned text in a projection of its
        own, so the splitting or windowing that reads it several times does
        not run the cleaner more than once per row.
        """
        if self.mode in ON_RAW_TEXT.values():
            cleaned = df.withColumn("__clean", clean_text(F.col(text), self.emoticons))
            base_mode = {v: k for k, v in ON_RAW_TEXT.items()}[self.mode]
            return FeatureSpec(self.n, base_mode).featurize(cleaned, "__clean", output).drop("__clean")
        if self.mode == "chars":
            return with_trigram_tf(df, text, self.n, output)
        return with_hashed_tf(df, text_terms(F.col(text), self.mode, self.emoticons), self.n, output)

    def to_dict(self) -> dict:
        return {"n": self.n, "mode": self.mode, "emoticons": self.emoticons}

    def on_raw_text(self, emoticons: bool | None = None) -> "FeatureSpec":
        """The same features computed from raw posts, cleaning them first."""
        mode = ON_RAW_TEXT.get(self.mode, self.mode)
        return FeatureSpec(self.n, mode, self.emoticons if emoticons is None else emoticons)


def class_label(c: Column, classes: int = 3) -> Column:
    """A label column as double with nominal metadata fixing the number of classes.

    ``spark.ml`` otherwise infers the class count from the largest label seen,
    which would shrink the model when a class is missing from the training rows.
    """
    return c.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}
    )


# Where vectors are kept that a fit copies and that are read only once or twice more.
READ_FEW_TIMES = StorageLevel.DISK_ONLY

# Rows per task for iterative fits.  Each L-BFGS or k-means round is one pass in
# which every task returns a full gradient (classes x features doubles) or the
# centre sums (k x features), so tiny partitions make the rounds cost more in
# task overhead than in arithmetic.  The logistic gradient is five times wider
# than the k-means sums here, and a k-means row costs more per round, so
# k-means keeps more, smaller tasks.
ROWS_PER_TASK = 100_000
ROWS_PER_TASK_KMEANS = 25_000
MIN_KMEANS_PARTS = 8
# Every task of every round also reports to the driver, so large inputs get larger tasks instead of ever more.
MANY_KMEANS_PARTS = 96
MOST_ROWS_PER_TASK_KMEANS = 250_000


def iteration_input(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Persist ``df`` for repeated passes and size its partitions by row count.

    Returns the persisted frame (release it with ``unpersist``) and the frame
    to iterate over: the same rows, coalesced when there are fewer rows than
    ``rows_per_task`` per partition.  Counting also fills the cache, so the
    expensive upstream work (cleaning, hashing) runs once.
    """
    kept = df.persist(READ_FEW_TIMES)
    rows = kept.count()
    parts = kept.rdd.getNumPartitions()
    wanted = max(1, math.ceil(rows / rows_per_task))
    return kept, (kept.coalesce(wanted) if wanted < parts else kept)


def fit_classifier(
    examples: DataFrame,
    classes: int = 3,
    max_iter: int = 100,
    tol: float = 1e-6,
    reg: float = 0.0,
    label: str = "label",
    features: str = "features",
) -> LogisticRegressionModel:
    """Multinomial logistic regression by L-BFGS, without intercept.

    The loss is the mean negative log-likelihood plus ``reg`` times the sum of the squared coefficients.
    """
    kept, train = iteration_input(
        examples.select(class_label(F.col(label), classes), F.col(features).alias("features")))
    lr = LogisticRegression(
        family="multinomial",
        fitIntercept=False,
        regParam=2 * reg,  # Spark halves it
        standardization=not reg,  # with a penalty, scaling would weigh each coefficient by its feature's spread
        maxIter=max_iter,
        tol=tol,
        featuresCol="features",
        labelCol="label",
    )
    try:
        return lr.fit(train)
    finally:
        kept.unpersist()


def fit_kmeans(
    vectors: DataFrame,
    k: int = 3,
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 11,
    features: str = "features",
    weight: str | None = None,
    width: int = 1,
) -> KMeansModel:
    """Euclidean k-means with k-means|| seeding; a row counts ``weight`` times.

    Fewer than two different vectors cannot be divided.  The model then has that
    vector (the zero vector of ``width``, if there are no rows) as its first
    centre and another one that no row is near.
    """
    km = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol=features,
                predictionCol="__cluster", initMode="k-means||")
    mark = F.xxhash64(features)
    first = vectors.select(features, mark.alias("mark")).first()
    if first is None or vectors.where(mark != first.mark).isEmpty():  # stops at the first other vector
        only = first[0].toArray() if first else np.zeros(width)
        pair = vectors.sparkSession.createDataFrame([(DenseVector(only),), (DenseVector(only + 1),)], [features])
        return km.setK(2).fit(pair.coalesce(1))
    km = km.setSolver("row")  # made for sparse vectors; to choose by itself, Spark would read all vectors once more
    if weight:
        km = km.setWeightCol(weight)
    return km.fit(vectors.select(features, *([weight] if weight else [])))


def classify(classifier: LogisticRegressionModel, vectors: DataFrame, features: str = "features",
             output: str = "prediction", probabilities: str | None = None) -> DataFrame:
    """Add the most likely class of each vector and, if named, the probabilities of all classes as an array."""
    model = classifier.copy().setFeaturesCol(features).setPredictionCol(output)
    scored = model.setRawPredictionCol("__raw").setProbabilityCol("__probability").transform(vectors)
    if probabilities:
        scored = scored.withColumn(probabilities, vector_to_array("__probability"))
    return scored.drop("__raw", "__probability")


@dataclass
class SentimentModel:
    """A fitted classifier with the features it expects."""

    classifier: LogisticRegressionModel
    spec: FeatureSpec

    def predict(self, df: DataFrame, text: str = "tweets", output: str = "prediction",
                probabilities: str | None = None) -> DataFrame:
        """Add the most likely class as a double; rows with a null text must be removed first.

        ``probabilities`` names an array column to add with the probability of each class.
        """
        feats = self.spec.featurize(df, text, "__features")
        return classify(self.classifier, feats, "__features", output, probabilities).drop("__features")

    def on_raw_text(self, emoticons: bool | None = None) -> "SentimentModel":
        """The same model, scoring raw posts through the cleaner."""
        return SentimentModel(self.classifier, self.spec.on_raw_text(emoticons))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per (class, bucket) with a non-zero weight.

        The weights already live on the driver with the model (classes x
        buckets values), so this only reshapes them into a table.
        """
        dense = self.classifier.coefficientMatrix.toArray()
        classes, buckets = dense.nonzero()
        rows = [(int(c), int(b), float(dense[c, b])) for c, b in zip(classes, buckets)]
        return spark.createDataFrame(rows, "class int, bucket int, weight double")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.classifier.write().save(f"{path}/classifier")
        _write_settings(spark, {"kind": "sentiment", **self.spec.to_dict()}, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        s = _read_settings(spark, f"{path}/settings")
        return cls(LogisticRegressionModel.load(f"{path}/classifier"),
                   FeatureSpec(s["n"], s["mode"], s["emoticons"]))


@dataclass
class ClusterModel:
    """A fitted k-means model, its features and its cluster numbering.

    ``numbering[i]`` is the public id of the model's raw cluster ``i``.  Public
    ids order clusters by their smallest row key, which makes them stable
    across runs that reach the same clusters.
    """

    kmeans: KMeansModel
    spec: FeatureSpec
    numbering: list[int] = field(default_factory=list)

    def raw_assign(self, df: DataFrame, text: str = "tweets", output: str = "__cluster") -> DataFrame:
        feats = self.spec.featurize(df, text, "__features")
        model = self.kmeans.copy()
        model.setFeaturesCol("__features").setPredictionCol(output)
        return model.transform(feats).drop("__features")

    def on_raw_text(self, emoticons: bool | None = None) -> "ClusterModel":
        """The same model, assigning raw posts through the cleaner."""
        return ClusterModel(self.kmeans, self.spec.on_raw_text(emoticons), list(self.numbering))

    def renumber(self, raw: Column) -> Column:
        if not self.numbering:
            return raw.cast("int")
        return F.element_at(F.array(*[F.lit(i) for i in self.numbering]), raw + 1).cast("int")

    def assign(self, df: DataFrame, text: str = "tweets", output: str = "cluster") -> DataFrame:
        """Add the public cluster id of the nearest centre; null texts must be removed first."""
        raw = self.raw_assign(df, text)
        return raw.withColumn(output, self.renumber(F.col("__cluster"))).drop("__cluster")

    def centers(self) -> list[tuple[int, list[float]]]:
        """(public id, centre) pairs, by public id; k x n values on the driver."""
        centres = self.kmeans.clusterCenters()
        order = self.numbering or list(range(len(centres)))
        return sorted((order[i], [float(x) for x in c]) for i, c in enumerate(centres))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.kmeans.write().save(f"{path}/kmeans")
        _write_settings(spark, {"kind": "clusters", "numbering": self.numbering, **self.spec.to_dict()},
                        f"{path}/settings")

    def export_pmml(self, path: str) -> None:
        """Write the centres as a PMML clustering model, in the order of the public ids."""
        self.kmeans.write().format("pmml").save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        s = _read_settings(spark, f"{path}/settings")
        return cls(KMeansModel.load(f"{path}/kmeans"), FeatureSpec(s["n"], s["mode"], s["emoticons"]),
                   list(s.get("numbering", [])))


def first_keys(assigned: DataFrame, group: str, order: list[str]) -> dict[int, tuple]:
    """The smallest ``order`` key (compared column by column) of each group.

    One hash aggregate per key column over the rows that tie on the columns
    before it; each returns one row per group, so only k rows reach the driver
    and no sort of the input is needed (a ``min`` over a struct would force a
    sort-based aggregate).
    """
    prefix: dict[int, tuple] = {}
    rows = assigned.select(group, *order)
    for i, name in enumerate(order):
        candidates = rows
        if i and not prefix:
            break  # no rows
        if i:
            tie = None
            for g, values in prefix.items():
                cond = F.col(group) == F.lit(g)
                for col_name, v in zip(order[:i], values):
                    cond = cond & (F.col(col_name) == F.lit(v))
                tie = cond if tie is None else tie | cond
            candidates = rows.where(tie)
        mins = candidates.groupBy(group).agg(F.min(name).alias("m")).collect()
        prefix = {r[group]: prefix.get(r[group], ()) + (r["m"],) for r in mins}
    return prefix


def cluster_numbering(assigned: DataFrame, raw: str, order: list[str], k: int) -> list[int]:
    """Public ids for raw cluster ids: clusters ordered by their smallest ``order`` key.

    Clusters without rows get the ids after those with rows.
    """
    firsts = first_keys(assigned, raw, order)
    present = sorted(firsts, key=lambda g: firsts[g])
    numbering = [0] * k
    for public, raw_id in enumerate(present):
        numbering[raw_id] = public
    next_id = len(present)
    for raw_id in range(k):
        if raw_id not in firsts:
            numbering[raw_id] = next_id
            next_id += 1
    return numbering


def reorder_centres(spark: SparkSession, kmeans: KMeansModel, numbering: list[int]) -> KMeansModel:
    """The same model with centre ``i`` moved to place ``numbering[i]``, by way of its saved form."""
    if numbering == sorted(numbering):
        return kmeans
    path = new_output_dir(spark, "kmeans")
    kmeans.write().save(f"{path}/fitted")
    spark.read.text(f"{path}/fitted/metadata").coalesce(1).write.text(f"{path}/ordered/metadata")
    place = F.element_at(F.array(*[F.lit(i) for i in numbering]), F.col("clusterIdx") + 1)
    spark.read.parquet(f"{path}/fitted/data").withColumn("clusterIdx", place).coalesce(1).write.parquet(
        f"{path}/ordered/data")
    return KMeansModel.load(f"{path}/ordered")


def kmeans_partitions(rows: int) -> int:
    """In how many partitions a k-means fit passes over ``rows`` rows."""
    wanted = min(math.ceil(rows / ROWS_PER_TASK_KMEANS), MANY_KMEANS_PARTS)
    return max(MIN_KMEANS_PARTS, wanted, math.ceil(rows / MOST_ROWS_PER_TASK_KMEANS))


def placed_vectors(df: DataFrame, spec: FeatureSpec, order: list[str], text: str = "tweets") -> DataFrame:
    """``df`` with the vectors of ``text`` in ``__features``, persisted (on disk) for a k-means fit.

    Equal rows are merged before they are moved, with their number in ``__copies``;
    ``with_copies`` brings them back.  Seeding depends on how rows are placed, so they are placed by their
    ``order`` key in a number of partitions that follows from the row count: the
    clusters do not change with cores or input files.
    """
    merged = df.groupBy(*df.columns).agg(F.count("*").cast("double").alias("__copies"))
    placed = merged.repartition(kmeans_partitions(df.count()), *order).sortWithinPartitions(*order)
    return spec.featurize(placed, text, "__features").persist(READ_FEW_TIMES)


def with_copies(merged: DataFrame) -> DataFrame:
    """The rows of ``placed_vectors``, each as often as it occurred."""
    return merged.withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).drop("__copies")


def measure_clusters(
    vectors: DataFrame, k: int, seed: int = 11, features: str = "__features",
) -> tuple[float, float | None, list[int], list[list[float]]]:
    """Fit ``k`` clusters and return cost, silhouette, and size and centre of each cluster that has rows.

    The cost is the sum of squared distances to the nearest centre.  The
    silhouette uses squared distances too, and is None for fewer than two clusters.
    """
    model = fit_kmeans(vectors, k=k, seed=seed, features=features, weight="__copies")
    # Copies count as other rows of their cluster, which weights cannot express in the silhouette.
    assigned = with_copies(model.setFeaturesCol(features).setPredictionCol("cluster").transform(vectors))
    sums = Summarizer.metrics("count", "mean", "normL2").summary(F.col(features)).alias("of")
    cost, sizes, centres = 0.0, [], []
    for row in assigned.groupBy("cluster").agg(sums).orderBy("cluster").collect():  # one row per cluster
        centre, mean, n = model.clusterCenters()[row.cluster], row["of"]["mean"].toArray(), row["of"]["count"]
        spread = (row["of"]["normL2"].toArray() ** 2).sum() - n * (mean @ mean)
        cost += max(0.0, float(spread)) + n * float((mean - centre) @ (mean - centre))
        sizes.append(n)
        centres.append(centre.tolist())
    if len(sizes) < 2:
        return cost, None, sizes, centres
    return cost, ClusteringEvaluator(featuresCol=features, predictionCol="cluster").evaluate(assigned), sizes, centres


@dataclass
class ClusterFit:
    """A fitted cluster model, the rows with their cluster, and the cache behind them."""

    model: ClusterModel
    rows: DataFrame
    cached: DataFrame

    def release(self) -> None:
        """Drop the persisted rows and vectors; ``rows`` is recomputed if read again."""
        self.cached.unpersist()


def fit_clusters(
    df: DataFrame,
    spec: FeatureSpec,
    order: list[str],
    text: str = "tweets",
    k: int = 3,
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 11,
) -> ClusterFit:
    """Fit k-means on the hashed features of ``text`` and number the clusters.

    Returns the model and ``df`` with a ``cluster`` column.  The rows with
    their vectors are persisted (on disk) so that the fit, the
    numbering pass and the caller's output clean and hash each text once;
    ``release`` the result when done.
    """
    kept = placed_vectors(df, spec, order, text)
    kmeans = fit_kmeans(kept, k=k, max_iter=max_iter, tol=tol, seed=seed, features="__features", weight="__copies",
                        width=spec.n)
    kmeans.setFeaturesCol("__features").setPredictionCol("cluster")
    # Numbering reads the clusters several times, but the vectors only once.
    assigned = kmeans.transform(kept).select("cluster", *order).persist(StorageLevel.MEMORY_AND_DISK)
    numbering = cluster_numbering(assigned, "cluster", order, len(kmeans.clusterCenters()))
    assigned.unpersist()
    kmeans = reorder_centres(df.sparkSession, kmeans, numbering)
    return ClusterFit(ClusterModel(kmeans, spec), with_copies(kmeans.transform(kept).drop("__features")), kept)
