"""Multiclass evaluation metrics from one aggregation over the scored rows.

Every metric is derived from ``confusion_matrix``, a single
``groupBy(label, prediction).count()``.  Its map-side partial aggregate leaves
at most (classes x classes) rows per task, so the scored rows are read once
and only a handful of counts are shuffled, however large the input.  All
further steps read that tiny table gathered into a single row, so no join or
window over the scored rows is needed.

Definitions, for actual class ``c`` (classes are the actual labels present):

- ``tp`` rows with label and prediction ``c``; ``support`` rows labelled ``c``;
  ``predicted`` rows predicted ``c``; ``N`` all rows.
- precision ``tp / predicted`` (0 when never predicted), recall ``tp / support``,
  fpr ``(predicted - tp) / (N - support)`` (null when ``N = support``),
  f1 ``2 tp / (support + predicted)``.
- weighted values are ``sum(x * support) / N``; weighted recall equals accuracy
  and weighted F1 is the mean of the per-class F1, not the F1 of the means.

A prediction that is no actual class has no row of its own but still counts
as an error in ``N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long form: one row per observed (label, prediction) pair with its count ``n``."""
    return (
        scored.groupBy(
            F.col(label).cast("bigint").alias("label"),
            F.col(prediction).cast("bigint").alias("prediction"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_matrix_wide(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Square form: one row per actual class, a column ``p<k>`` per predicted class."""
    cm = confusion_matrix(scored, label, prediction)
    wide = cm.groupBy("label").pivot("prediction", list(classes)).agg(F.sum("n"))
    return wide.select(
        "label",
        *[F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"p{k}") for k in classes],
    )


def class_stats(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per actual class: ``label, support, predicted, tp, n_total``.

    The confusion matrix has at most (classes x classes) cells, so it is
    gathered into one array and every margin is read from that array: no join
    and no window over the table are needed.
    """
    cm = confusion_matrix(scored, label, prediction)
    cells = cm.agg(F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
    zero = F.lit(0).cast("bigint")

    def total(keep) -> Column:
        return F.aggregate(F.filter("cells", keep), zero, lambda acc, x: acc + x["n"])

    classes = F.array_sort(F.array_distinct(F.transform("cells", lambda x: x["label"])))
    n_total = F.aggregate("cells", zero, lambda acc, x: acc + x["n"])
    per_class = F.transform(classes, lambda c: F.struct(
        c.alias("label"),
        total(lambda x: x["label"] == c).alias("support"),
        total(lambda x: x["prediction"] == c).alias("predicted"),
        total(lambda x: (x["label"] == c) & (x["prediction"] == c)).alias("tp"),
        n_total.alias("n_total"),
    ))
    return cells.select(F.explode(per_class).alias("s")).select("s.*")


def metrics_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per actual class, ascending: support, predicted, tp, precision, recall, fpr, f1."""
    s = class_stats(scored, label, prediction)
    tp, support, predicted, n = (F.col(c).cast("double") for c in ("tp", "support", "predicted", "n_total"))
    return s.select(
        "label", "support", "predicted", "tp",
        F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(tp / predicted).alias("precision"),
        (tp / support).alias("recall"),
        F.when(F.col("n_total") == F.col("support"), F.lit(None).cast("double"))
        .otherwise((predicted - tp) / (n - support)).alias("fpr"),
        F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(2.0 * tp / (support + predicted)).alias("f1"),
    ).orderBy("label")


def metrics_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, accuracy and the support-weighted precision, recall, F1 and FPR.

    With no rows every value but ``n`` is null.  Weighted FPR is null when any
    class's FPR is undefined.
    """
    r = metrics_report(scored, label, prediction)
    n = F.sum("support").cast("double")

    def weighted(metric: str):
        return F.try_divide(F.sum(F.col(metric) * F.col("support")), n)

    return r.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum("tp").cast("double"), n).alias("accuracy"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
        F.when(F.count("fpr") < F.count(F.lit(1)), F.lit(None).cast("double"))
        .otherwise(weighted("fpr")).alias("weighted_fpr"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label; null with no rows."""
    return metrics_summary(scored, label, prediction).select("accuracy")


def class_labels(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The actual classes present, ascending, with their support."""
    return class_stats(scored, label, prediction).select("label", "support").orderBy("label")


def _per_label(metric: str):
    def per_label(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
        return metrics_report(scored, label, prediction).select("label", metric)

    per_label.__name__ = f"{metric}_by_label"
    per_label.__doc__ = f"{metric} of each actual class, ascending by label."
    return per_label


precision_by_label = _per_label("precision")
recall_by_label = _per_label("recall")
fpr_by_label = _per_label("fpr")
f1_by_label = _per_label("f1")


def _weighted(metric: str):
    def weighted(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
        return metrics_summary(scored, label, prediction).select(F.col(f"weighted_{metric}").alias("value"))

    weighted.__name__ = f"weighted_{metric}"
    weighted.__doc__ = f"{metric} averaged over actual classes, weighted by support; one row ``value``."
    return weighted


weighted_precision = _weighted("precision")
weighted_recall = _weighted("recall")
weighted_f1 = _weighted("f1")
weighted_fpr = _weighted("fpr")
