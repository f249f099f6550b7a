"""Row selection, validation and keyed splitting of post tables.

All of these are narrow projections and filters, so Catalyst pushes them into
the Parquet scan (only the needed columns are read; ``IS NULL`` tests become
pushed filters) and no shuffle is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1, 2)
CORRUPT = "_corrupt_record"


def select_text(df: DataFrame, text: str = "tweets", keys: Sequence[str] = ()) -> DataFrame:
    """Keep the keys and the text column, cast to string and otherwise unchanged."""
    return df.select(*keys, F.col(text).cast("string").alias(text))


def resolve_column(df: DataFrame, column: str | int) -> str:
    """Name of a column given by name or by position.

    Positions skip Spark's ``_corrupt_record`` column, which JSON reads add in
    front of lower-case field names when a line is malformed.
    """
    if isinstance(column, int):
        names = [c for c in df.columns if c != CORRUPT]
        return names[column]
    if column not in df.columns:
        raise ValueError(f"no column {column!r} in {df.columns}")
    return column


def select_labelled(
    df: DataFrame,
    label: str | int = "label",
    text: str | int = "tweets",
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Pick a label and a text column, as ``keys..., label, tweets``, values as stored."""
    label_name = resolve_column(df, label)
    text_name = resolve_column(df, text)
    return df.select(
        *keys,
        F.col(label_name).cast("bigint").alias("label"),
        F.col(text_name).cast("string").alias("tweets"),
    )


def valid_rows(df: DataFrame, text: str = "tweets") -> DataFrame:
    """Rows whose text can be cleaned: the text is not null.  Blank and junk texts stay."""
    return df.where(F.col(text).isNotNull())


def rejected_rows(df: DataFrame, text: str = "tweets") -> DataFrame:
    """Rows the cleaner rejects: the text is null.  The complement of ``valid_rows``."""
    return df.where(F.col(text).isNull())


def row_counts(df: DataFrame, text: str = "tweets") -> DataFrame:
    """One row: ``clean`` rows with a text and ``rejected`` rows without, in one pass."""
    t = F.col(text)
    return df.agg(
        F.count(t).cast("bigint").alias("clean"),
        F.count_if(t.isNull()).cast("bigint").alias("rejected"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """The first ``n`` rows by ``order_by``, for a quick look.

    Spark plans this as a top-n per task and a merge of those few rows, so the
    table is neither sorted nor collected whole.
    """
    return df.orderBy(*order_by).limit(n)


def good_label(c: Column) -> Column:
    """True when a label is one of the three classes (never null)."""
    return c.isNotNull() & c.isin(*CLASSES)


def label_problem(df: DataFrame, text: str = "tweets",
                  labels: Sequence[str] = ("label", "label_lexical")) -> Column:
    """Why a labelled row cannot be used, or null when it can.

    ``null_text`` first, then ``bad_<label column>`` for the first label
    column that is null or not a class.
    """
    expr = F.when(F.col(text).isNull(), F.lit("null_text"))
    for name in labels:
        expr = expr.when(~good_label(F.col(name)), F.lit(f"bad_{name}"))
    return expr


def validate_labelled(df: DataFrame, text: str = "tweets",
                      labels: Sequence[str] = ("label", "label_lexical"),
                      keys: Sequence[str] = ("id",)) -> DataFrame:
    """Every row a supervised job must not use, with the reason and the row as given."""
    reason = label_problem(df, text, labels)
    return (
        df.select(*keys, reason.alias("reason"), *labels, text)
        .where(F.col("reason").isNotNull())
    )


def usable_labelled(df: DataFrame, label: str = "label", text: str = "tweets") -> DataFrame:
    """Rows a job on ``label`` can learn from: a class label and a non-null text.

    A bad value in another label column does not matter here.
    """
    return df.where(good_label(F.col(label)) & F.col(text).isNotNull())


def split_u(key: Column, seed: int = 11) -> Column:
    """Uniform draw in ``[0, 1)`` from a key: the first 8 hex digits of
    ``md5("<seed>:<key>")`` as an unsigned number over 2^32.

    It depends only on the key, so a split on it is reproducible, needs no
    shuffle and does not change with row order or partitioning; copies of a
    key fall on one side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_side(key: Column, train_weight: float, seed: int = 11) -> Column:
    """``'train'`` when the key's draw is below ``train_weight``, else ``'test'``."""
    return F.when(split_u(key, seed) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, weights: Sequence[float], key: str, seed: int = 11) -> list[DataFrame]:
    """Disjoint split by normalised cumulative ``weights`` over the key's draw."""
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must add up to a positive number")
    u = split_u(F.col(key), seed)
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = 1.0 if i == len(weights) - 1 else low + w / total
        cond = u >= F.lit(low)
        if i < len(weights) - 1:
            cond = cond & (u < F.lit(high))
        parts.append(df.where(cond))
        low = high
    return parts


def random_split(df: DataFrame, weights: Sequence[float], seed: int = 11) -> list[DataFrame]:
    """Spark's unkeyed random split; membership can change with partitioning."""
    return df.randomSplit(list(weights), seed=seed)
