"""A sentiment lexicon for every word of the posts, learnt from the few words that labelled posts contain.

Words of labelled posts have known values.  Any other word takes the weighted mean
of the words it shares posts with, which in turn depend on each other, so the
values solve a system of linear equations.  It is solved by conjugate gradients.
The pairs of words are never listed: a step sums the values of each post's words
and hands the sums back to the words, which takes time in proportion to the posts'
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions.text import clean_text, tokenize
from polarity.operators.datasets import CLASSES
from polarity.plans.jobs import latest_posts
from polarity.sources.tables import materialize

TOLERANCE = 1e-7


def seed_words(train: DataFrame, label: str = "label") -> DataFrame:
    """``word, p_0, p_1, p_2``: how the occurrences of each word divide among the labels of the posts that hold it."""
    words = train.select(F.col(label).alias("label"), F.explode(tokenize(F.col("tweets"))).alias("word")).where("word != ''")
    return words.groupBy("word").agg(*[F.avg((F.col("label") == c).cast("double")).alias(f"p_{c}") for c in CLASSES])


def post_words(raw: DataFrame) -> DataFrame:
    """``post, n, size, word``: the different words of the cleaned posts, posts with the same words merged into one.

    ``n`` is the number of such posts and ``size`` that of their words; posts
    with a single word link nothing and are left out.
    """
    texts = latest_posts(raw, []).select(clean_text(F.col("tweets")).alias("text"))
    merged = texts.groupBy(F.array_sort(F.array_distinct(tokenize(F.col("text")))).alias("words")).agg(F.count("*").alias("n"))
    # Filtered once written: Spark would move the filter to the raw posts and clean each of them several times for it.
    merged = materialize(merged.withColumn("post", F.monotonically_increasing_id()), "word-sets").where(F.size("words") > 1)
    return merged.select("post", "n", F.size("words").alias("size"), F.explode("words").alias("word"))


def spread_values(tokens: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``word, p_0, p_1, p_2`` of the words of ``tokens`` (as ``post_words``) that are no seeds but linked to one over others.

    Each value differs from the weighted mean of its neighbours by at most ``tolerance``.
    """
    p = [f"p_{c}" for c in CLASSES]
    marked = materialize(tokens.join(seeds, "word", "left"), "post-words")
    known = marked.groupBy("post").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"s_{c}") for c in p])
    new = marked.where("p_0 IS NULL").select("post", "n", "size", "word")
    # degree: the weight of all links of a word; r: what its seeds add; z: r per weight; d: where to go next; x: the value.
    state = new.join(known, "post").groupBy("word").agg(
        F.sum(F.col("n") * (F.col("size") - 1)).alias("degree"), *[F.sum(F.col("n") * F.col(f"s_{c}")).alias(f"r_{c}") for c in p])
    state = materialize(state.select("word", "degree", *[f"r_{c}" for c in p], *[F.lit(0.0).alias(f"x_{c}") for c in p],
                                     *[(F.col(f"r_{c}") / F.col("degree")).alias(f"d_{c}") for c in p]), "lexicon")
    # Only words that share a post with another new word depend on each other.
    shared = new.groupBy("post").agg(F.count("*").alias("k")).where("k > 1")
    new = materialize(new.join(shared, "post").select("post", "n", "word"), "new-words")

    def measure(state: DataFrame) -> tuple[list[float], float]:
        r, degree = [F.col(f"r_{c}") for c in p], F.col("degree")
        row = state.agg(*[F.sum(x * x / degree) for x in r], F.max(F.greatest(*[F.abs(x / degree) for x in r]))).first()
        return [v or 0.0 for v in row[:-1]], row[-1] or 0.0

    size, worst = measure(state)
    while worst > tolerance:
        sums = new.join(state.select("word", *[f"d_{c}" for c in p]), "word").groupBy("post").agg(
            *[F.sum(f"d_{c}").alias(f"t_{c}") for c in p])
        around = new.join(sums, "post").groupBy("word").agg(
            F.sum("n").alias("posts"), *[F.sum(F.col("n") * F.col(f"t_{c}")).alias(f"t_{c}") for c in p])
        moved = materialize(state.join(around, "word", "left").select("*", *[(
            (F.col("degree") + F.coalesce("posts", F.lit(0))) * F.col(f"d_{c}") - F.coalesce(f"t_{c}", F.lit(0.0))).alias(f"q_{c}")
            for c in p]).drop("posts", *[f"t_{c}" for c in p]), "lexicon-step")
        along = moved.agg(*[F.sum(F.col(f"d_{c}") * F.col(f"q_{c}")) for c in p]).first()
        step = {c: s / a if a else 0.0 for c, s, a in zip(p, size, along)}
        state = moved.select("word", "degree", *[(F.col(f"r_{c}") - step[c] * F.col(f"q_{c}")).alias(f"r_{c}") for c in p],
                             *[(F.col(f"x_{c}") + step[c] * F.col(f"d_{c}")).alias(f"x_{c}") for c in p], *[f"d_{c}" for c in p])
        before = size
        size, worst = measure(state)
        keep = {c: s / b if b else 0.0 for c, s, b in zip(p, size, before)}
        state = state.select("word", "degree", *[f"r_{c}" for c in p], *[f"x_{c}" for c in p], *[
            (F.col(f"r_{c}") / F.col("degree") + keep[c] * F.col(f"d_{c}")).alias(f"d_{c}") for c in p])
    total = sum(F.col(f"x_{c}") for c in p)
    # The values of a word add up to 1 if a chain of links joins it to a seed, and stay 0 otherwise.
    return state.where(total > 0.5).select("word", *[(F.col(f"x_{c}") / total).alias(c) for c in p])


def sentiment_lexicon(raw: DataFrame, train: DataFrame, label: str = "label") -> DataFrame:
    """``word, seed, p_0, p_1, p_2`` for the words of ``train`` (the seeds) and of the raw posts.

    Each post counts once, by its latest fetch.  Two words are linked by the
    posts that hold both.  Words that no chain of links joins to a seed are left
    out; case matters.
    """
    seeds = materialize(seed_words(train, label), "seed-words")
    found = spread_values(post_words(raw), seeds)
    named = lambda df, seed: df.select("word", F.lit(seed).alias("seed"), *[f"p_{c}" for c in CLASSES])
    return named(seeds, True).unionByName(named(found, False))
