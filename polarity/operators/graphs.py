"""Graphs given as tables of links: connected components, paths to the root and link ranks.

All of them pass over the links in rounds, and each round is written to the
shared work folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.operators.joins import join_hot
from polarity.sources.tables import materialize

RANK_TOLERANCE = 1e-9


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a``, ``b``), by alternating stars.

    ``component`` is the smallest node that can be reached.  Links may come in
    either direction and repeat; links from a node to itself or with a null end
    are ignored.  Each round hangs every node on the smallest node it can see,
    first among all neighbours and then among the smaller ones; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = materialize(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        stars = hung.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                           F.col("m").alias("b"))
        links = materialize(stars.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def trace_roots(nodes: DataFrame) -> DataFrame:
    """``(node, root, depth)`` for each row of ``nodes`` (``node``, unique, and ``parent``), by pointer jumping.

    The root is reached by going from parent to parent until a node has none or
    is missing from the table; it may itself be missing.  Each round doubles the
    steps that a node has looked ahead.  Nodes whose parents lead into a circle have
    null for both.
    """
    alone = F.col("parent").isNull()
    state = materialize(nodes.select("node", F.coalesce("parent", "node").alias("root"),
                                     F.when(alone, 0).otherwise(1).cast("long").alias("depth"), alone.alias("done")), "roots")
    left = None
    while (todo := state.where("NOT done").count()) and todo != left:
        # As long as one path still ends, its next stretch ends in this round: no change means only circles are left.
        left = todo
        ahead = state.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                             F.col("done").alias("ends"))
        jumped = join_hot(state.where("NOT done"), ahead, "root").select(
            "node", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done"))
        state = materialize(state.where("done").unionByName(jumped), "roots")
    ends = lambda c: F.when(F.col("done"), F.col(c)).alias(c)
    return state.select("node", ends("root"), ends("depth"))


def link_ranks(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """``(node, rank)``: the share of attention that each node gets from a reader who follows links at random.

    ``nodes`` has unique ``node``; ``links`` has unique pairs ``a``, ``b`` (from, to) of
    different nodes and ``n``, how often each occurs.  With probability
    ``1 - damping``, and always from a node without links, the reader moves to any
    node.  Ranks add up to 1; their rounds stop when all of them together
    change by no more than ``tolerance``.
    """
    total = nodes.count()
    if not total:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out = links.groupBy("a").agg(F.sum("n").alias("out"))
    shares = materialize(links.join(out, "a").select("a", "b", (F.col("n") / F.col("out")).alias("share")), "link-shares")
    nodes = nodes.join(out.select(F.col("a").alias("node"), F.lit(True).alias("links")), "node", "left")
    ranks = materialize(nodes.select("node", F.coalesce("links", F.lit(False)).alias("links"),
                                     F.lit(1 / total).alias("rank"), F.lit(1.0).alias("change")), "ranks")
    while True:
        moved, change = ranks.agg(F.sum(F.when(F.col("links"), F.col("rank"))), F.sum("change")).first()
        if change <= tolerance:
            return ranks.select("node", "rank")
        anywhere = (1 - damping * (moved or 0.0)) / total
        # Merge joins: a broadcast would pass the ranks through the driver in every round.
        given = shares.join(ranks.select(F.col("node").alias("a"), "rank").hint("merge"), "a").groupBy(F.col("b").alias("node")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("given"))
        rank = F.lit(anywhere) + damping * F.coalesce("given", F.lit(0.0))
        ranks = materialize(ranks.join(given.hint("merge"), "node", "left").select(
            "node", "links", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")), "ranks")
