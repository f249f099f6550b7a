"""How posts spread: cascades of repeated posts, influential authors and coordinated campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.text import clean_text, tokenize
from polarity.operators.graphs import connected_components, link_ranks, trace_roots
from polarity.operators.joins import join_hot
from polarity.plans.jobs import latest_fetches
from polarity.sources.tables import materialize

HOUR = 3600


def retweet_cascades(raw: DataFrame) -> DataFrame:
    """``tweet_id, root_id, depth, cascade_size``: where each post's chain of repeated posts begins.

    Each post counts once, by its latest fetch.  A post that repeats none is its
    own root at depth 0.  A root may be missing from ``raw``.  Posts whose chain leads
    into a circle have nulls.
    """
    posts = latest_fetches(raw, ["retweet_of"]).select(F.col("tweet_id").alias("node"), F.col("retweet_of").alias("parent"))
    traced = trace_roots(posts)
    sizes = traced.where("root IS NOT NULL").groupBy("root").agg(F.count("*").alias("cascade_size"))
    return join_hot(traced, sizes, "root").select(
        F.col("node").alias("tweet_id"), F.col("root").alias("root_id"), "depth", "cascade_size")


def author_influence(raw: DataFrame) -> DataFrame:
    """``user_id, n_links, rank``: how much others repeat and answer each author, weighted by their own rank.

    Each post counts once, by its latest fetch, and links its author to those of
    the posts that it repeats and answers, unless they are missing or the same.
    """
    posts = materialize(latest_fetches(raw, ["user_id", "retweet_of", "reply_to"]), "latest-posts")
    # Counted before the join, so a post that draws very many others is joined once for each of their authors.
    drawn = posts.select(F.col("user_id").alias("a"), F.explode(F.array("retweet_of", "reply_to")).alias("tweet_id")).where(
        "tweet_id IS NOT NULL").groupBy("a", "tweet_id").agg(F.count("*").alias("n"))
    links = join_hot(drawn, posts.select("tweet_id", F.col("user_id").alias("b")), "tweet_id", "inner").where("a != b")
    links = materialize(links.groupBy("a", "b").agg(F.sum("n").alias("n")), "author-links")
    ranks = link_ranks(posts.select(F.col("user_id").alias("node")).distinct(), links)
    received = links.groupBy(F.col("b").alias("node")).agg(F.sum("n").alias("n_links"))
    return ranks.join(received, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "rank")


def _link_in_time(posts: DataFrame, group: list[str]) -> DataFrame:
    """Links ``(a, b)`` that join, within each ``group``, all posts of different authors at most an hour apart.

    Ordered by time, each post is linked to the nearest earlier and the nearest
    later post by somebody else.  Any other two are then joined over these.
    """
    order = Window.partitionBy(*group).orderBy("at", "post_id")
    links = None
    for step, rows in ((F.lag, (Window.unboundedPreceding, 0)), (F.lead, (0, Window.unboundedFollowing))):
        beside = step(F.struct("at", "post_id", "user_id")).over(order)
        pick = F.last if step is F.lag else F.first
        marked = posts.withColumn("beside", beside).withColumn(
            "somebody", F.when(F.col("beside.user_id") != F.col("user_id"), F.col("beside")))
        found = marked.withColumn("somebody", pick("somebody", ignorenulls=True).over(order.rowsBetween(*rows))).where(
            F.abs(F.col("at") - F.col("somebody.at")) <= HOUR * 1_000_000).select(F.col("post_id").alias("a"), F.col("somebody.post_id").alias("b"))
        links = found if links is None else links.unionByName(found)
    return links


def coordinated_posts(posts: DataFrame, shared_percent: int = 80) -> DataFrame:
    """``post_id, group_id, n_posts, n_authors`` of the posts that others nearly repeated within an hour.

    Two posts are near copies if their authors differ, they are at most an hour
    apart and ``shared_percent`` of all their different cleaned words are in both.
    Chains of near copies form a group, named after its smallest post.  Copies of
    a ``post_id`` count once; posts without words take no part.

    Posts with the same words are one entry of the search, in each hour and the
    next.  Two entries can only be near copies if their rarest words overlap, so
    only those that share one of these are compared.
    """
    words = F.array_sort(F.array_distinct(tokenize(clean_text(F.col("tweets")))))
    hour = F.floor(F.unix_seconds("posted_at") / HOUR)
    dated = posts.where("tweets IS NOT NULL").dropDuplicates(["post_id"]).select(
        "post_id", "user_id", F.unix_micros("posted_at").alias("at"), F.explode(F.array(hour, hour + 1)).alias("hour"),
        F.array_remove(words, "").alias("words")).where(F.size("words") > 0)
    dated = materialize(dated.withColumn("entry", F.md5(F.array_join("words", " ").cast("binary"))), "dated-posts")

    entries = materialize(dated.groupBy("entry").agg(F.any_value("words").alias("words")), "word-sets")
    each = entries.select("entry", F.size("words").alias("size"), F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count("*").alias("n"))
    rare = join_hot(each, common, "word", "inner").groupBy("entry", "size").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    must_share = F.ceil(F.col("size") * shared_percent / 100)
    rare = rare.select("entry", "size", F.explode(F.slice("words", 1, F.col("size") - must_share + 1)).alias("rare"))
    present = dated.groupBy("entry", "hour").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    keyed = materialize(rare.join(present, "entry").select("entry", "size", "hour", "low", "high", "rare.word"), "rare-words")
    one, two = keyed.alias("one"), keyed.alias("two")
    near_size = F.least("one.size", "two.size") * 100 >= F.greatest("one.size", "two.size") * shared_percent
    several = F.least("one.low", "two.low") != F.greatest("one.high", "two.high")
    pairs = one.join(two, ["word", "hour"]).where((F.col("one.entry") < F.col("two.entry")) & near_size & several).select(
        "hour", F.col("one.entry").alias("entry"), F.col("two.entry").alias("other")).distinct()
    shared = F.size(F.array_intersect("words", "words2"))
    near = pairs.join(entries, "entry").join(
        entries.select(F.col("entry").alias("other"), F.col("words").alias("words2")), "other").where(
        shared * 100 >= (F.size("words") + F.size("words2") - shared) * shared_percent)
    near = materialize(near.select("hour", "entry", "other"), "near-sets")

    timed = dated.select("post_id", "user_id", "at", "hour", "entry")
    mixed = near.withColumn("member", F.explode(F.array("entry", "other"))).join(
        timed.withColumnRenamed("entry", "member"), ["hour", "member"])
    links = _link_in_time(timed, ["entry", "hour"]).unionByName(_link_in_time(mixed, ["entry", "other", "hour"]))
    groups = materialize(connected_components(links), "campaigns")
    members = join_hot(groups.withColumnRenamed("node", "post_id"), timed.select("post_id", "user_id").distinct(), "post_id", "inner")
    # Authors are counted in two steps, so a large group is not gathered in one task.
    sizes = members.groupBy("component", "user_id").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.sum("n").alias("n_posts"), F.count("*").alias("n_authors"))
    return join_hot(groups, sizes, "component").select(
        F.col("node").alias("post_id"), F.col("component").alias("group_id"), "n_posts", "n_authors")
