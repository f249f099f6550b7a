"""Cascades, influence, campaigns and histories against plain recounts on made-up and stored posts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.functions.text import clean_text
from polarity.operators import graphs
from polarity.plans import histories, jobs, queries, spreading
from polarity.sources.tables import materialize, read_table

START = dt.datetime(2026, 3, 1)
RAW = ("tweet_id long, fetched_at timestamp, created_at timestamp, user_id long, retweet_of long, reply_to long, "
       "tweets string, hashtags array<string>")


def posts(spark, rows):
    """Raw posts from (tweet_id, fetch hour, user_id, retweet_of, reply_to)."""
    return spark.createDataFrame([(t, START + dt.timedelta(hours=h), START, u, r, a, "x", None) for t, h, u, r, a in rows], RAW)


def walk(parents):
    """Root and depth of each post by following its parents one by one."""
    found = {}
    for post in parents:
        at, seen = post, []
        while at in parents and parents[at] is not None and at not in seen:
            seen.append(at)
            at = parents[at]
        found[post] = (None, None) if at in seen else (at, len(seen))
    sizes = Counter(root for root, _ in found.values())
    return {(p, r, d, sizes[r] if r is not None else None) for p, (r, d) in found.items()}


def test_cascades_equal_a_plain_walk(spark):
    rng = random.Random(3)
    chain = [(i, 0, 1, i - 1, None) for i in range(1001, 1140)]  # ends at a post that is missing
    circles = [(1, 0, 1, 2, None), (2, 0, 1, 3, None), (3, 0, 1, 1, None), (4, 0, 1, 3, None), (5, 0, 1, 5, None)]
    viral = [(i, 0, 1, 1005, None) for i in range(2000, 2600)]
    others = [(i, 0, 1, rng.choice([None, rng.randrange(3000, 3300)]), None) for i in range(3000, 3200)]
    old = [(1010, -5, 1, 7, None), (1010, 0, 1, 1009, None)]
    rows = chain + circles + viral + others + old
    latest = {r[0]: r[3] for r in sorted(rows, key=lambda r: r[1])}
    assert {tuple(r) for r in spreading.retweet_cascades(posts(spark, rows)).collect()} == walk(latest)
    assert spreading.retweet_cascades(posts(spark, [])).count() == 0


def test_stored_cascades_equal_a_plain_walk(spark, medium):
    latest = jobs.latest_fetches(read_table(spark, medium, "tweets_raw"), ["retweet_of"]).collect()
    assert {tuple(r) for r in queries.retweet_cascades(spark, medium).collect()} == walk({r.tweet_id: r.retweet_of for r in latest})


def test_influence_equals_power_iteration(spark, small):
    latest = jobs.latest_fetches(read_table(spark, small, "tweets_raw"), ["user_id", "retweet_of", "reply_to"]).collect()
    author = {r.tweet_id: r.user_id for r in latest}
    place = {u: i for i, u in enumerate(sorted(set(author.values())))}
    links = np.zeros((len(place), len(place)))
    for r in latest:
        for target in (r.retweet_of, r.reply_to):
            if target in author and author[target] != r.user_id:
                links[place[r.user_id], place[author[target]]] += 1
    out = links.sum(axis=1)
    rank = np.full(len(place), 1 / len(place))
    for _ in range(400):
        rank = 0.15 / len(place) + 0.85 * (rank[out == 0].sum() / len(place) + (rank[out > 0] / out[out > 0]) @ links[out > 0])
    rows = queries.author_influence(spark, small).collect()
    assert len(rows) == len(place) and abs(sum(r.rank for r in rows) - 1) < 1e-9
    assert all(abs(r.rank - rank[place[r.user_id]]) < 1e-8 and r.n_links == links[:, place[r.user_id]].sum() for r in rows)


def every_campaign(rows):
    """Groups of near copies by comparing all pairs of (post_id, user_id, posted_at, set of words)."""
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    linked = set()
    for i, (a, user, at, words) in enumerate(rows):
        for b, other, when, more in rows[:i]:
            if user != other and abs(at - when) <= dt.timedelta(hours=1) and 5 * len(words & more) >= 4 * len(words | more):
                linked |= {a, b}
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups = defaultdict(list)
    for post, user, *_ in rows:
        if post in linked:
            groups[find(post)].append((post, user))
    return {(p, g, len(m), len({u for _, u in m})) for g, m in groups.items() for p, _ in m}


def test_campaigns_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{chr(97 + i)}" for i in range(26)]
    texts = [rng.sample(words, rng.choice([1, 4, 5, 6, 10, 11])) for _ in range(12)]
    rows = []
    for i in range(500):
        text = list(rng.choice(texts))
        if rng.random() < 0.5:
            text[rng.randrange(len(text))] = rng.choice(words)
        rng.shuffle(text)
        at = START + dt.timedelta(minutes=rng.randrange(0, 3000, 10))
        rows.append((i, rng.choice([1, 1, 1, rng.randrange(40)]), at, " ".join(text + text[:1]).upper()))
    rows += [(900, 1, START, None), (901, 2, START, None), (902, 1, START, "!!!"), (903, 2, START, "!!!"), rows[0]]
    table = spark.createDataFrame(rows, "post_id long, user_id long, posted_at timestamp, tweets string")
    expected = every_campaign([(p, u, at, set(t.lower().split())) for p, u, at, t in rows[:500]])
    assert len(expected) > 100
    assert {tuple(r) for r in spreading.coordinated_posts(table).collect()} == expected
    assert spreading.coordinated_posts(table.limit(0)).count() == 0


def test_stored_campaigns_equal_comparing_all_pairs(spark, medium):
    table = read_table(spark, medium, "topic_posts").dropDuplicates(["post_id"]).withColumn("clean", clean_text(F.col("tweets")))
    rows = [(r.post_id, r.user_id, r.posted_at, set(r.clean.split())) for r in table.where("clean != ''").collect()]
    assert {tuple(r) for r in queries.coordinated_posts(spark, medium).collect()} == every_campaign(rows)


def test_context_is_the_authors_last_earlier_post(spark, small):
    asked = {r.post_id: r for r in read_table(spark, small, "topic_posts").collect()}
    by_author = defaultdict(list)
    for r in jobs.latest_fetches(read_table(spark, small, "tweets_raw"), ["user_id", "created_at", "tweets"]).collect():
        by_author[r.user_id].append((r.created_at, r.tweet_id, r.tweets))
    expected = set()
    for post, r in asked.items():
        at, previous, text = max((p for p in by_author[r.user_id] if p[0] < r.posted_at), key=lambda p: p[:2], default=(None,) * 3)
        expected.add((post, r.user_id, previous, at, text))
    assert {tuple(r) for r in queries.message_context(spark, small).collect()} == expected


def test_context_at_equal_times_and_over_days(spark):
    day = dt.timedelta(days=1)
    raw = spark.createDataFrame([(1, START, START, 5, None, None, "a", None), (2, START, START, 5, None, None, None, None),
                                 (3, START, START + 3 * day, 5, None, None, "late", None)], RAW)
    asked = spark.createDataFrame([(10, 5, START), (11, 5, START + 2 * day), (12, 5, START + 3 * day), (13, 6, START + day),
                                   (14, 5, START + 3 * day + dt.timedelta(microseconds=1))], "post_id long, user_id long, posted_at timestamp")
    found = {r.post_id: (r.previous_id, r.previous_tweets) for r in histories.message_context(asked, raw).collect()}
    assert found == {10: (None, None), 11: (2, None), 12: (2, None), 13: (None, None), 14: (3, "late")}


def test_hashtag_audience_is_close_and_merges_any_days(spark, medium):
    users, count = defaultdict(set), Counter()
    for r in jobs.latest_fetches(read_table(spark, medium, "tweets_raw"), ["user_id", "created_at", "hashtags"]).collect():
        for tag in {t.lower() for t in r.hashtags or () if t}:
            users[tag, r.created_at.date()].add(r.user_id)
            count[tag, r.created_at.date()] += 1
    summaries = histories.hashtag_days(read_table(spark, medium, "tweets_raw")).cache()
    merged = lambda tag, first, last: len(set().union(*(u for (t, d), u in users.items() if t == tag and first <= d <= last)))
    rows = histories.hashtag_audience(summaries).collect()
    assert {(r.tag, r.day): r.n_posts for r in rows} == count
    for r in rows:
        assert r.authors == pytest.approx(len(users[r.tag, r.day]), rel=0.05)
        assert r.authors_7d == pytest.approx(merged(r.tag, r.day - dt.timedelta(days=6), r.day), rel=0.05)
    first, last = dt.date(2026, 2, 10), dt.date(2026, 3, 20)
    for r in histories.audience(summaries, first, last).collect():
        assert r.authors == pytest.approx(merged(r.tag, first, last), rel=0.05)


def test_current_posts_do_not_depend_on_batches(spark, small, scratch):
    raw = read_table(spark, small, "tweets_raw")
    moved = raw.orderBy("tweet_id").limit(20).withColumn("created_at", F.col("created_at") - F.expr("INTERVAL 3 DAYS")).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 90 DAYS")).withColumn("like_count", F.lit(None).cast("long"))
    batches = [raw.unionByName(moved).where(F.pmod(F.xxhash64("tweet_id", "fetched_at"), F.lit(3)) == i) for i in range(3)]
    tables = []
    for number, order in enumerate([(0, 1, 2), (2, 1, 0, 1, 2)]):
        for i in order:
            histories.upsert_posts(batches[i], f"{scratch}/{number}")
        tables.append(Counter(map(repr, histories.read_current(spark, f"{scratch}/{number}").select(*raw.columns).collect())))
    latest = {}
    for r in raw.unionByName(moved).collect():
        if r.tweet_id not in latest or latest[r.tweet_id].fetched_at < r.fetched_at:
            latest[r.tweet_id] = r
    assert tables[0] == tables[1] == Counter(map(repr, latest.values()))


def test_rounds_of_ranks_are_not_sent_through_the_driver(spark, monkeypatch):
    plans = []

    def keep(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, name)

    monkeypatch.setattr(graphs, "materialize", keep)
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    graphs.link_ranks(nodes, spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "a long, b long, n long"), tolerance=0.5)
    rounds = [plan for name, plan in plans if name == "ranks"][1:]
    assert rounds and not any("Broadcast" in plan for plan in rounds)
