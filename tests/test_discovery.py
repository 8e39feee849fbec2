"""Amplified accounts against a dense solution, and emerging terms at their threshold."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from postscore.operators.ranking import weighted_ranks
from postscore.plans import discovery
from postscore.schemas import RAW_TWEET_SCHEMA


def dense(links):
    nodes = sorted({x for a, b, _ in links for x in (a, b)})
    n = len(nodes)
    passed = np.zeros((n, n))
    for a, b, w in links:
        passed[nodes.index(b), nodes.index(a)] += w
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("shape", ["random", "ring", "star"])
def test_ranks_equal_dense_solution(spark, shape):
    rng = random.Random(2)
    names = [f"n{i}" for i in range(40)]
    links = {
        "random": [(*rng.sample(names, 2), rng.randint(1, 9)) for _ in range(90)],
        # A closed chain of unequal weights passes scores on for longest.
        "ring": [(names[i], names[(i + 1) % 12], 1) for i in range(12)] + [(names[20], names[0], 5)],
        "star": [("hot", n, 1) for n in names] + [(n, "hot", 2) for n in names[:5]],
    }[shape]
    df = spark.createDataFrame([*links, (None, "n1", 3), ("n1", None, 3)], "a string, b string, w int")
    got = {r.node: r.score for r in weighted_ranks(df).collect()}
    assert got == pytest.approx(dense(links), rel=1e-4) and sum(got.values()) == pytest.approx(1)


def test_no_links_give_no_ranks(spark):
    assert weighted_ranks(spark.createDataFrame([], "a string, b string, w int")).count() == 0


def test_retweets_link_authors_to_named_accounts(spark):
    # Made-up tweets.
    users = [("1", "One", "one"), ("2", "Two", "two"), ("3", "Also two", "two"), (None, "No id", "two"), ("4", "Case", "Two")]
    tweet = lambda author, id_, text: ((author, None, id_, text, None, None, None), (users,), None)
    rows = [
        tweet("1", "a", "RT @two: hello"),
        tweet("1", "a", "RT @two: hello"),
        tweet("1", "b", "RT @two: again"),
        tweet("2", "c", "RT @two: myself"),
        tweet("2", "d", "rt @one: lower case"),
        tweet("2", None, "RT @one: no id"),
        tweet(None, "e", "RT @one: no author"),
        tweet("2", "f", None),
        (None, None, None),
    ]
    got = {tuple(r) for r in discovery.retweet_links(spark.createDataFrame(rows, RAW_TWEET_SCHEMA)).collect()}
    assert got == {("1", "2", 2), ("1", "3", 2), ("2", "3", 1)}


def test_terms_emerge_at_three_times_their_share(spark, tmp_path):
    start, rows = datetime(2026, 3, 1, tzinfo=timezone.utc), []

    def post(day, text, times=1):
        for _ in range(times):
            rows.append((len(rows), 0, start + timedelta(days=day), f'{{"text": "{text}"}}'))

    post(0, "old", 5)
    post(1, "equal less", 1)
    post(1, "less", 1)
    post(1, "other", 28)
    # Day 8 is the last one that sees day 1; a week without posts lies between day 8 and day 16.
    post(8, "equal equal less new", 5)
    post(8, "filler", 45)
    post(16, "new", 9)
    rows.append(rows[-1])
    table = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_time timestamp, value string")
    table.write.parquet(f"{tmp_path}/document_messages.parquet")
    got = {(r.day.day, r.term, *r[2:]) for r in discovery.emerging_terms_by_day(spark, str(tmp_path)).collect()}
    # 5 of 50 against 1 of 30 is three times the share; 2 of 30 is too much before.
    assert got == {(2, "other", 28, 30, 0, 5), (9, "equal", 5, 50, 1, 30), (9, "new", 5, 50, 0, 30), (9, "filler", 45, 50, 0, 30)}
