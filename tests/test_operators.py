"""Exact grouped median, set-similarity join and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from postscore.operators.graph import connected_components
from postscore.operators.quantiles import lower_median


def test_lower_median_is_exact(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([rng.random(), float(rng.randint(0, 5))])) for g in "abc" for _ in range(rng.randint(1, 400))]
    rows += [("d", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["v"] for r in lower_median(df, ["g"], "v").collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_components_are_transitive(spark):
    links = [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", "t3"), ("e", "t3"), ("f", "t9")]
    df = spark.createDataFrame(links, "author string, norm string")
    got = {r["author"]: (r["group_id"], r["group_size"]) for r in connected_components(df, "author", "norm", 2).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_components_single_group(spark):
    df = spark.createDataFrame([(f"n{i}", f"i{i // 2}") for i in range(10)] + [(f"n{i}", f"j{(i + 1) // 2}") for i in range(10)], "n string, i string")
    got = connected_components(df, "n", "i", 3).select(F.countDistinct("group_id")).first()[0]
    assert got == 1


def test_upsert_keeps_latest_and_inserts_new(spark, tmp_path):
    from postscore.operators.snapshots import upsert_latest

    root = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1, "old"), ("b", 1, "b1")], "k string, t int, v string")
    upsert_latest(first, root, key="k", order=["t"])
    second = spark.createDataFrame([("a", 2, "new"), ("c", 1, "c1"), ("b", 0, "stale")], "k string, t int, v string")
    got = {r["k"]: r["v"] for r in upsert_latest(second, root, key="k", order=["t"]).collect()}
    assert got == {"a": "new", "b": "b1", "c": "c1"}


def test_replace_groups_leaves_other_groups(spark, tmp_path):
    from postscore.operators.snapshots import replace_groups

    root = str(tmp_path / "scores")
    replace_groups(spark.createDataFrame([(1, "m1", 0.1), (1, "m2", 0.2)], "id int, model string, p double"), root, "model", ["m1", "m2"])
    out = replace_groups(spark.createDataFrame([(1, "m1", 0.9)], "id int, model string, p double"), root, "model", ["m1"])
    got = sorted((r["model"], r["p"]) for r in out.collect())
    assert got == [("m1", 0.9), ("m2", 0.2)]
