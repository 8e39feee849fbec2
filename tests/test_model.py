"""Pinned-weight models, the vocabulary, training and the model store."""

import math

import pytest

from postscore.operators.model import (
    ModelSpec,
    ModelStore,
    build_pipeline,
    classify,
    fit_vocabulary,
    flatten_probability,
    train_classifier,
)

STOP = ("http", "https", "amp", "rt", "t", "c", "the")


def tiny(spark):
    spec = ModelSpec("tiny", -0.5, STOP, 0.5, ("hoax", "cure", "study"), (1.5, 0.5, -1.0))
    return build_pipeline(spark, spec)


def test_tiny_model_scores(spark):
    texts = ["HOAX hoax cure", "the study", "cure", "", "unseen words"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: r for r in flatten_probability(classify(df, tiny(spark))).collect()}
    expected = {"HOAX hoax cure": 3.0, "the study": -1.5, "cure": 0.0, "": -0.5, "unseen words": -0.5}
    for text, z in expected.items():
        assert got[text]["probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)
        assert got[text]["class"] == ("FAKE" if z > 0 else "REAL")


def test_model_without_terms_scores_by_intercept(spark):
    model = build_pipeline(spark, ModelSpec("bare", -0.5, STOP, 0.5, (), ()))
    row = flatten_probability(classify(spark.createDataFrame([("hoax cure",)], "text string"), model)).first()
    assert row["probability"] == pytest.approx(1 / (1 + math.exp(0.5)))


def test_saved_model_scores_identically(spark, tmp_path):
    store = ModelStore(str(tmp_path / "models"))
    store.save("tiny", tiny(spark))
    df = spark.createDataFrame([("hoax study cure",), ("nothing",)], "text string")
    a = [r["probability"]["values"] for r in classify(df, tiny(spark)).collect()]
    b = [r["probability"]["values"] for r in classify(df, store.load("tiny")).collect()]
    assert a == b


def test_model_output_check(spark):
    df = spark.createDataFrame([("x", 1.0)], "text string, prediction double")
    with pytest.raises(ValueError):
        classify(df, tiny(spark))


def test_vocabulary_ranks_by_count_then_term(spark):
    df = spark.createDataFrame([("x x x y",), ("x y",), ("y z z z z z",)], "text string")
    rows = fit_vocabulary(df, min_df=2, size=10).collect()
    assert [(r["term"], r["term_index"], r["tf"], r["df"]) for r in rows] == [("x", 0, 4, 2), ("y", 1, 3, 3)]


def test_vocabulary_does_not_depend_on_partitioning(spark):
    rows = [(f"w{i % 7} w{i % 11} w{i % 13} common",) for i in range(300)]
    df = spark.createDataFrame(rows, "text string")
    a = fit_vocabulary(df.repartition(1), min_df=5, size=12).collect()
    b = fit_vocabulary(df.repartition(7), min_df=5, size=12).collect()
    assert a == b


def test_training_separates_a_toy_corpus(spark):
    # Made-up labelled posts: FAKE ones say hoax, REAL ones say study.
    rows = [(f"hoax lie {i}", 1.0) for i in range(30)] + [(f"study data {i}", 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "text string, label double")
    model = train_classifier(df)
    scored = {r["text"]: r["class"] for r in classify(df.select("text"), model).collect()}
    assert scored["hoax lie 3"] == "FAKE" and scored["study data 3"] == "REAL"
