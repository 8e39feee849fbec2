"""Queries without one exact answer, checked against what their purpose promises."""

from pyspark.sql import functions as F

from helpers import duckdb_frame
from postscore.plans import dashboards, training


def test_probability_quantiles_within_rank_tolerance(spark, sf_small):
    posts = dashboards.posts(spark, sf_small, ("source",)).where(F.col("p").isNotNull()).toPandas()
    got = dashboards.approx_probability_quantiles(spark, sf_small).toPandas()
    for _, row in got.iterrows():
        vals = sorted(posts[posts["source"] == row["source"]]["p"]) if row["source"] is not None else sorted(posts[posts["source"].isna()]["p"])
        n = len(vals)
        assert row["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_review_sample_is_a_sample_without_replacement(spark, sf_small):
    sample = dashboards.sampled_review_queue(spark, sf_small).toPandas()
    posts = dashboards.posts(spark, sf_small, ("class",)).toPandas()
    group = posts["class"].where(posts["class"].isin(["FAKE", "REAL"]), "OTHER")
    sizes = group.value_counts().to_dict()
    assert sample["document_id"].is_unique
    assert sample["class_group"].value_counts().to_dict() == {g: min(100, n) for g, n in sizes.items()}
    owner = dict(zip(posts["document_id"], group))
    assert all(owner[d] == g for d, g in zip(sample["document_id"], sample["class_group"]))


def _label_counts(sf_small):
    return duckdb_frame(
        sf_small,
        "WITH p AS (SELECT DISTINCT ON (post_id) * FROM training_posts WHERE text IS NOT NULL AND label IS NOT NULL) "
        "SELECT post_id % 5 = 0 AS held, source, label, count(*) AS n FROM p GROUP BY ALL",
    )


def test_production_training_counts_and_quality(spark, sf_small):
    row = training.train_production_model(spark, sf_small).first()
    counts = _label_counts(sf_small)
    held = counts[counts["held"]]
    assert row["n_test"] == held["n"].sum()
    assert row["n_train"] == counts[~counts["held"]]["n"].sum()
    if held.groupby("label")["n"].sum().min() >= 50:
        assert row["auc"] >= 0.75


def test_alternative_model_quality(spark, sf_small):
    row = training.train_alternative_classifier(spark, sf_small).first()
    counts = _label_counts(sf_small)
    held = counts[counts["held"]]
    assert row["n_test"] == held["n"].sum()
    if held.groupby("label")["n"].sum().min() >= 50:
        assert row["auc"] >= 0.7


def test_cross_source_counts(spark, sf_small):
    got = {r["source"]: r for r in training.cross_source_generalization(spark, sf_small).collect()}
    counts = _label_counts(sf_small)
    held = counts[counts["held"]].groupby("source")["n"].sum().to_dict()
    assert {s: r["n"] for s, r in got.items()} == held
    assert all(r["auc"] >= 0.7 for r in got.values() if r["n"] >= 100)


def test_regularization_choice_has_the_best_auc(spark, sf_small):
    first = sorted(training.tune_regularization(spark, sf_small).collect())
    assert [r.reg_param for r in first] == sorted(training.REG_GRID)
    assert [r.mean_auc for r in first if r.chosen] == [max(r.mean_auc for r in first)]
