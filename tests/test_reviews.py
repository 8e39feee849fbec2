"""Precision and recall from partial reviews, on examples worked by hand."""

import pytest

from postscore.operators.reviews import estimated_quality


def test_each_class_is_scaled_up_by_itself(spark):
    posts = lambda source, label, reviews, rest=0: [(source, label, r) for r in [*reviews, *[None] * rest]]
    rows = [
        # 10 predicted FAKE, half of the reviewed are; 30 predicted REAL, a third of the reviewed are FAKE.
        *posts("a", "FAKE", ["FAKE", "FAKE", "REAL", "REAL"], 6),
        *posts("a", "REAL", ["FAKE", "REAL", "REAL"], 27),
        *posts("unreviewed class", "FAKE", ["FAKE"]),
        *posts("unreviewed class", "REAL", [], 2),
        *posts("one class", "FAKE", ["FAKE"]),
        *posts(None, "REAL", ["REAL"]),
    ]
    got = estimated_quality(spark.createDataFrame(rows, "source string, class string, review string"), "source").collect()
    assert {r.source: tuple(r)[1:] for r in got} == {
        "a": (40, 7, 0.5, pytest.approx(5 / 15)),
        "unreviewed class": (3, 1, 1.0, None),
        "one class": (1, 1, 1.0, 1.0),
        None: (1, 1, None, None),
    }
