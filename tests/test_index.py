"""Updates of the search index by part; all messages are made up for the tests."""

import json
from datetime import datetime, timedelta

import pytest

from postscore.operators.model import ModelSpec, build_pipeline
from postscore.operators.snapshots import snapshots
from postscore.plans.index import read_index, update_index


@pytest.fixture(scope="module")
def model(spark):
    return build_pipeline(spark, ModelSpec("m", 0.0, (), 0.5, ("bad",), (2.0,)))


def batch(spark, *posts):
    rows = [(0, t, datetime(2026, 3, 1) + timedelta(minutes=t), json.dumps({"document_id": i, "text": text})) for i, t, text in posts]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_time timestamp, value string")


def test_updates_equal_one_build_and_leave_other_parts_alone(spark, model, tmp_path):
    root, whole = f"{tmp_path}/parts", f"{tmp_path}/whole"
    batches = [
        batch(spark, *((f"d{i}", i, "good") for i in range(50)), ("d1", 60, "bad"), (None, 61, "no id"), ("x", 62, None)),
        # Sent again as it was; then an older, different message arrives late and must not win.
        batch(spark, ("d2", 200, "good")),
        batch(spark, ("d2", 100, "bad"), ("d3", 101, "bad"), ("new", 102, "bad"), ("d4", 103, "good"), ("d1", 30, "old")),
    ]
    changes = [{r.document_id: r.change for r in update_index(b, model, root).collect()} for b in batches]
    assert set(changes[0].values()) == {"added"} and len(changes[0]) == 50
    assert changes[1:] == [{"d2": "none"}, {"d2": "none", "d3": "replaced", "new": "added", "d4": "none", "d1": "none"}]
    written = [len(list((tmp_path / "parts/documents" / f"v={n}").glob("part=*"))) for n in snapshots(spark, f"{root}/documents")[1]]
    assert len(written) == 2 and written[1] <= 2 < written[0]
    assert set(r.change for r in update_index(batches[2], model, root).collect()) == {"none"}
    assert len(snapshots(spark, f"{root}/documents")[1]) == 2

    update_index(batches[0].union(batches[1]).union(batches[2]), model, whole)
    columns = ["document_id", "text", "class", "probability"]
    got, want = (sorted(map(tuple, read_index(spark, r).select(*columns).collect())) for r in (root, whole))
    assert got == want and len(got) == 51
