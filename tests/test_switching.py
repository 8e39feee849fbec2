"""Models that take over while messages are scored."""

from datetime import datetime, timedelta, timezone

from postscore.operators.model import ModelSpec, build_pipeline
from postscore.operators.snapshots import append_changes, read_appended
from postscore.plans.service import RunFolders
from postscore.streaming.runner import run_available
from postscore.streaming.switching import SCORED, switching_stream

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
MESSAGES = "msg_partition int, msg_offset bigint, msg_time timestamp, value string"


def test_new_model_takes_over_between_batches(spark):
    run = RunFolders(spark, "switch")
    weights = {"a": 1.0, "b": -1.0, "c": 2.0}
    specs = {m: ModelSpec(m, 0.0, (), 0.5, ("word",), (w,)) for m, w in weights.items()}
    trained = [("a", DAY + timedelta(days=1)), ("b", DAY + timedelta(days=1))]
    folder = run.table("messages")

    def arrive(offset, *messages):
        rows = [(0, offset + i, DAY + timedelta(days=day), value) for i, (day, value) in enumerate(messages)]
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(MESSAGES).parquet(folder)
        versions = lambda: spark.createDataFrame(trained, "model_id string, trained_at timestamp")
        load = lambda m: build_pipeline(spark, specs[m])
        run_available([switching_stream(stream, versions, load, run.table("scored"), run.checkpoints("scored"))])

    post = '{"document_id": "d", "text": "word"}'
    arrive(0, (0, post), (1, post), (2, '{"text": null}'), (2, "broken"), (2, None))
    trained.append(("c", DAY + timedelta(days=3)))
    arrive(5, (2.9, post), (3, post), (9, post))
    rows = read_appended(spark, run.table("scored"), spark.createDataFrame([], SCORED).schema).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.model_id, r["class"], r.reason) for r in rows] == [
        (0, None, None, "no_model"),
        (1, "b", "REAL", None),
        (2, None, None, "no_text"),
        (3, None, None, "not_object"),
        (4, None, None, "not_object"),
        (5, "b", "REAL", None),
        (6, "c", "FAKE", None),
        (7, "c", "FAKE", None),
    ]
    assert [r.value for r in rows] == [post, None, '{"text": null}', "broken", None, None, None, None]


def test_repeated_batch_counts_once(spark):
    table = RunFolders(spark, "repeated").table("rows")
    for batch, rows in ((0, [1, 1]), (1, [2]), (1, [2, 3])):
        append_changes(spark.createDataFrame([(r,) for r in rows], "n int"), batch, table)
    got = read_appended(spark, table, spark.createDataFrame([], "n int").schema)
    assert sorted(r.n for r in got.collect()) == [1, 1, 2, 3]
