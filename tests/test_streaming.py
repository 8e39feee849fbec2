"""Streaming jobs: stream equals batch, fused equals two stages, feed configuration checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postscore.plans import common, service
from postscore.schemas import RESULT_COLUMNS
from postscore.operators.snapshots import archive_days
from postscore.sources.feeds import FeedConfig, FeedContext, read_feeds
from postscore.sources.tables import stream_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch(spark, sf_small):
    streamed = service.score_and_postprocess_stream(spark, sf_small)
    model = common.stored_model(spark, sf_small, common.PRODUCTION_MODEL)
    batch = common.score_results(common.valid_documents(spark, sf_small, distinct=False), model)
    assert same(streamed.select(*RESULT_COLUMNS), batch.select(*RESULT_COLUMNS))


def test_fused_equals_score_then_postprocess(spark, sf_small):
    scored = service.score_document_stream(spark, sf_small)
    flat = scored.withColumn("p", F.get(F.col("probability.values"), 1)).drop("probability").withColumnRenamed("p", "probability")
    fused = service.score_and_postprocess_stream(spark, sf_small)
    assert same(flat.select(*RESULT_COLUMNS), fused.select(*RESULT_COLUMNS))


def test_unknown_or_repeated_feed_fails_before_reading(spark, sf_small):
    ctx = FeedContext(spark, sf_small)
    with pytest.raises(ValueError, match="unknown"):
        read_feeds(ctx, [FeedConfig("twitter"), FeedConfig("mastodon")])
    with pytest.raises(ValueError, match="more than once"):
        read_feeds(ctx, [FeedConfig("twitter"), FeedConfig("twitter")])


def test_bodies_with_newlines_stay_one_message(spark, sf_small):
    bodies = service.publish_comment_bodies(spark, sf_small)
    assert bodies.where(F.col("value").contains("\n")).count() > 0
    expected = spark.read.parquet(f"{sf_small}/comment_feed.parquet").where(
        (F.lower("subreddit") == "healthdebate") & F.col("body").isNotNull()
    )
    assert bodies.count() == expected.count()


def micro_batches(spark, df, root, name):
    """The rows as a table of four files, streamed one file at a time."""
    df.repartition(4).write.parquet(f"{root}/{name}.parquet")
    return stream_table(spark, root, name, max_files_per_trigger=1)


def messages(spark, rows):
    empty = {c: None for c in ("source", "type", "author_id", "author_name", "author_username", "created_at", "location")}
    df = spark.createDataFrame(rows, "document_id string, msg_partition int, msg_offset bigint, msg_time timestamp, text string")
    return df.select("*", *[F.lit(v).cast("array<double>" if c == "location" else "string").alias(c) for c, v in empty.items()])


def test_archived_day_is_replaced_whole(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(s, t, dt.date(2026, 3, d)) for s, t, d in values], "source string, text string, day date")

    root = str(tmp_path / "archive")
    archive_days(rows(("", "a", 1), (None, "b", 1), ("x", "c", 2)), root)
    got = archive_days(rows(("x", "d", 1), ("", "e", 1)), root)
    assert sorted((r["source"], r["text"], r["day"].day) for r in got.collect()) == [("", "e", 1), ("x", "c", 2), ("x", "d", 1)]


def test_second_call_on_the_same_folders_reads_only_new_input(spark, sf_small):
    run = service.RunFolders(spark, "postprocess")
    first = service.postprocess_prediction_stream(spark, sf_small, run).count()
    again = service.RunFolders(spark, "postprocess", run.root)
    assert service.postprocess_prediction_stream(spark, sf_small, again).count() == first > 0
