"""Repair of misshapen messages; all messages are made up for the tests."""

import json
from datetime import datetime

from postscore.operators.repair import repaired_documents
from postscore.schemas import DOCUMENT_COLUMNS
from postscore.sources.topics import encode_messages

SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, value string"


def messages(spark, values):
    now = datetime(2026, 3, 1)
    return spark.createDataFrame([(0, i, now, v) for i, v in enumerate(values)], SCHEMA)


def test_each_fault_is_repaired_once(spark):
    good = {"text": "a", "source": "twitter", "document_id": "d", "created_at": "2026-03-01T10:00:00.000Z", "location": [1.5, None]}
    without_id = {k: v for k, v in good.items() if k != "document_id"}
    cases = [
        (good, None),
        ([good], good),
        ([good, good], None),
        ([[good]], None),
        ([], None),
        (without_id, None),
        (without_id | {"tweet_id": 12}, good | {"document_id": "tweet_12"}),
        (without_id | {"tweet_id": "x", "source": "reddit"}, good | {"document_id": "redditcomment_x", "source": "reddit"}),
        (without_id | {"tweet_id": "x", "source": "news"}, good | {"document_id": "news_x", "source": "news"}),
        (without_id | {"tweet_id": "x", "source": None}, None),
        (good | {"created_at": "2026-03-29 02:30:00"}, good | {"created_at": "2026-03-29T02:30:00.000Z"}),
        (good | {"created_at": "2026-02-30 02:30:00"}, None),
        (good | {"location": "here"}, good | {"location": [None, None]}),
        (good | {"location": "[1, 2]"}, good | {"location": [None, None]}),
        (good | {"location": {"x": 1}}, good | {"location": [None, None]}),
        (good | {"location": ["a"]}, None),
        (good | {"location": None}, None),
        (good | {"text": None, "location": "here"}, None),
        ([good | {"location": 3, "created_at": "2026-03-01 10:00:00"}], good | {"location": [None, None]}),
        ("text", None),
    ]
    values = [json.dumps(v) for v, _ in cases] + [None, "", "[", '[{"text": "a"}, ]x', '{"text": "a"']
    df = messages(spark, values)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        repaired = repaired_documents(df.union(df)).orderBy("msg_offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {i: {c: w.get(c) for c in DOCUMENT_COLUMNS} for i, (_, w) in enumerate(cases) if w}
    assert {r.msg_offset: {c: r[c] for c in DOCUMENT_COLUMNS} for r in repaired} == want and len(repaired) == len(want)
    again = encode_messages(repaired_documents(df).select(*DOCUMENT_COLUMNS)).collect()
    assert repaired_documents(messages(spark, [r.value for r in again])).count() == 0
