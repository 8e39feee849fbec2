"""Places of messages in a topic keyed by document, also with frequent keys and many tasks."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from postscore.operators.keyed import keyed_by_document
from postscore.operators.wire import LATEST_ORDER
from postscore.plans import service
from postscore.plans.service import RunFolders
from postscore.sources.topics import read_positioned, read_topic

SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, value string"


def check(rows, partitions):
    places, of_key = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.partition].append((r.offset, *(r[c] for c in LATEST_ORDER)))
        of_key[r.key].add(r.partition)
    for found in places.values():
        found.sort()
        assert [p[0] for p in found] == list(range(len(found)))
        assert [p[1:] for p in found] == sorted(p[1:] for p in found)
    assert set(places) <= set(range(partitions))
    assert all(len(p) == 1 for key, p in of_key.items() if key is not None)


def test_order_and_balance(spark):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    # Twelve keys hold most messages, and hashing alone would put some of them together.
    key = lambda i: f"hot{i % 12}" if i % 10 < 8 else f"k{i}"
    rows = [(i % 3, i, start + timedelta(seconds=i * 7919 % 5000), f'{{"document_id": "{key(i)}", "text": "x"}}') for i in range(12000)]
    rows += [(5, i, start, value) for i, value in enumerate([None, "", "broken", "[]", '{"text": "no id"}', '{"document_id": 12}', '{"document_id": "12"}'])]
    table = spark.createDataFrame([*rows, *rows[:50]], SCHEMA).repartition(9)
    got = keyed_by_document(table).collect()
    assert Counter((r.msg_partition, r.msg_offset, r.value) for r in got) == Counter((r[0], r[1], r[3]) for r in rows)
    check(got, 12)
    sizes = Counter(r.partition for r in got)
    assert len(sizes) == 12 and max(sizes.values()) <= 2 * len(rows) / 12
    assert [r.key for r in sorted(got, key=lambda r: r.msg_offset) if r.msg_partition == 5] == [None] * 5 + ["12", "12"]
    again = keyed_by_document(table.repartition(3)).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got}


def test_empty_topic(spark):
    assert keyed_by_document(spark.createDataFrame([], SCHEMA)).count() == 0


def test_topic_has_keys_and_places(spark, sf_small):
    run = RunFolders(spark, "rekey")
    placed = {(r.message_key, r.new_partition, r.new_offset, r.value) for r in service.rekey_document_topic(spark, sf_small, run).collect()}
    topic = run.topic("keyed_documents")
    assert {tuple(r) for r in read_topic(spark, topic, columns=["key", "partition", "offset", "value"]).collect()} == placed
    assert read_positioned(spark, topic).where("msg_time IS NULL").count() == 0
