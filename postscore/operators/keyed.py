"""A topic's history republished by key: all messages about one document in one partition, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postscore.operators.wire import LATEST_ORDER, MESSAGE_KEY, decode_documents, distinct_messages
from postscore.session import work_root

PARTITIONS = 12


def _partition(messages: DataFrame, partitions: int) -> Column:
    """The partition of each message: by hash, but frequent keys go where the fewest messages are.

    A key is frequent with more than an eighth of an even partition, so there are at most eight for
    each partition.  Messages without a key are spread by their position.
    """
    counts = messages.groupBy("key").agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("key").isNotNull() & (F.col("n") * 8 * partitions > total)).collect()
    load, placed = [0] * partitions, []
    for row in sorted(frequent, key=lambda r: (-r["n"], r["key"])):
        least = load.index(min(load))
        load[least] += row["n"]
        placed += [F.lit(row["key"]), F.lit(least)]
    hashed = F.pmod(F.when(F.col("key").isNull(), F.xxhash64(*MESSAGE_KEY)).otherwise(F.xxhash64("key")), F.lit(partitions)).cast("int")
    return F.coalesce(F.try_element_at(F.create_map(*placed), F.col("key")), hashed) if placed else hashed


def keyed_by_document(messages: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Each message with its document id as ``key``, and its ``partition`` and ``offset`` in a new topic.

    A message landed twice counts once.  Anything but an object with a document id has a null key;
    every ``value`` stays as it is.  Offsets run from 0 without gaps in the order of the messages'
    times and old positions.  The same messages always get the same places.
    """
    work_root(messages.sparkSession)
    once = distinct_messages(messages.select(*LATEST_ORDER, "value"))
    keyed = decode_documents(once, keep=[*LATEST_ORDER, "value"], fields=["document_id"]).select(
        *LATEST_ORDER, F.col("document_id").alias("key"), "value"
    )
    order = ["partition", *LATEST_ORDER]
    placed = keyed.withColumn("partition", _partition(keyed, partitions))
    # Tasks hold consecutive stretches of the order, and rows are numbered within each task.
    number = F.monotonically_increasing_id()
    rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", number).checkpoint()
    rows = rows.withColumn("task", F.shiftright("row", 33))
    stretches = rows.groupBy("partition", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("partition", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    # One row for each task and partition at most.
    return rows.join(F.broadcast(starts), ["partition", "task"]).select(
        *LATEST_ORDER, "key", "value", "partition", (F.col("row") + F.col("start")).alias("offset")
    )
