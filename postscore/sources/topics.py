"""Topics: append-only logs of UTF-8 JSON messages.

A topic is either a Kafka topic or a folder of Parquet files holding one
message per row.  Both present the same shape to jobs: a DataFrame with a
string ``value`` column; a message with line breaks (a comment body) stays
one message.  Messages can have a key, a place and a time (``COLUMNS``).  The Kafka form needs the ``spark-sql-kafka-0-10`` package on
the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


#: What a message can have, named as in Kafka.
COLUMNS = {"key": "string", "value": "string", "partition": "int", "offset": "bigint", "timestamp": "timestamp"}


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.  ``path`` for a folder, or ``name`` plus ``servers`` for Kafka."""

    name: str
    path: str | None = None
    servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    def reader_options(self) -> dict[str, str]:
        if not self.is_kafka:
            return dict(self.options)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            # A retention gap in the log must not stop a long-running job.
            "failOnDataLoss": "false",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        if not self.is_kafka:
            return dict(self.options)
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name, **self.options}


def folder_topic(name: str, path: str) -> Topic:
    return Topic(name=name, path=path)


def kafka_topic(name: str, servers: str, **options: str) -> Topic:
    return Topic(name=name, servers=servers, options=options)


def read_topic(
    spark: SparkSession, topic: Topic, streaming: bool = False, columns: Sequence[str] = ("value",), **options: str
) -> DataFrame:
    """Messages of a topic as ``value`` text, or with other ``COLUMNS``; a folder has null for those not written.

    Bytes become text with a cast, which never fails on invalid UTF-8 (unlike
    decode under ANSI mode).
    """
    reader = spark.readStream if streaming else spark.read
    opts = {**topic.reader_options(), **options}
    if topic.is_kafka:
        df = reader.format("kafka").options(**opts).load()
        return df.select(*[F.col(c).cast(COLUMNS[c]).alias(c) for c in columns])
    schema = ", ".join(f"`{c}` {COLUMNS[c]}" for c in columns)
    return reader.schema(schema).options(**opts).parquet(topic.path)


def read_positioned(spark: SparkSession, topic: Topic, streaming: bool = False, **options: str) -> DataFrame:
    """Messages as jobs read them that go by position and time: (msg_partition, msg_offset, msg_time, value)."""
    messages = read_topic(spark, topic, streaming, ["partition", "offset", "timestamp", "value"], **options)
    return messages.toDF("msg_partition", "msg_offset", "msg_time", "value")


def encode_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row in ``value``; null fields are omitted, non-ASCII is kept."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def publish(df: DataFrame, topic: Topic) -> None:
    """Batch append of ``value`` messages to a topic, with those of the other ``COLUMNS`` that ``df`` has.

    Kafka takes the key and partition, and gives offsets and times itself.
    """
    taken = ("key", "value", "partition") if topic.is_kafka else COLUMNS
    out = df.select(*[c for c in taken if c in df.columns])
    if topic.is_kafka:
        out.write.format("kafka").options(**topic.writer_options()).save()
    else:
        out.write.mode("append").options(**topic.writer_options()).parquet(topic.path)


def topic_writer(df: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """Unstarted append-mode stream of ``value`` messages into a topic, with its own checkpoint.

    The folder sink commits each micro-batch exactly once; Kafka writes are
    at-least-once.
    """
    writer = df.select("value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if topic.is_kafka:
        return writer.format("kafka").options(**topic.writer_options())
    return writer.format("parquet").options(**topic.writer_options()).option("path", topic.path)
