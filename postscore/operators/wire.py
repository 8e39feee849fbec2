"""Decoding and encoding of topic messages.

Decoding is permissive, like the scoring job it serves: unknown fields are
ignored, missing ones are null, a JSON number in a string field keeps its
text, and a field of the wrong type becomes null without losing the others.
What cannot be scored (not a JSON object, or no text) is split off with a
reason instead of reaching the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscore.functions.columns import fake_probability, json_object
from postscore.schemas import DOCUMENT_SCHEMA, PREDICTION_SCHEMA

MESSAGE_KEY = ["msg_partition", "msg_offset"]
LATEST_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def _decode(df: DataFrame, schema: T.StructType, value: str, keep: Sequence[str] | None, fields: Sequence[str] | None) -> DataFrame:
    passthrough = df.columns if keep is None else list(keep)
    wanted = T.StructType([f for f in schema.fields if fields is None or f.name in fields])
    # Filters on the decoded fields stay above the explode, so each message is parsed once.
    parsed = df.select(*passthrough, F.explode_outer(F.array(json_object(F.col(value), wanted))).alias("__parsed"))
    return parsed.select(
        *passthrough, *[F.col("__parsed")[c].alias(c) for c in wanted.names], F.col("__parsed").isNotNull().alias("is_object")
    )


def decode_documents(
    df: DataFrame, value: str = "value", keep: Sequence[str] | None = None, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``value`` as a Document and flatten it next to the kept columns.

    Adds ``is_object`` (the value is one JSON object) and ``is_valid``
    (an object whose text is not null: the rows the model can score).  With
    ``fields``, only those and ``text`` are read.
    """
    wanted = None if fields is None else {*fields, "text"}
    out = _decode(df, DOCUMENT_SCHEMA, value, keep, wanted)
    return out.withColumn("is_valid", F.col("is_object") & F.col("text").isNotNull())


def decode_predictions(
    df: DataFrame, value: str = "value", keep: Sequence[str] | None = None, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``value`` as a Prediction; the probability stays a {type, values} struct."""
    return _decode(df, PREDICTION_SCHEMA, value, keep, fields)


def decode_payloads(df: DataFrame, schema: T.StructType, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``value`` as a raw feed record of a declared shape, next to the kept columns and ``is_object``.

    Strings stay as they are, and so do the digits of a number in a string field.
    """
    return _decode(df, schema, value, keep, None)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per topic position; a message landed twice is an exact copy."""
    return df.dropDuplicates(MESSAGE_KEY)


def quarantine(df: DataFrame, value: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """Rows that cannot be scored, with the raw value unchanged and the reason.

    'not_object' for anything but one JSON object, 'no_text' for an object
    without text.  The decision is that of ``decode_documents``: every message
    is either valid there or listed here.
    """
    cols = [c for c in df.columns if c != value] if keep is None else list(keep)
    decoded = decode_documents(df, value, keep=[*cols, value], fields=["text"]).where(~F.col("is_valid"))
    reason = F.when(F.col("is_object"), F.lit("no_text")).otherwise(F.lit("not_object"))
    return decoded.select(*cols, value, reason.alias("reason"))


def latest_per_document(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per non-null document_id, the fields of its latest message.

    Latest is the greatest (msg_time, msg_partition, msg_offset).  One
    aggregation: the partial max_by runs before the shuffle, so each task sends
    at most one row per document it has seen (sort-based, as the kept row is
    a struct).
    """
    order = F.struct(*[F.col(c) for c in LATEST_ORDER])
    payload = F.struct(*[F.col(c) for c in [*LATEST_ORDER, *fields]])
    latest = (
        decoded.where(F.col("is_object") & F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(F.max_by(payload, order).alias("m"))
    )
    return latest.select("document_id", *[F.col("m")[c].alias(c) for c in [*LATEST_ORDER, *fields]])


def prediction_posts(messages: DataFrame, fields: Sequence[str] = ("source", "author_id", "class", "location")) -> DataFrame:
    """Posts of the predictions topic: the latest message per document.

    Adds ``p``, the FAKE probability (second element of probability.values,
    null if absent).  Only the fields asked for are decoded and shuffled.
    """
    wanted = [f for f in fields if f not in ("document_id", "p")]
    decoded = decode_predictions(messages, keep=LATEST_ORDER, fields=["document_id", "probability", *wanted])
    decoded = decoded.withColumn("p", fake_probability(F.col("probability")["values"]))
    return latest_per_document(decoded, [*wanted, "p"])
