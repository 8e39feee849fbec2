"""Repair raw_documents messages that hold a usable post in a wrong shape.

Each rule names one fault that producers make and how it is undone.  A repaired Document has none
of them, so repairing it again finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscore.functions.columns import json_object, null_location
from postscore.operators.wire import MESSAGE_KEY, distinct_messages
from postscore.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA

#: A Document as some producers send it, with the tweet's id in place of the document's.
_SENT = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField("tweet_id", T.StringType())])
_LOCATION = T.StructType([T.StructField("location", T.StringType())])
_LIST = "(?s)^[ \\t\\r\\n]*\\[(.*)\\][ \\t\\r\\n]*$"
_SPACED_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _id_prefix(source: Column) -> Column:
    return F.when(source == "twitter", "tweet_").when(source == "reddit", "redditcomment_").otherwise(F.concat(source, F.lit("_")))


def repaired_documents(messages: DataFrame) -> DataFrame:
    """Documents of the messages that have a fault and text, by topic position; a message landed twice counts once.

    The faults: the object stands in a list of its own; there is a tweet_id but no document_id; the
    time of creation has a space and no zone (it is in UTC); the location is no list.
    """
    # Anything but exactly one object within the brackets gives no object.
    inner = F.nullif(F.regexp_extract("value", _LIST, 1), F.lit(""))
    both = F.array(
        *(F.struct(F.lit(listed).alias("listed"), text.alias("json"), json_object(text, _SENT).alias("post")) for listed, text in ((False, F.col("value")), (True, inner)))
    )
    found = distinct_messages(messages).select(*MESSAGE_KEY, F.explode(both).alias("m")).where(F.col("m.post.text").isNotNull())
    # A list is read as text too, but only a list gives an array; a text that looks like one does not.
    place = json_object(F.col("m.json"), _LOCATION)["location"]
    post = lambda c: F.col(f"m.post.{c}")
    zoned = F.try_to_timestamp(F.concat(post("created_at"), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    faults = {
        "listed": F.col("m.listed"),
        "document_id": post("document_id").isNull() & post("tweet_id").isNotNull() & post("source").isNotNull(),
        "created_at": F.coalesce(post("created_at").rlike(_SPACED_TIME) & zoned.isNotNull(), F.lit(False)),
        "location": place.isNotNull() & ~_is_list(F.col("m.json")),
    }
    repairs = {
        "document_id": F.concat(_id_prefix(post("source")), post("tweet_id")),
        "created_at": F.concat(F.translate(post("created_at"), " ", "T"), F.lit(".000Z")),
        "location": null_location(),
    }
    any_fault = faults["listed"] | faults["document_id"] | faults["created_at"] | faults["location"]
    fixed = lambda c: F.when(faults[c], repairs[c]).otherwise(post(c)) if c in repairs else post(c)
    return found.where(any_fault).select(*MESSAGE_KEY, *(fixed(c).alias(c) for c in DOCUMENT_COLUMNS))


def _is_list(value: Column) -> Column:
    """Whether the object's location is a JSON list, whatever it holds."""
    listed = T.StructType([T.StructField("location", T.ArrayType(T.StringType()))])
    return json_object(value, listed)["location"].isNotNull()
