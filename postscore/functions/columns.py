"""Scalar Column functions shared by the feeds, the scoring job and the reports.

Every function is independent of the session time zone: dates and times are
computed from the instant (epoch microseconds), never from a local rendering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_id(prefix: str, native_id: Column | str) -> Column:
    """Prefix a feed's native id so that ids of different feeds cannot collide."""
    return F.concat(F.lit(prefix), _col(native_id))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_to_iso(seconds: Column | str) -> Column:
    """Render epoch seconds as 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC, milliseconds truncated.

    1700000000.5 gives 2023-11-14T22:13:20.500Z in any session time zone.
    Null gives null.
    """
    secs = _col(seconds)
    micros = F.unix_micros(F.timestamp_seconds(secs))
    millis = F.floor(micros / F.lit(1000))
    day_ms = F.lit(86_400_000)
    days = F.floor(millis / day_ms)
    ms_of_day = millis - days * day_ms
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.floor(ms_of_day / 3_600_000).cast("int"),
        F.floor(ms_of_day / 60_000).cast("int") % 60,
        F.floor(ms_of_day / 1000).cast("int") % 60,
        (ms_of_day % 1000).cast("int"),
    )
    return F.when(secs.isNotNull(), text)


def parse_iso_instant(text: Column | str) -> Column:
    """Parse exactly 'yyyy-MM-ddTHH:mm:ss.SSSZ' naming a real UTC instant, else null."""
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(c.rlike(ISO_INSTANT_REGEX), parsed)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def class_label(prediction: Column | str) -> Column:
    """FAKE for a non-zero or NaN prediction, REAL for zero or null."""
    p = _col(prediction)
    return F.when(F.isnan(p) | (p != 0), F.lit("FAKE")).otherwise(F.lit("REAL"))


def find_author(users: Column | str, author_id: Column | str) -> Column:
    """The last entry of a payload's user list whose id equals the author id, or null.

    A lookup inside the record: no explode and no shuffle.
    """
    aid = _col(author_id)
    matches = F.filter(_col(users), lambda u: u["id"] == aid)
    return F.try_element_at(matches, F.lit(-1))


def count_author_entries(users: Column | str, author_id: Column | str) -> Column:
    """How many entries of the user list carry the author id (0 when the list is null)."""
    aid = _col(author_id)
    return F.coalesce(F.size(F.filter(_col(users), lambda u: u["id"] == aid)), F.lit(0))


def json_object(value: Column | str, schema: T.StructType) -> Column:
    """The text as a struct if it is exactly one JSON object, else null.

    Null, empty and malformed text, arrays, scalars and an object followed by
    anything else give null.  A bare NaN is accepted as a number, and a field of
    the wrong type becomes null without losing the others.
    """
    # The parser stops after the first value it completes.  As the first element of a list, the text is
    # read to its end.  The second element holds the text's hash, so that no text can close the list itself.
    end, mark = "__end", F.xxhash64(_col(value)).cast("string")
    listed = F.concat(F.lit("["), _col(value), F.lit(f'\n,{{"{end}":"'), mark, F.lit('"}]'))
    marked = T.StructType([*schema.fields, T.StructField(end, T.StringType())])
    parsed = F.from_json(listed, T.ArrayType(marked), {"allowSingleQuotes": "false"})
    # Named by a lambda, the parse stands in the expression once and runs once.
    whole = lambda p: F.when(F.get(p, 1)[end] == mark, F.get(p, 0).dropFields(end))
    return F.get(F.transform(F.array(parsed), whole), 0)


def fake_probability(values: Column | str) -> Column:
    """Second element of a probability vector, P(FAKE); null when absent or too short."""
    return F.get(_col(values), 1)


def null_location() -> Column:
    """A location of two nulls, [longitude, latitude], as feeds without geodata send it."""
    return F.array(F.lit(None).cast("double"), F.lit(None).cast("double"))
