"""Column functions on small hand-made rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscore.functions import (
    class_label,
    epoch_to_iso,
    find_author,
    json_object,
    model_tokens,
    normalize_whitespace,
    parse_iso_instant,
    tokenize,
    utc_date,
)


TEXT = T.StructType([T.StructField("text", T.StringType())])


def one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col.alias("r")).first()["r"]


def test_tokenize_is_ascii_word_runs(spark):
    text = "RT @a_b: The cure isn't real &amp; https://t.co/X1 #COVID19"
    got = one(spark, model_tokens(F.col("v"), ["http", "https", "amp", "rt", "t", "c", "the"]), text, "string")
    assert got == ["a_b", "cure", "isn", "real", "co", "x1", "covid19"]
    assert one(spark, tokenize(F.col("v")), "Café über niño", "string") == ["caf", "ber", "ni", "o"]
    assert one(spark, tokenize(F.col("v")), "😀 中文", "string") == []
    assert one(spark, tokenize(F.col("v")), "", "string") == []
    assert one(spark, tokenize(F.col("v")), None, "string") is None


def test_stop_words_keep_order_and_repeats(spark):
    assert one(spark, model_tokens(F.col("v"), ["the"]), "b the a b THE a", "string") == ["b", "a", "b", "a"]


def test_epoch_to_iso_is_utc_whatever_the_session_zone(spark):
    assert one(spark, epoch_to_iso(F.col("v")), 1700000000.5, "double") == "2023-11-14T22:13:20.500Z"
    assert one(spark, epoch_to_iso(F.col("v")), None, "double") is None
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, epoch_to_iso(F.col("v")), 1710037800.0, "double") == "2024-03-10T02:30:00.000Z"
        ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        assert one(spark, utc_date(F.col("v")), ts, "timestamp") == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_class_label_cases(spark):
    rows = [(0.0,), (1.0,), (-1.0,), (float("nan"),), (None,)]
    got = [r["c"] for r in spark.createDataFrame(rows, "p double").select(class_label("p").alias("c")).collect()]
    assert got == ["REAL", "FAKE", "FAKE", "FAKE", "REAL"]


def test_find_author_last_duplicate_wins_and_missing_is_null(spark):
    users = [{"id": "8", "name": "first", "username": "u1"}, {"id": "9", "name": "x", "username": "x"}, {"id": "8", "name": "last", "username": "u2"}]
    df = spark.createDataFrame([(users, "8"), (users, "7"), (None, "8")], "users array<struct<id:string,name:string,username:string>>, aid string")
    got = [r["a"] for r in df.select(find_author("users", "aid").alias("a")).collect()]
    assert got[0]["name"] == "last" and got[1] is None and got[2] is None


def test_iso_instant_parse_is_strict(spark):
    ok = one(spark, parse_iso_instant(F.col("v")), "2026-03-04T10:00:07.123Z", "string")
    assert ok is not None
    for bad in ["2026-03-04 10:00:07.123Z", "2026-03-04T10:00:07Z", "2026-02-30T10:00:07.123Z", None]:
        assert one(spark, parse_iso_instant(F.col("v")), bad, "string") is None


def test_json_object_detection(spark):
    # Made-up messages covering every malformed shape the topic can carry.
    cases = {'{"a":1}': True, "{}": True, '{"p":NaN}': True, '{"a": "x': False, "": False, "[1]": False, "42": False, "null": False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["o"] for r in df.select("v", json_object("v", TEXT).isNotNull().alias("o")).collect()}
    assert got.pop(None) is False
    assert got == cases


def test_normalize_whitespace(spark):
    assert one(spark, normalize_whitespace(F.col("v")), "  A\tb \n\n C  ", "string") == "a b c"
