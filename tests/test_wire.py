"""Decoding, quarantine and the JSON round trip."""

from hypothesis import given, settings
from hypothesis import strategies as st

from postscore.operators.wire import decode_documents, decode_predictions, quarantine
from postscore.schemas import DOCUMENT_COLUMNS
from postscore.sources.topics import encode_messages


def test_decode_is_permissive_and_flags_validity(spark):
    # Made-up topic messages, including malformed ones.
    values = [
        '{"text":"a","author_id":5,"location":"abc","lang":"en"}',
        '{"tweet_id":"1","text":"b"}',
        '{"source":"x"}',
        "{}",
        "[1,2]",
        '{"text": "trunc',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, value string")
    rows = {r["k"]: r for r in decode_documents(df, keep=["k"]).collect()}
    assert rows[0]["author_id"] == "5" and rows[0]["location"] is None and rows[0]["is_valid"]
    assert rows[1]["document_id"] is None and rows[1]["is_valid"]
    assert [rows[i]["is_valid"] for i in range(2, 8)] == [False] * 6
    assert all(rows[i]["text"] is None for i in range(4, 8))


def test_quarantine_reasons_keep_repeats(spark):
    values = ["{}", "{}", "[1]", "", None, '{"text":null}', '{"text":"ok"}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    reasons = sorted(r["reason"] for r in quarantine(df).collect())
    assert reasons == ["no_text", "no_text", "no_text", "not_object", "not_object", "not_object"]


def test_prediction_struct_and_nan(spark):
    v = '{"document_id":"d","probability":{"type":1,"values":[0.25,0.75]},"prediction":NaN,"class":"FAKE"}'
    row = decode_predictions(spark.createDataFrame([(v,)], "value string")).first()
    assert row["probability"]["values"] == [0.25, 0.75]
    assert row["prediction"] != row["prediction"]


def test_every_message_is_either_valid_or_quarantined(spark):
    # Made-up messages; the value says whether the model can score it, or why not.
    cases = {
        '{"text":"a"}': "valid",
        ' {"text":""}\n': "valid",
        '{"text":"a","prediction":NaN}': "valid",
        '{"text":"a","location":"abc"}': "valid",
        '{"text":"a","text":"b"}': "valid",
        '{"text":null}': "no_text",
        '{"text":"a"} xyz': "not_object",
        '{"text":"a"}{"text":"b"}': "not_object",
        '{"text":"a"},{"text":"b"}': "not_object",
        "{'text':'a'}": "not_object",
        '[{"text":"a"}]': "not_object",
        '{"text":"a"}]': "not_object",
        '{"text":"a"},{}]': "not_object",
        '{"text":"a"},{"__end":""}]': "not_object",
        '{"text":"a","__end":"1"}': "valid",
    }
    df = spark.createDataFrame([(v,) for v in cases], "value string")
    got = {r["value"]: "valid" for r in decode_documents(df).where("is_valid").collect()}
    listed = {r["value"]: r["reason"] for r in quarantine(df).collect()}
    assert not got.keys() & listed.keys()
    assert got | listed == cases


text = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text), min_size=1, max_size=5))
def test_decode_inverts_encode(spark, rows):
    docs = spark.createDataFrame(
        [("twitter", "tweet", a, a, a, "2026-03-01T00:00:00.000Z", t, d, [None, 1.5]) for a, t, d in rows],
        "source string, type string, author_id string, author_name string, author_username string, "
        "created_at string, text string, document_id string, location array<double>",
    )
    back = decode_documents(encode_messages(docs)).select(*DOCUMENT_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)
