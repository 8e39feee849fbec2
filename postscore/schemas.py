"""Record shapes shared by every job.

The wire format between jobs is one JSON object per message.  These schemas
are applied on read (nothing is inferred), so a producer that adds a field
does not change what a consumer sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A post from any feed, in the order the scoring job declares it.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_username", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("location", T.ArrayType(T.DoubleType())),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]

# How a dense ML vector looks once written with to_json.
PROBABILITY_TYPE = T.StructType(
    [
        T.StructField("type", T.LongType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

# A Document with the classifier's output, as the predictions topic carries it.
PREDICTION_SCHEMA = T.StructType(
    DOCUMENT_SCHEMA.fields
    + [
        T.StructField("probability", PROBABILITY_TYPE),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("class", T.StringType()),
    ]
)
PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]

# The flat record handed to the search index; probability is P(FAKE).
RESULT_COLUMNS = [
    "source",
    "type",
    "author_id",
    "author_name",
    "author_username",
    "class",
    "created_at",
    "prediction",
    "text",
    "document_id",
    "location",
    "probability",
]

# Landed tweet API payload.  lang and the two flags let rules run in Spark;
# a numeric rule id is read as its text.
RAW_TWEET_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("author_id", T.StringType()),
                    T.StructField("created_at", T.StringType()),
                    T.StructField("id", T.StringType()),
                    T.StructField("text", T.StringType()),
                    T.StructField("lang", T.StringType()),
                    T.StructField("is_retweet", T.BooleanType()),
                    T.StructField("is_reply", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "includes",
            T.StructType(
                [
                    T.StructField(
                        "users",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("name", T.StringType()),
                                    T.StructField("username", T.StringType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "matching_rules",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("tag", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

# Landed forum comment: the attributes the comment producer reads.
RAW_COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("subreddit", T.StringType()),
    ]
)
