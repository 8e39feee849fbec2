"""Jobs over landed forum comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscore.functions.columns import utc_date
from postscore.operators.normalize import normalize_comments as to_documents
from postscore.sources.feeds import parse_config
from postscore.sources.tables import read_table


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_feed")


def forum_kwargs(spark: SparkSession, tables_dir: str) -> dict:
    """The kwargs of the configured ``reddit_comments`` feed."""
    for c in parse_config(read_table(spark, tables_dir, "producer_config")):
        if c.name == "reddit_comments":
            return c.kwargs
    raise ValueError("no reddit_comments feed is configured")


def normalize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed comment as a Document, repeats kept; no forum filter."""
    return to_documents(_comments(spark, tables_dir))


def dedupe_comment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment id from its first delivery, with the number of deliveries."""
    first = F.min(
        F.struct(
            "received_at",
            F.col("body"),
            F.col("author.name").alias("author_name"),
            "created_utc",
            "subreddit",
        )
    )
    grouped = _comments(spark, tables_dir).groupBy("id").agg(first.alias("f"), F.count("*").alias("n_deliveries"))
    return grouped.select(
        "id",
        F.col("f.body").alias("body"),
        F.col("f.author_name").alias("author_name"),
        F.col("f.created_utc").alias("created_utc"),
        F.col("f.subreddit").alias("subreddit"),
        F.col("f.received_at").alias("received_at"),
        "n_deliveries",
    )


def subreddit_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum (lower-cased) and UTC day: comments, distinct authors and deletions."""
    comments = _comments(spark, tables_dir).dropDuplicates(["id"]).where(F.col("created_utc").isNotNull())
    day = utc_date(F.timestamp_seconds(F.col("created_utc")))
    removed = F.col("body").isin("[deleted]", "[removed]")
    return comments.groupBy(F.lower("subreddit").alias("forum"), day.alias("day")).agg(
        F.count("*").alias("n_comments"),
        F.count_distinct("author.name").alias("n_authors"),
        F.sum(F.coalesce(removed, F.lit(False)).cast("long")).alias("n_removed"),
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.
FORUM_DAILY_VOLUME_SQL = """
WITH c AS (SELECT DISTINCT ON (id) * FROM comment_feed)
SELECT lower(subreddit) AS forum, CAST(to_timestamp(created_utc) AS DATE) AS day, count(*) AS n_comments,
       count(DISTINCT author.name) AS n_authors,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS n_removed
FROM c WHERE created_utc IS NOT NULL GROUP BY ALL
"""

NORMALIZED_COMMENTS_SQL = """
SELECT 'reddit' AS source, 'comment' AS type, author.name AS author_id, author.name AS author_name,
       author.name AS author_username,
       strftime(make_timestamp(CAST(floor(created_utc * 1000) AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_at,
       body AS text, 'redditcomment_' || id AS document_id, [NULL, NULL]::DOUBLE[] AS location
FROM comment_feed
"""

FIRST_DELIVERY_PER_COMMENT_SQL = """
SELECT id, arg_min(body, received_at) AS body, arg_min(author.name, received_at) AS author_name,
       arg_min(created_utc, received_at) AS created_utc, arg_min(subreddit, received_at) AS subreddit,
       min(received_at) AS received_at, count(*) AS n_deliveries
FROM comment_feed GROUP BY id
"""

FORUM_BODIES_SQL = """
SELECT body AS value FROM comment_feed
WHERE lower(subreddit) = lower((SELECT json_extract_string(kwargs, '$.subreddit_name') FROM producer_config
                               WHERE name = 'reddit_comments'))
  AND body IS NOT NULL
"""
