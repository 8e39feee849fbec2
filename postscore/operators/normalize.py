"""Map raw feed records to the common Document shape.

Each mapping is one projection of nested fields, so it runs per row with no
shuffle, on tables and streams alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscore.functions.columns import document_id, epoch_to_iso, find_author, null_location


def normalize_tweets(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tweet payloads to Documents.

    The author is the last entry of ``includes.users`` whose id equals
    ``data.author_id``; an unlisted author leaves the three author fields null
    instead of failing the job.
    """
    author = find_author(F.col("includes.users"), F.col("data.author_id"))
    return payloads.select(
        *[F.col(c) for c in keep],
        F.lit("twitter").alias("source"),
        F.lit("tweet").alias("type"),
        author["id"].alias("author_id"),
        author["name"].alias("author_name"),
        author["username"].alias("author_username"),
        F.col("data.created_at").alias("created_at"),
        F.col("data.text").alias("text"),
        document_id("tweet_", F.col("data.id")).alias("document_id"),
        null_location().alias("location"),
    )


def normalize_comments(comments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Forum comments to Documents; the author's name fills all three author fields."""
    name = F.col("author.name")
    return comments.select(
        *[F.col(c) for c in keep],
        F.lit("reddit").alias("source"),
        F.lit("comment").alias("type"),
        name.alias("author_id"),
        name.alias("author_name"),
        name.alias("author_username"),
        epoch_to_iso(F.col("created_utc")).alias("created_at"),
        F.col("body").alias("text"),
        document_id("redditcomment_", F.col("id")).alias("document_id"),
        null_location().alias("location"),
    )


def comment_bodies(comments: DataFrame) -> DataFrame:
    """Bare comment bodies as messages, without an envelope; null bodies are skipped."""
    return comments.where(F.col("body").isNotNull()).select(F.col("body").alias("value"))
