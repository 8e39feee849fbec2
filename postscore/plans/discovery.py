"""What spreads: accounts that others amplify, and terms that suddenly become common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscore.functions.columns import utc_date
from postscore.functions.text import DEFAULT_STOP_WORDS, model_tokens
from postscore.operators.ranking import weighted_ranks
from postscore.plans.common import valid_documents
from postscore.sources.tables import read_table

#: How a retweet's text starts, with the name of the account that it repeats.
RETWEET = "^RT @([A-Za-z0-9_]+): "

LEAST_POSTS = 5
GROWTH = 3
DAYS_BEFORE = 7


def retweet_links(payloads: DataFrame) -> DataFrame:
    """(author_id, account_id, n_retweets): how many tweets of an author repeat one of another account.

    The account is looked up by name among the payload's users.  A redelivered tweet counts once.
    """
    name = F.regexp_extract("data.text", RETWEET, 1)
    named = F.filter("includes.users", lambda u: (name != "") & (u["username"] == name))
    links = payloads.select(F.col("data.id").alias("tweet_id"), F.col("data.author_id").alias("author_id"), F.explode(named["id"]).alias("account_id"))
    return (
        links.dropna()
        .where("author_id != account_id")
        .distinct()
        .groupBy("author_id", "account_id")
        .agg(F.count("*").alias("n_retweets"))
    )


def rank_amplified_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account of the retweet network, how often it is retweeted, and its share of all attention.

    A retweet by an account that is itself amplified weighs more.
    """
    links = retweet_links(read_table(spark, tables_dir, "tweet_payloads"))
    scores = weighted_ranks(links).withColumnRenamed("node", "account_id")
    received = links.groupBy("account_id").agg(F.sum("n_retweets").alias("n_retweets"))
    return scores.join(received, "account_id", "left").select(
        "account_id", F.coalesce("n_retweets", F.lit(0)).cast("bigint").alias("n_retweets"), "score"
    )


def emerging_terms_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in at least ``GROWTH`` times the share of a day's posts that they had in the week before.

    A term counts once for each post and must be in ``LEAST_POSTS`` of the day's posts.  The week is
    that of the calendar, days without posts included; a day after a week without posts has no terms.
    """
    posts = valid_documents(spark, tables_dir, []).select(utc_date("msg_time").alias("day"), "text")
    terms = posts.select("day", F.explode(F.array_distinct(model_tokens("text", DEFAULT_STOP_WORDS))).alias("term"))

    def with_week_before(counts: DataFrame, n: str, key: list) -> DataFrame:
        """A count a day, and its sum over the days before; there is one row a day for each key."""
        week = Window.partitionBy(*key).orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
        return counts.withColumn(f"{n}_before", F.coalesce(F.sum(f"{n}_day").over(week), F.lit(0)))

    docs = with_week_before(posts.groupBy("day").agg(F.count("*").alias("docs_day")), "docs", [F.lit(0)])
    found = with_week_before(terms.groupBy("day", "term").agg(F.count("*").alias("n_day")), "n", ["term"])
    # Cross products of whole numbers compare the shares without rounding.
    times = lambda x, y: F.col(x).cast("decimal(18,0)") * F.col(y).cast("decimal(18,0)")
    risen = (F.col("docs_before") > 0) & (times("n_day", "docs_before") >= GROWTH * times("n_before", "docs_day"))
    return (
        found.where(F.col("n_day") >= LEAST_POSTS)
        .join(F.broadcast(docs), "day")
        .where(risen)
        .select("day", "term", "n_day", "docs_day", "n_before", "docs_before")
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.
EMERGING_TERMS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, CAST(msg_time AS DATE) AS day, TRY_CAST(value AS JSON) AS j FROM document_messages),
posts AS (
    SELECT day, list_distinct(list_filter(regexp_extract_all(lower(json_extract_string(j, '$.text')), '[a-z0-9_]+'),
        lambda t: t NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the'))) AS terms
    FROM m WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.text') IS NOT NULL
), docs AS (SELECT day, count(*) AS n FROM posts GROUP BY day),
t AS (SELECT day, term, count(*) AS n FROM (SELECT day, unnest(terms) AS term FROM posts) GROUP BY ALL),
c AS (
    SELECT day, term, n AS n_day, (SELECT n FROM docs d WHERE d.day = t.day) AS docs_day,
           coalesce((SELECT sum(n) FROM t b WHERE b.term = t.term AND b.day BETWEEN t.day - 7 AND t.day - 1), 0)::BIGINT AS n_before,
           coalesce((SELECT sum(n) FROM docs d WHERE d.day BETWEEN t.day - 7 AND t.day - 1), 0)::BIGINT AS docs_before
    FROM t WHERE n >= 5
)
SELECT * FROM c WHERE docs_before > 0 AND n_day * docs_before >= 3 * n_before * docs_day
"""
