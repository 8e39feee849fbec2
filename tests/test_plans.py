"""Physical plan shape: scoring is a per-row projection, filters reach the scan."""

from postscore.plans import common, dashboards
from postscore.sources.feeds import FeedContext, tweet_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_posts_aggregate_partially_before_the_shuffle(spark, sf_small):
    p = plan(dashboards.author_fake_rate(spark, sf_small))
    assert "partial_max_by" in p and "partial_count" in p


def test_messages_are_parsed_once(spark, sf_small):
    docs = common.valid_documents(spark, sf_small, ["source"], distinct=False).where("source = 'twitter'")
    assert plan(docs).count("from_json") == 1


def test_tweets_are_split_into_tokens_once(spark, sf_small):
    assert plan(tweet_feed(FeedContext(spark, sf_small), {})).count("regexp_extract_all") == 1
