"""Feeds: named sources of Documents, chosen by a producer configuration.

A configuration is an ordered list of ``{name, kwargs}``.  Each name maps to
a registered reader that turns landed raw records into Documents (batch or
streaming).  Built-in feeds are ``twitter`` (landed tweet payloads, kept
when a stream rule matches) and ``reddit_comments`` (landed comments of one
forum).  A user adds a feed with ``register_feed``; a repeated or unknown
name is an error raised before any data is read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postscore.operators.normalize import normalize_comments, normalize_tweets
from postscore.operators.rules import filter_subreddit, filter_tweets, load_rules
from postscore.operators.wire import decode_payloads
from postscore.schemas import DOCUMENT_COLUMNS, RAW_COMMENT_SCHEMA, RAW_TWEET_SCHEMA
from postscore.sources.polled import read_service
from postscore.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class FeedConfig:
    name: str
    kwargs: dict = field(default_factory=dict)
    position: int = 0


@dataclass(frozen=True)
class FeedContext:
    """Where a feed finds its landed tables, and whether to read them as streams."""

    spark: SparkSession
    tables_dir: str
    streaming: bool = False

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A landed table; with ``schema``, the columns it declares."""
        if self.streaming:
            return stream_table(self.spark, self.tables_dir, name, schema=schema)
        table = read_table(self.spark, self.tables_dir, name)
        return table.select(*schema.names) if schema else table

    def records(self, kwargs: dict, default: str, schema: T.StructType) -> DataFrame:
        """Raw records of a feed's table: typed columns, or JSON text in ``value`` with ``"encoding": "json"``.

        Text that isn't one JSON object gives no record; ``service.land_payloads`` keeps it.
        """
        name = kwargs.get("table", default)
        if kwargs.get("encoding") != "json":
            return self.table(name, schema)
        text = self.table(name, T.StructType([T.StructField("value", T.StringType())]))
        return decode_payloads(text, schema).where("is_object").drop("is_object")

    def static_table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)


FeedReader = Callable[[FeedContext, dict], DataFrame]
_FEEDS: dict[str, FeedReader] = {}


def register_feed(name: str, reader: FeedReader) -> None:
    """Make a feed available to configurations; names must be unique."""
    if name in _FEEDS:
        raise ValueError(f"a feed named {name!r} is already registered")
    _FEEDS[name] = reader


def registered_feeds() -> list[str]:
    return sorted(_FEEDS)


def parse_config(config: DataFrame | Sequence[FeedConfig] | dict) -> list[FeedConfig]:
    """Read a configuration from a (position, name, kwargs JSON) table, a list, or ``{"producers": [...]}``."""
    if isinstance(config, dict):
        return [FeedConfig(p["name"], dict(p.get("kwargs") or {}), i) for i, p in enumerate(config["producers"])]
    if isinstance(config, DataFrame):
        rows = config.orderBy("position").collect()
        return [FeedConfig(r["name"], json.loads(r["kwargs"] or "{}"), r["position"]) for r in rows]
    return list(config)


def validate_config(configs: Sequence[FeedConfig]) -> None:
    names = [c.name for c in configs]
    unknown = sorted({n for n in names if n not in _FEEDS})
    if unknown:
        raise ValueError(f"unknown feeds {unknown}; registered: {registered_feeds()}")
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"feeds configured more than once: {repeated}")


def read_feeds(ctx: FeedContext, config: DataFrame | Sequence[FeedConfig] | dict) -> DataFrame:
    """All configured feeds merged into one Document DataFrame, duplicates kept (UNION ALL)."""
    configs = parse_config(config)
    validate_config(configs)
    if not configs:
        raise ValueError("no feeds configured")
    frames = [_FEEDS[c.name](ctx, c.kwargs).select(*DOCUMENT_COLUMNS) for c in configs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tweet_feed(ctx: FeedContext, kwargs: dict) -> DataFrame:
    """Landed tweet payloads kept by the stream rules, as Documents."""
    payloads = ctx.records(kwargs, "tweet_payloads", RAW_TWEET_SCHEMA)
    rules = load_rules(ctx.static_table(kwargs.get("rules_table", "stream_rules")))
    return normalize_tweets(filter_tweets(payloads, rules))


def comment_feed(ctx: FeedContext, kwargs: dict) -> DataFrame:
    """Landed comments of the configured forum (ignoring case), as Documents."""
    comments = ctx.records(kwargs, "comment_feed", RAW_COMMENT_SCHEMA)
    name = kwargs.get("subreddit_name")
    if name:
        comments = filter_subreddit(comments, name)
    return normalize_comments(comments)


def polled_comment_feed(ctx: FeedContext, kwargs: dict) -> DataFrame:
    """Comments of a service that has to be asked for them, as Documents; see ``sources.polled``.

    ``service`` names its class and ``settings`` holds the arguments; comments are JSON text.
    """
    text = read_service(ctx.spark, kwargs["service"], kwargs.get("settings", {}), ctx.streaming)
    return normalize_comments(decode_payloads(text, RAW_COMMENT_SCHEMA).where("is_object"))


register_feed("twitter", tweet_feed)
register_feed("polled_comments", polled_comment_feed)
register_feed("reddit_comments", comment_feed)
