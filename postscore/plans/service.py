"""The service end to end: feeds to raw_documents, scoring, results, and their consumers.

Each job here runs its streaming queries over the input available now and returns
what its sink holds as a batch DataFrame.  Topics and checkpoints go to a fresh
folder under the shared working root; with the ``RunFolders`` of an earlier call, in
this application or another, a job continues where that call stopped and reads only
new input.  Run without ``availableNow`` (see ``streaming``), the same writers serve
as the long-running service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscore.functions.columns import parse_iso_instant, seconds_between, utc_date
from postscore.operators.claims import repeated_claims
from postscore.operators.keyed import keyed_by_document
from postscore.operators.normalize import comment_bodies
from postscore.operators.normalize import normalize_comments as to_documents
from postscore.operators.repair import repaired_documents
from postscore.operators.rules import filter_subreddit, load_rules, tag_tweets
from postscore.operators.snapshots import archive_days, next_snapshot, read_appended, read_changes, read_current, upsert_latest
from postscore.operators.wire import decode_documents, decode_payloads, decode_predictions
from postscore.plans.comments import forum_kwargs
from postscore.plans.tweets import MATCHED_TWEET_DOCUMENTS_SQL
from postscore.plans.common import DECODED_MESSAGES_CTE, PROD_SCORING_SQL, PRODUCTION_MODEL, state_dir, stored_model
from postscore.schemas import DOCUMENT_COLUMNS, PREDICTION_COLUMNS, RAW_COMMENT_SCHEMA, RESULT_COLUMNS
from postscore.session import run_dir
from postscore.sources.feeds import FeedContext, comment_feed, parse_config, read_feeds, tweet_feed, validate_config
from postscore.sources.polled import RECORD, read_service
from postscore.sources.tables import read_table, stream_table
from postscore.sources.topics import Topic, encode_messages, folder_topic, publish, read_topic, topic_writer
from postscore.streaming import stateful
from postscore.streaming.jobs import (
    ingest_stream,
    pipeline_stream,
    result_stream,
    scored_results,
    scoring_stream,
)
from postscore.streaming.runner import run_available
from postscore.streaming.switching import SCORED, switching_stream


class RunFolders:
    """Topics and checkpoints of one run under one folder: a fresh one, or that of a run to continue."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_dir(spark, label)

    def topic(self, name: str) -> Topic:
        return folder_topic(name, f"{self.root}/topics/{name}")

    def checkpoints(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def read(self, name: str) -> DataFrame:
        return read_topic(self.spark, self.topic(name))


def _read_documents(run: RunFolders, topic: str) -> DataFrame:
    return decode_documents(run.read(topic)).select(*DOCUMENT_COLUMNS)


def _read_predictions(run: RunFolders, topic: str) -> DataFrame:
    return decode_predictions(run.read(topic)).select(*PREDICTION_COLUMNS)


def _read_results(run: RunFolders, topic: str) -> DataFrame:
    decoded = run.read(topic).select(F.from_json("value", _RESULT_DDL).alias("r")).select("r.*")
    return decoded.select(*RESULT_COLUMNS)


_RESULT_DDL = (
    "source string, type string, author_id string, author_name string, author_username string, class string, "
    "created_at string, prediction double, text string, document_id string, location array<double>, probability double"
)


# -- feeds to raw_documents ---------------------------------------------------------------


def ingest_tweet_feed(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Stream landed tweets through the stream rules onto raw_documents as Documents."""
    run = run or RunFolders(spark, "ingest-tweets")
    docs = tweet_feed(FeedContext(spark, tables_dir, streaming=True), {})
    run_available([ingest_stream(docs, run.topic("raw_documents"), run.checkpoints("tweets"))])
    return _read_documents(run, "raw_documents")


def ingest_comment_feed(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Stream the configured forum's comments onto raw_documents as Documents."""
    run = run or RunFolders(spark, "ingest-comments")
    docs = comment_feed(FeedContext(spark, tables_dir, streaming=True), forum_kwargs(spark, tables_dir))
    run_available([ingest_stream(docs, run.topic("raw_documents"), run.checkpoints("comments"))])
    return _read_documents(run, "raw_documents")


def land_payloads(messages: DataFrame, schema: T.StructType, run: RunFolders, keep: Sequence[str] = ()) -> DataFrame:
    """Land a stream of raw JSON payloads as typed rows of a declared shape, next to the kept columns.

    A ``value`` that isn't one JSON object gives no row; it goes to the quarantine topic as it is.
    """
    decoded = decode_payloads(messages, schema, keep=[*keep, "value"])
    landed, broken = decoded.where("is_object").select(*keep, *schema.names), decoded.where("NOT is_object").select(*keep, "value")
    writer = landed.writeStream.format("parquet").option("path", run.table("payloads"))
    run_available(
        [
            writer.option("checkpointLocation", run.checkpoints("payloads")),
            topic_writer(encode_messages(broken), run.topic("quarantine"), run.checkpoints("quarantine")),
        ]
    )
    return run.spark.read.schema(landed.schema).parquet(run.table("payloads"))


def ingest_polled_comments(spark: SparkSession, config: dict, run: RunFolders) -> DataFrame:
    """Take in what the configured ``polled_comments`` service has new, and publish it on raw_documents.

    The service is asked once: its texts are landed as they come, with the position reached in the
    checkpoint, and all else is read from there.  Returns the Documents of all runs so far, each
    with the time it was received.
    """
    feeds = parse_config(config)
    validate_config(feeds)
    kwargs = next(f.kwargs for f in feeds if f.name == "polled_comments")
    polled, landed = run.table("polled"), run.table("payloads")
    text = read_service(spark, kwargs["service"], kwargs.get("settings", {}), streaming=True)
    run_available([text.writeStream.format("parquet").option("path", polled).option("checkpointLocation", run.checkpoints("polled"))])
    comments = land_payloads(spark.readStream.schema(RECORD).parquet(polled), RAW_COMMENT_SCHEMA, run, keep=["received_at"])
    new = to_documents(spark.readStream.schema(comments.schema).parquet(landed))
    run_available([ingest_stream(new, run.topic("raw_documents"), run.checkpoints("documents"))])
    return to_documents(comments, keep=["received_at"])


def _ingest_configured(spark: SparkSession, tables_dir: str, run: RunFolders, config: dict | None = None) -> None:
    ctx = FeedContext(spark, tables_dir, streaming=True)
    docs = read_feeds(ctx, config or read_table(spark, tables_dir, "producer_config"))
    run_available([ingest_stream(docs, run.topic("raw_documents"), run.checkpoints("feeds"))])


def ingest_configured_feeds(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Every configured feed merged into one raw_documents stream (names checked before starting)."""
    run = run or RunFolders(spark, "ingest-feeds")
    _ingest_configured(spark, tables_dir, run)
    return _read_documents(run, "raw_documents")


def publish_comment_bodies(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Bare bodies of the configured forum's comments onto the raw_tweets topic."""
    run = run or RunFolders(spark, "comment-bodies")
    name = forum_kwargs(spark, tables_dir).get("subreddit_name")
    comments = read_table(spark, tables_dir, "comment_feed")
    if name:
        comments = filter_subreddit(comments, name)
    publish(comment_bodies(comments), run.topic("raw_tweets"))
    return run.read("raw_tweets")


def repair_and_replay_documents(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Repair misshapen raw_documents messages and publish them again as proper Documents.

    Returns the repaired Documents with the positions of the messages that they come from.
    """
    run = run or RunFolders(spark, "repair")
    repaired = repaired_documents(read_table(spark, tables_dir, "document_messages"))
    repaired.write.parquet(run.table("repaired"))
    written = spark.read.schema(repaired.schema).parquet(run.table("repaired"))
    publish(encode_messages(written.select(*DOCUMENT_COLUMNS)), run.topic("raw_documents"))
    return written


def rekey_document_topic(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Republish the raw_documents history with the document id as key, so that a document's messages stay in order.

    Returns each message's old and new place.
    """
    run = run or RunFolders(spark, "rekey")
    keyed = keyed_by_document(read_table(spark, tables_dir, "document_messages"))
    publish(keyed.withColumnRenamed("msg_time", "timestamp"), run.topic("keyed_documents"))
    return keyed.select(
        "msg_partition",
        "msg_offset",
        F.col("key").alias("message_key"),
        "value",
        F.col("partition").alias("new_partition"),
        F.col("offset").alias("new_offset"),
    )


def publish_repeated_claims(posts: DataFrame, claims: DataFrame, run: RunFolders) -> DataFrame:
    """Publish which posts repeat a claim already found false, on the topic repeated_claims; both are (id, text)."""
    publish(encode_messages(repeated_claims(posts, claims)), run.topic("repeated_claims"))
    flagged = F.from_json("value", "post_id string, claim_id string, share double")
    return run.read("repeated_claims").select(flagged.alias("r")).select("r.*")


# -- scoring -------------------------------------------------------------------------------


def score_document_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Score raw_documents with the production model onto the predictions topic."""
    run = run or RunFolders(spark, "score")
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    messages = stream_table(spark, tables_dir, "document_messages")
    run_available(scoring_stream(messages, model, run.topic("predictions"), run.topic("quarantine"), run.checkpoints("score")))
    return _read_predictions(run, "predictions")


def postprocess_prediction_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Flatten prediction messages into results with a scalar FAKE probability."""
    run = run or RunFolders(spark, "postprocess")
    messages = stream_table(spark, tables_dir, "prediction_messages")
    run_available([result_stream(messages, run.topic("results"), run.checkpoints("postprocess"))])
    return _read_results(run, "results")


def score_and_postprocess_stream(
    spark: SparkSession, tables_dir: str, run: RunFolders | None = None, model: Transformer | None = None
) -> DataFrame:
    """Score raw_documents and publish flat results in one streaming query.

    The model is that of production, or the given one, such as ``common.active_model``.
    """
    run = run or RunFolders(spark, "score-results")
    model = model or stored_model(spark, tables_dir, PRODUCTION_MODEL)
    messages = stream_table(spark, tables_dir, "document_messages")
    run_available(pipeline_stream(messages, model, run.topic("results"), run.topic("quarantine"), run.checkpoints("pipeline")))
    return _read_results(run, "results")


def feeds_to_results(
    spark: SparkSession, tables_dir: str, run: RunFolders | None = None, config: dict | None = None
) -> DataFrame:
    """The whole service: configured feeds -> raw_documents -> scoring -> results.

    The feeds are those of the table ``producer_config``, or of ``config``: ``{"producers": [{name, kwargs}]}``.
    """
    run = run or RunFolders(spark, "service")
    _ingest_configured(spark, tables_dir, run, config)
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    raw = read_topic(spark, run.topic("raw_documents"), streaming=True)
    run_available(pipeline_stream(raw, model, run.topic("results"), run.topic("quarantine"), run.checkpoints("pipeline")))
    return _read_results(run, "results")


def switch_models_in_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Score each raw_documents message with the stored model that was in force when it arrived.

    Messages that are invalid, or older than all models, stay in the run's table ``scored`` with a reason.
    """
    run = run or RunFolders(spark, "switch-models")
    messages = stream_table(spark, tables_dir, "document_messages")
    versions = lambda: read_table(spark, tables_dir, "model_versions")
    load = lambda model_id: stored_model(spark, tables_dir, model_id)
    run_available([switching_stream(messages, versions, load, run.table("scored"), run.checkpoints("scored"))])
    scored = read_appended(spark, run.table("scored"), spark.createDataFrame([], SCORED).schema)
    return scored.where("reason IS NULL").select(
        "msg_partition", "msg_offset", "document_id", "model_id", "prediction", "class", "probability"
    )


# -- consumers of results --------------------------------------------------------------------

INDEX_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def export_search_index(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Upsert scored results into a JSON index folder keyed by document_id; the latest message wins.

    The results of all runs are kept in Parquet with their messages' full times and
    positions; the index objects made from them hold the result fields only.
    """
    run = run or RunFolders(spark, "export")
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    messages = stream_table(spark, tables_dir, "document_messages")
    rows = scored_results(messages, model, keep=INDEX_ORDER).where(F.col("document_id").isNotNull())
    scored = run.table("scored")
    writer = rows.writeStream.format("parquet").option("path", scored).option("checkpointLocation", run.checkpoints("export"))
    run_available([writer])
    new = spark.read.schema(rows.schema).parquet(scored)
    latest = upsert_latest(new, state_dir(spark, tables_dir, "indexed_results"), key="document_id", order=INDEX_ORDER)
    index = next_snapshot(spark, state_dir(spark, tables_dir, "search_index"))
    objects = latest.select(*RESULT_COLUMNS)
    objects.write.json(index)
    return spark.read.schema(objects.schema).json(index)


def partitioned_results_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive results as Parquet partitioned by day and source; re-archiving a day replaces only it."""
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    messages = read_table(spark, tables_dir, "document_messages")
    rows = scored_results(messages, model, keep=["msg_time"]).withColumn("day", utc_date("msg_time"))
    return archive_days(rows.select(*RESULT_COLUMNS, "day"), state_dir(spark, tables_dir, "results_archive"))


# -- monitoring streams --------------------------------------------------------------------


def late_post_monitor_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Flag raw_documents messages whose post was created over an hour before it reached the topic."""
    run = run or RunFolders(spark, "late-posts")
    msgs = stream_table(spark, tables_dir, "document_messages")
    docs = decode_documents(msgs, keep=["msg_partition", "msg_offset", "msg_time"], fields=["document_id", "created_at"])
    docs = docs.where("is_valid")
    created = parse_iso_instant(F.col("created_at"))
    late = docs.select(
        "msg_partition", "msg_offset", "document_id", seconds_between(F.col("msg_time"), created).alias("delay_s")
    ).where(F.col("delay_s") > 3600)
    run_available([topic_writer(encode_messages(late), run.topic("late_posts"), run.checkpoints("late"))])
    return run.read("late_posts").select(
        F.from_json("value", "msg_partition int, msg_offset bigint, document_id string, delay_s double").alias("r")
    ).select("r.*")


def join_documents_predictions_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Each raw_documents message paired with prediction messages for it within ten minutes."""
    run = run or RunFolders(spark, "doc-pred-join")
    docs = decode_documents(stream_table(spark, tables_dir, "document_messages"), keep=["msg_time"], fields=["document_id"])
    docs = docs.where(F.col("is_valid") & F.col("document_id").isNotNull())
    preds = decode_predictions(stream_table(spark, tables_dir, "prediction_messages"), keep=["msg_time"], fields=["document_id", "class"])
    preds = preds.where(F.col("is_object") & F.col("document_id").isNotNull())
    pairs = stateful.documents_with_predictions(docs, preds)
    out = run.table("pairs")
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", run.checkpoints("join")
    )
    run_available([writer])
    return spark.read.schema(pairs.schema).parquet(out)


def dedupe_document_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Pass each document of raw_documents on once, from its first message."""
    run = run or RunFolders(spark, "dedupe")
    msgs = stream_table(spark, tables_dir, "document_messages")
    docs = decode_documents(msgs, keep=["msg_partition", "msg_offset", "msg_time"])
    docs = docs.where(F.col("is_valid") & F.col("document_id").isNotNull())
    firsts = stateful.first_per_document(docs)
    table = run.table("first_documents")
    run_available([stateful.upsert_writer(firsts, table, run.checkpoints("dedupe"))])
    return read_changes(spark, table, ["document_id"], firsts.schema).select("msg_partition", "msg_offset", *DOCUMENT_COLUMNS)


def hourly_class_counts_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Prediction messages per hour, source and class, kept current as windows change."""
    run = run or RunFolders(spark, "hourly-counts")
    preds = decode_predictions(stream_table(spark, tables_dir, "prediction_messages"), keep=["msg_time"], fields=["source", "class"])
    counts = stateful.hourly_class_counts(preds)
    table = run.table("hourly_counts")
    key = ["window_start", "source", "class"]
    run_available([stateful.upsert_writer(counts, table, run.checkpoints("hourly"))])
    return read_changes(spark, table, key, counts.schema).select(*key, "n")


def rule_tag_counts_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Matched tweets per stream rule in 15-minute windows of arrival time."""
    run = run or RunFolders(spark, "rule-counts")
    rules = load_rules(read_table(spark, tables_dir, "stream_rules"))
    tagged = tag_tweets(stream_table(spark, tables_dir, "tweet_payloads"), rules)
    counts = stateful.rule_window_counts(tagged)
    table = run.table("rule_counts")
    key = ["window_start", "rule_id"]
    run_available([stateful.upsert_writer(counts, table, run.checkpoints("rules"))])
    return read_changes(spark, table, key, counts.schema).select("window_start", "rule_id", "tag", "n_tweets")


def author_burst_sessions(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Bursts of activity per account: sessions with a ten-minute gap and at least five tweets."""
    run = run or RunFolders(spark, "sessions")
    sessions = stateful.author_sessions(stream_table(spark, tables_dir, "tweet_payloads"))
    table = run.table("sessions")
    run_available([stateful.session_writer(sessions, table, run.checkpoints("sessions"))])
    return read_current(spark, table, sessions.schema).where(F.col("n_tweets") >= 5)


def fake_share_alerts_stream(spark: SparkSession, tables_dir: str, run: RunFolders | None = None) -> DataFrame:
    """Hours in which a source's share of FAKE predictions is unusually high."""
    run = run or RunFolders(spark, "alerts")
    preds = decode_predictions(stream_table(spark, tables_dir, "prediction_messages"), keep=["msg_time"], fields=["source", "class"])
    windows = stateful.fake_share_windows(preds)
    table = run.table("hourly_share")
    run_available([stateful.upsert_writer(windows, table, run.checkpoints("alerts"))])
    alerts = next_snapshot(spark, run.table("alerts"))
    stateful.alerts(read_changes(spark, table, ["window_start", "source"], windows.schema)).write.parquet(alerts)
    return spark.read.parquet(alerts)


def score_landed_folder(spark: SparkSession, tables_dir: str, landed: str, run: RunFolders) -> list:
    """Run the fused scoring stream once over a folder of landed raw_documents files.

    The checkpoint under ``run`` records which files were processed, so a
    second call after more files land reads only the new ones.
    """
    model = stored_model(spark, tables_dir, PRODUCTION_MODEL)
    schema = read_table(spark, tables_dir, "document_messages").schema
    messages = spark.readStream.schema(schema).parquet(landed)
    return run_available(pipeline_stream(messages, model, run.topic("results"), run.topic("quarantine"), run.checkpoints("pipeline")))


def read_results(run: RunFolders) -> DataFrame:
    return _read_results(run, "results")


# Reference SQL (DuckDB) over the landed tables, used by the tests.
_SCORED_MESSAGES = """
WITH messages AS (SELECT row_number() OVER () AS row_key, * FROM document_messages),
""" + DECODED_MESSAGES_CTE + """,
scoring_input AS (SELECT * FROM decoded WHERE is_object AND text IS NOT NULL),
""" + PROD_SCORING_SQL

_RESULT_SELECT = """
SELECT source, type, author_id, author_name, author_username,
       CASE WHEN s.p > s.threshold THEN 'FAKE' ELSE 'REAL' END AS class, created_at,
       CASE WHEN s.p > s.threshold THEN 1.0 ELSE 0.0 END AS prediction, text, document_id, location,
       s.p AS probability
"""

SCORED_RESULTS_SQL = _SCORED_MESSAGES + _RESULT_SELECT + """
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)
"""

SCORED_PREDICTIONS_SQL = _SCORED_MESSAGES + """
SELECT source, type, author_id, author_name, author_username, created_at, text, document_id, location,
       {'type': 1::BIGINT, 'values': [1 - s.p, s.p]} AS probability,
       CASE WHEN s.p > s.threshold THEN 1.0 ELSE 0.0 END AS prediction,
       CASE WHEN s.p > s.threshold THEN 'FAKE' ELSE 'REAL' END AS class
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)
"""

SEARCH_INDEX_SQL = _SCORED_MESSAGES + _RESULT_SELECT + """
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)
WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""

RESULTS_ARCHIVE_SQL = _SCORED_MESSAGES + _RESULT_SELECT + """, CAST(msg_time AS DATE) AS day
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)
"""

FLAT_RESULTS_SQL = """
WITH m AS (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages)
SELECT json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.author_id') AS author_id, json_extract_string(j, '$.author_name') AS author_name,
       json_extract_string(j, '$.author_username') AS author_username, json_extract_string(j, '$.class') AS class,
       json_extract_string(j, '$.created_at') AS created_at, TRY_CAST(json_extract(j, '$.prediction') AS DOUBLE) AS prediction,
       json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.document_id') AS document_id,
       CASE WHEN json_type(j, '$.location') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.location') AS DOUBLE[]) END AS location,
       TRY_CAST(json_extract(j, '$.probability.values[1]') AS DOUBLE) AS probability
FROM m WHERE json_type(j) = 'OBJECT'
"""

LATE_POSTS_SQL = """
WITH messages AS (SELECT * FROM document_messages),
""" + DECODED_MESSAGES_CTE + """
SELECT msg_partition, msg_offset, document_id,
       (epoch_us(msg_time) - epoch_us(strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ)) / 1e6 AS delay_s
FROM decoded
WHERE is_object AND text IS NOT NULL
  AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')
  AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
  AND (epoch_us(msg_time) - epoch_us(strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ)) / 1e6 > 3600
"""

DOCUMENT_PREDICTION_PAIRS_SQL = """
WITH d AS (
    SELECT json_extract_string(j, '$.document_id') AS document_id, msg_time AS doc_msg_time
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM document_messages)
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.text') IS NOT NULL
      AND json_extract_string(j, '$.document_id') IS NOT NULL
), p AS (
    SELECT json_extract_string(j, '$.document_id') AS document_id, msg_time AS pred_msg_time,
           json_extract_string(j, '$.class') AS class
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages)
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.document_id') IS NOT NULL
)
SELECT d.document_id, d.doc_msg_time, p.pred_msg_time, p.class
FROM d JOIN p ON d.document_id = p.document_id
 AND p.pred_msg_time >= d.doc_msg_time AND p.pred_msg_time <= d.doc_msg_time + INTERVAL 10 MINUTE
"""

FIRST_DOCUMENTS_SQL = """
WITH messages AS (SELECT * FROM document_messages),
""" + DECODED_MESSAGES_CTE + """
SELECT msg_partition, msg_offset, source, type, author_id, author_name, author_username, created_at, text,
       document_id, location
FROM decoded WHERE is_object AND text IS NOT NULL AND document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time, msg_partition, msg_offset) = 1
"""

HOURLY_CLASS_COUNTS_SQL = """
WITH m AS (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages),
d AS (
    SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS window_start,
           CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.source') END AS source,
           CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.class') END AS class
    FROM m
)
SELECT window_start, source, class, count(*) AS n FROM d GROUP BY ALL
"""

FAKE_SHARE_ALERTS_SQL = """
WITH m AS (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages),
w AS (
    SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS window_start, json_extract_string(j, '$.source') AS source,
           count(*) AS n, count(*) FILTER (WHERE json_extract_string(j, '$.class') = 'FAKE') AS n_fake
    FROM m WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.source') IS NOT NULL GROUP BY ALL
)
SELECT window_start, source, n, n_fake, n_fake / n AS share FROM w WHERE n >= 20 AND n_fake / n > 0.35
"""

BURST_SESSIONS_SQL = """
WITH r AS (
    SELECT data.author_id AS author_id, received_at,
           lag(received_at) OVER (PARTITION BY data.author_id ORDER BY received_at) AS prev
    FROM tweet_payloads WHERE data.author_id IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR received_at - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY author_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS session_no
    FROM r
)
SELECT author_id, min(received_at) AS session_start, max(received_at) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS n_tweets
FROM s GROUP BY author_id, session_no HAVING count(*) >= 5
"""

FORUM_DOCUMENTS_SQL = """
SELECT 'reddit' AS source, 'comment' AS type, author.name AS author_id, author.name AS author_name,
       author.name AS author_username,
       strftime(make_timestamp(CAST(floor(created_utc * 1000) AS BIGINT) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_at,
       body AS text, 'redditcomment_' || id AS document_id, [NULL, NULL]::DOUBLE[] AS location
FROM comment_feed
WHERE lower(subreddit) = lower((SELECT json_extract_string(kwargs, '$.subreddit_name') FROM producer_config
                               WHERE name = 'reddit_comments'))
"""

CONFIGURED_FEEDS_SQL = "SELECT * FROM (" + MATCHED_TWEET_DOCUMENTS_SQL + ") UNION ALL SELECT * FROM (" + FORUM_DOCUMENTS_SQL + ")"

FEED_RESULTS_SQL = """
WITH feed_docs AS (""" + CONFIGURED_FEEDS_SQL + """),
scoring_input AS (SELECT row_number() OVER () AS row_key, * FROM feed_docs WHERE text IS NOT NULL),
""" + PROD_SCORING_SQL + _RESULT_SELECT + """
FROM scoring_input i JOIN scores_prod_m3 s USING (row_key)
"""

RULE_WINDOW_COUNTS_SQL = """
WITH tweets AS (
    SELECT received_at, data.lang AS lang, data.is_retweet AS rt, data.is_reply AS rp,
           regexp_extract_all(lower(data.text), '[a-z0-9_]+') AS tokens
    FROM tweet_payloads
)
SELECT time_bucket(INTERVAL 15 MINUTE, t.received_at) AS window_start, r.id AS rule_id, r.tag, count(*) AS n_tweets
FROM tweets t JOIN stream_rules r
  ON t.tokens IS NOT NULL
 AND list_has_any(t.tokens, list_transform(r.any_terms, lambda x: lower(x)))
 AND (r.lang IS NULL OR r.lang = t.lang)
 AND NOT (r.exclude_retweets AND coalesce(t.rt, false))
 AND NOT (r.exclude_replies AND coalesce(t.rp, false))
GROUP BY ALL
"""

MODEL_IN_FORCE_SCORES_SQL = f"""
WITH messages AS (SELECT *, row_number() OVER () AS row_key FROM document_messages),
{DECODED_MESSAGES_CTE},
forced AS (
    SELECT d.row_key, d.msg_partition, d.msg_offset, d.document_id, d.text, v.*
    FROM decoded d JOIN model_versions v ON v.trained_at <= d.msg_time
    WHERE d.is_object AND d.text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.row_key ORDER BY v.trained_at DESC, v.model_id DESC) = 1
), tokens AS (
    SELECT row_key, model_id, stop_words, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS tok FROM forced
), sums AS (
    SELECT row_key, sum(weight) AS s
    FROM tokens t JOIN (SELECT DISTINCT model_id, term, weight FROM model_terms) w ON w.model_id = t.model_id AND w.term = t.tok
    WHERE NOT list_contains(stop_words, tok) GROUP BY row_key
), scored AS (
    SELECT f.*, 1 / (1 + exp(-(intercept + coalesce(s, 0)))) AS p FROM forced f LEFT JOIN sums USING (row_key)
)
SELECT msg_partition, msg_offset, document_id, model_id, CASE WHEN p > threshold THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction,
       CASE WHEN p > threshold THEN 'FAKE' ELSE 'REAL' END AS class, p AS probability
FROM scored
"""
