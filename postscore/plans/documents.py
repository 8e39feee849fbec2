"""Jobs over the raw_documents topic: decoding, scoring, tokens and topic audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscore.functions.columns import json_object, parse_iso_instant, seconds_between, utc_date
from postscore.functions.text import DEFAULT_STOP_WORDS, code_points, model_tokens
from postscore.operators.model import classify, classify_many, load_spec
from postscore.operators.snapshots import replace_groups
from postscore.operators.wire import decode_documents as decode
from postscore.operators.wire import decode_predictions, distinct_messages, quarantine
from postscore.plans.common import (
    BARE_SCORING_SQL,
    CAND_SCORING_SQL,
    CANDIDATE_MODEL,
    DECODED_MESSAGES_CTE,
    PROD_SCORING_SQL,
    PRODUCTION_MODEL,
    model_ids,
    state_dir,
    stored_model,
    valid_documents,
)
from postscore.schemas import DOCUMENT_COLUMNS
from postscore.sources.tables import read_table

KEY = ["msg_partition", "msg_offset"]
DOCUMENT_ID = T.StructType([T.StructField("document_id", T.StringType())])


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "document_messages")


def _spec(spark: SparkSession, tables_dir: str, model_id: str):
    return load_spec(read_table(spark, tables_dir, "model_versions"), read_table(spark, tables_dir, "model_terms"), model_id)


def _terms(spark: SparkSession, tables_dir: str, model_id: str) -> DataFrame:
    """A model's (term, weight) list; its size is bounded by the version's vocab_size (see load_spec)."""
    terms = read_table(spark, tables_dir, "model_terms").where(F.col("model_id") == model_id)
    return terms.select("term", "weight").dropDuplicates(["term"])


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw_documents message decoded as a Document, with a validity flag."""
    decoded = distinct_messages(decode(_messages(spark, tables_dir), keep=KEY))
    return decoded.select(*KEY, *DOCUMENT_COLUMNS, "is_valid")


def quarantine_bad_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the model cannot score, with the raw value and why; repeats stay repeated."""
    return quarantine(_messages(spark, tables_dir), keep=KEY)


def quarantine_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and reason, the distinct messages that cannot be scored, to notice a broken producer."""
    bad = distinct_messages(quarantine(_messages(spark, tables_dir), keep=[*KEY, "msg_time"]).drop("value"))
    return bad.groupBy(utc_date("msg_time").alias("day"), "reason").agg(F.count("*").alias("n_messages"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production model's token list for each distinct valid message."""
    spec = _spec(spark, tables_dir, PRODUCTION_MODEL)
    docs = valid_documents(spark, tables_dir, [])
    return docs.select(*KEY, model_tokens(F.col("text"), spec.stop_words).alias("tokens"))


def score_with_model(spark: SparkSession, tables_dir: str, model_id: str) -> DataFrame:
    """Every distinct valid message scored by one stored model, loaded by id."""
    docs = valid_documents(spark, tables_dir, ["document_id"]).select(*KEY, "document_id", "text")
    scored = classify(docs, stored_model(spark, tables_dir, model_id))
    return scored.select(
        *KEY,
        "document_id",
        F.get(F.col("probability.values"), 1).alias("probability"),
        "prediction",
        "class",
    )


def score_with_candidate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid message scored with the candidate model."""
    return score_with_model(spark, tables_dir, CANDIDATE_MODEL)


def rescore_documents_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every stored model's score table from the whole topic history.

    All models score the messages in one pass over one scan.  The score table
    is kept as snapshots partitioned by model_id: the new snapshot holds the
    fresh scores of the rescored models and carries over the rows of any other
    model untouched.
    """
    table = state_dir(spark, tables_dir, "document_scores")
    ids = model_ids(spark, tables_dir)
    models = {m: stored_model(spark, tables_dir, m) for m in ids}
    docs = valid_documents(spark, tables_dir, ["document_id"]).select(*KEY, "document_id", "text")
    scores = classify_many(docs, models).select(*KEY, "document_id", F.explode_outer("scores").alias("s"))
    rows = scores.select(
        *KEY, F.col("s.model_id").alias("model_id"), "document_id", "s.probability", "s.prediction", "s.class"
    )
    out = replace_groups(rows, table, "model_id", ids)
    # A model partition in the table may be one this run did not rescore (a retired model).
    return out.where(F.col("model_id").isin(ids)).select(
        *KEY, "model_id", "document_id", "probability", "prediction", "class"
    )


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production and candidate scores side by side for every distinct valid message.

    Both pipelines run in the same projection over one scan: no join.
    """
    docs = valid_documents(spark, tables_dir, ["document_id"]).select(*KEY, "document_id", "text")
    prod = classify(docs, stored_model(spark, tables_dir, PRODUCTION_MODEL))
    prod = prod.select(
        *KEY, "document_id", "text",
        F.get(F.col("probability.values"), 1).alias("p_prod"),
        F.col("class").alias("class_prod"),
    )
    both = classify(prod, stored_model(spark, tables_dir, CANDIDATE_MODEL))
    return both.select(
        *KEY,
        "document_id",
        "p_prod",
        "class_prod",
        F.get(F.col("probability.values"), 1).alias("p_cand"),
        F.col("class").alias("class_cand"),
        (F.col("class_prod") != F.col("class")).alias("disagree"),
    )


def model_disagreement_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, how often the candidate model would change the production label."""
    docs = valid_documents(spark, tables_dir, ["source"]).select(*KEY, "source", "text")
    prod = classify(docs, stored_model(spark, tables_dir, PRODUCTION_MODEL))
    prod = prod.select("source", "text", F.col("class").alias("class_prod"))
    both = classify(prod, stored_model(spark, tables_dir, CANDIDATE_MODEL))
    agg = both.groupBy("source").agg(
        F.count("*").alias("n_docs"),
        F.sum((F.col("class_prod") != F.col("class")).cast("long")).alias("n_disagree"),
        F.sum(((F.col("class_prod") == "REAL") & (F.col("class") == "FAKE")).cast("long")).alias("to_fake"),
    )
    return agg.withColumn("rate", F.try_divide(F.col("n_disagree").cast("double"), F.col("n_docs").cast("double")))


def text_length_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length profile (Unicode code points) per source."""
    docs = valid_documents(spark, tables_dir, ["source"]).select("source", code_points("text").alias("len"))
    return docs.groupBy("source").agg(
        F.count("*").alias("n_docs"),
        F.sum((F.col("len") == 0).cast("long")).alias("n_empty"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        F.avg("len").alias("mean_len"),
    )


def vocabulary_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the share of model tokens that the production vocabulary knows.

    Tokens are exploded and matched against the vocabulary with a broadcast
    hash join (the vocabulary is bounded), then summed per source with
    partial aggregation before the shuffle.
    """
    spec = _spec(spark, tables_dir, PRODUCTION_MODEL)
    docs = valid_documents(spark, tables_dir, ["source"]).select("source", model_tokens(F.col("text"), spec.stop_words).alias("tokens"))
    per_source = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.size("tokens")).cast("bigint").alias("n_tokens")
    )
    terms = F.broadcast(_terms(spark, tables_dir, PRODUCTION_MODEL).select(F.col("term").alias("token")))
    known = (
        docs.select("source", F.explode("tokens").alias("token"))
        .join(terms, "token")
        .groupBy("source")
        .agg(F.count("*").alias("n_known"))
    )
    out = per_source.join(known, per_source["source"].eqNullSafe(known["source"]), "left").select(
        per_source["source"], "n_docs", "n_tokens", F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known")
    )
    return out.withColumn("coverage", F.try_divide(F.col("n_known").cast("double"), F.col("n_tokens").cast("double")))


def term_contributions_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the (at most) three vocabulary terms pushing its score most towards FAKE."""
    spec = _spec(spark, tables_dir, PRODUCTION_MODEL)
    docs = valid_documents(spark, tables_dir, []).select(*KEY, model_tokens(F.col("text"), spec.stop_words).alias("tokens"))
    positive = F.broadcast(_terms(spark, tables_dir, PRODUCTION_MODEL).where(F.col("weight") > 0))
    hits = docs.select(*KEY, F.explode("tokens").alias("term")).join(positive, "term")
    per_term = hits.groupBy(*KEY, "term", "weight").agg(F.count("*").alias("n"))
    per_term = per_term.select(*KEY, "term", (F.col("n") * F.col("weight")).alias("contribution"))
    order = Window.partitionBy(*KEY).orderBy(F.col("contribution").desc(), F.col("term").asc())
    ranked = per_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 3)
    return ranked.select(*KEY, F.col("rank").cast("int"), "term", "contribution")


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty most frequent model tokens across distinct valid messages.

    Counts are exact, which an approximate top-k may always return; the term count
    is combined per task before the shuffle, and the top fifty is a bounded take.
    """
    docs = valid_documents(spark, tables_dir, []).select(model_tokens(F.col("text"), DEFAULT_STOP_WORDS).alias("tokens"))
    counts = docs.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("term").asc()).limit(50)


def bad_created_at_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose created_at is missing or not an exact ISO UTC instant."""
    docs = valid_documents(spark, tables_dir, ["document_id", "created_at"])
    bad = F.col("created_at").isNull() | parse_iso_instant(F.col("created_at")).isNull()
    return docs.where(bad).select(*KEY, "document_id", "created_at")


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of offsets missing between each topic partition's first and last offset.

    Gap starts (o+1 absent after a present o) and gap ends (o-1 absent before
    a present o) come from anti-joins, which spread over the whole cluster;
    only the boundaries, not the offsets, are ranked to pair them up.
    """
    offsets = _messages(spark, tables_dir).select("msg_partition", "msg_offset").distinct()
    probe = offsets.select("msg_partition", F.col("msg_offset").alias("o"))
    bounds = offsets.groupBy("msg_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    after = probe.select("msg_partition", (F.col("o") + 1).alias("msg_offset"))
    starts = after.join(offsets, ["msg_partition", "msg_offset"], "left_anti").join(bounds, "msg_partition")
    starts = starts.where(F.col("msg_offset") <= F.col("hi")).select("msg_partition", F.col("msg_offset").alias("gap_start"))
    before = probe.select("msg_partition", (F.col("o") - 1).alias("msg_offset"))
    ends = before.join(offsets, ["msg_partition", "msg_offset"], "left_anti").join(bounds, "msg_partition")
    ends = ends.where(F.col("msg_offset") >= F.col("lo")).select("msg_partition", F.col("msg_offset").alias("gap_end"))
    s = starts.withColumn("k", F.row_number().over(Window.partitionBy("msg_partition").orderBy("gap_start")))
    e = ends.withColumn("k", F.row_number().over(Window.partitionBy("msg_partition").orderBy("gap_end")))
    gaps = s.join(e, ["msg_partition", "k"])
    return gaps.select(
        "msg_partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing")
    )


def redelivered_document_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads found at two or more distinct topic positions, compared byte for byte."""
    msgs = _messages(spark, tables_dir).where(F.col("value").isNotNull() & (F.col("value") != ""))
    per_value = msgs.groupBy("value").agg(
        F.count_distinct("msg_partition", "msg_offset").alias("n_positions"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
    ).where(F.col("n_positions") >= 2)
    doc_id = json_object("value", DOCUMENT_ID)["document_id"]
    return per_value.select("value", doc_id.alias("document_id"), "n_positions", "first_msg_time", "last_msg_time")


def _scored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = decode_predictions(read_table(spark, tables_dir, "prediction_messages"), keep=["msg_time"], fields=["document_id"])
    return preds.where(F.col("is_object") & F.col("document_id").isNotNull()).select("document_id", "msg_time")


def _document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = decode(_messages(spark, tables_dir), keep=["msg_time"], fields=["document_id"])
    return docs.where(F.col("is_valid") & F.col("document_id").isNotNull()).select("document_id", "msg_time")


def unscored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents published to raw_documents that never received a prediction message."""
    docs = _document_ids(spark, tables_dir).groupBy("document_id").agg(
        F.count("*").alias("n_messages"), F.min("msg_time").alias("first_msg_time")
    )
    scored = _scored_ids(spark, tables_dir).select("document_id").distinct()
    return docs.join(scored, "document_id", "left_anti")


def scoring_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of first publication, time until a document's first prediction message."""
    t_doc = _document_ids(spark, tables_dir).groupBy("document_id").agg(F.min("msg_time").alias("t_doc"))
    t_pred = _scored_ids(spark, tables_dir).groupBy("document_id").agg(F.min("msg_time").alias("t_pred"))
    lat = t_doc.join(t_pred, "document_id").select(
        F.window("t_doc", "1 hour").start.alias("hour_start"), seconds_between("t_pred", "t_doc").alias("latency_s")
    )
    return lat.groupBy("hour_start").agg(
        F.count("*").alias("n_docs"),
        F.avg("latency_s").alias("mean_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.sum((F.col("latency_s") < 0).cast("long")).alias("n_negative"),
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.
VALID_DOCUMENTS_CTE = """
WITH messages AS (
    SELECT DISTINCT ON (msg_partition, msg_offset) * FROM document_messages
), valid AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(value, '$.source') AS source,
           json_extract_string(value, '$.text') AS text,
           json_extract_string(value, '$.document_id') AS document_id,
           json_extract_string(value, '$.created_at') AS created_at
    FROM messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.text') IS NOT NULL
)
"""

TEXT_LENGTH_BY_SOURCE_SQL = VALID_DOCUMENTS_CTE + """
SELECT source, count(*) AS n_docs, count(*) FILTER (WHERE length(text) = 0) AS n_empty,
       CAST(min(length(text)) AS INTEGER) AS min_len, CAST(max(length(text)) AS INTEGER) AS max_len,
       avg(length(text)) AS mean_len
FROM valid GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT msg_partition, msg_offset FROM document_messages),
n AS (SELECT msg_partition, msg_offset, lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS nxt FROM o)
SELECT msg_partition, msg_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - msg_offset - 1 AS n_missing
FROM n WHERE nxt > msg_offset + 1
"""

QUARANTINED_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, value,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_text' END AS reason
FROM document_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR json_extract_string(value, '$.text') IS NULL
"""

QUARANTINE_COUNTS_SQL = """
WITH messages AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM document_messages),
""" + DECODED_MESSAGES_CTE + """
SELECT CAST(msg_time AS DATE) AS day, CASE WHEN is_object THEN 'no_text' ELSE 'not_object' END AS reason,
       count(*) AS n_messages
FROM decoded WHERE NOT is_object OR text IS NULL GROUP BY ALL
"""

UNSCORED_DOCUMENTS_SQL = """
WITH docs AS (
    SELECT json_extract_string(value, '$.document_id') AS document_id, msg_time FROM document_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_extract_string(value, '$.text') IS NOT NULL AND json_extract_string(value, '$.document_id') IS NOT NULL
), scored AS (
    SELECT DISTINCT json_extract_string(value, '$.document_id') AS document_id FROM prediction_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.document_id') IS NOT NULL
)
SELECT document_id, count(*) AS n_messages, min(msg_time) AS first_msg_time
FROM docs WHERE document_id NOT IN (SELECT document_id FROM scored) GROUP BY ALL
"""

CANDIDATE_MODEL_SCORES_SQL = VALID_DOCUMENTS_CTE + """
, model AS (SELECT * FROM model_versions WHERE model_id = 'cand_m4'),
tokens AS (
    SELECT msg_partition, msg_offset, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS tok FROM valid
), z AS (
    SELECT t.msg_partition, t.msg_offset, sum(w.weight) AS s
    FROM tokens t JOIN model_terms w ON w.model_id = 'cand_m4' AND w.term = t.tok
    WHERE NOT list_contains((SELECT stop_words FROM model), t.tok)
    GROUP BY ALL
)
SELECT v.msg_partition, v.msg_offset, v.document_id,
       1 / (1 + exp(-((SELECT intercept FROM model) + coalesce(z.s, 0)))) AS probability,
       CASE WHEN 1 / (1 + exp(-((SELECT intercept FROM model) + coalesce(z.s, 0)))) > (SELECT threshold FROM model)
            THEN 1.0 ELSE 0.0 END AS prediction,
       CASE WHEN 1 / (1 + exp(-((SELECT intercept FROM model) + coalesce(z.s, 0)))) > (SELECT threshold FROM model)
            THEN 'FAKE' ELSE 'REAL' END AS class
FROM valid v LEFT JOIN z USING (msg_partition, msg_offset)
"""

DECODED_DOCUMENTS_SQL = """
WITH messages AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM document_messages),
""" + DECODED_MESSAGES_CTE + """
SELECT msg_partition, msg_offset, source, type, author_id, author_name, author_username, created_at, text,
       document_id, location, is_object AND text IS NOT NULL AS is_valid
FROM decoded
"""

MODEL_TOKENS_SQL = VALID_DOCUMENTS_CTE + """
SELECT msg_partition, msg_offset,
       list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: NOT list_contains(sw, x)) AS tokens
FROM valid, (SELECT stop_words AS sw FROM model_versions WHERE model_id = 'prod_m3')
"""

MODEL_COMPARISON_SQL = VALID_DOCUMENTS_CTE + """
, scoring_input AS (SELECT msg_partition * 10000000000 + msg_offset AS row_key, * FROM valid),
""" + PROD_SCORING_SQL + "," + CAND_SCORING_SQL + """
SELECT v.msg_partition, v.msg_offset, v.document_id,
       a.p AS p_prod, CASE WHEN a.p > a.threshold THEN 'FAKE' ELSE 'REAL' END AS class_prod,
       b.p AS p_cand, CASE WHEN b.p > b.threshold THEN 'FAKE' ELSE 'REAL' END AS class_cand,
       (a.p > a.threshold) <> (b.p > b.threshold) AS disagree
FROM scoring_input v JOIN scores_prod_m3 a USING (row_key) JOIN scores_cand_m4 b USING (row_key)
"""

DISAGREEMENT_BY_SOURCE_SQL = VALID_DOCUMENTS_CTE + """
, scoring_input AS (SELECT msg_partition * 10000000000 + msg_offset AS row_key, * FROM valid),
""" + PROD_SCORING_SQL + "," + CAND_SCORING_SQL + """
SELECT v.source, count(*) AS n_docs,
       count(*) FILTER (WHERE (a.p > a.threshold) <> (b.p > b.threshold)) AS n_disagree,
       count(*) FILTER (WHERE NOT (a.p > a.threshold) AND (b.p > b.threshold)) AS to_fake,
       count(*) FILTER (WHERE (a.p > a.threshold) <> (b.p > b.threshold)) / count(*) AS rate
FROM scoring_input v JOIN scores_prod_m3 a USING (row_key) JOIN scores_cand_m4 b USING (row_key)
GROUP BY ALL
"""

ALL_MODEL_SCORES_SQL = VALID_DOCUMENTS_CTE + """
, scoring_input AS (SELECT msg_partition * 10000000000 + msg_offset AS row_key, * FROM valid),
""" + PROD_SCORING_SQL + "," + CAND_SCORING_SQL + "," + BARE_SCORING_SQL + """,
all_scores AS (
    SELECT 'prod_m3' AS model_id, * FROM scores_prod_m3
    UNION ALL SELECT 'cand_m4', * FROM scores_cand_m4
    UNION ALL SELECT 'bare_m0', * FROM scores_bare_m0
)
SELECT v.msg_partition, v.msg_offset, s.model_id, v.document_id, s.p AS probability,
       CASE WHEN s.p > s.threshold THEN 1.0 ELSE 0.0 END AS prediction,
       CASE WHEN s.p > s.threshold THEN 'FAKE' ELSE 'REAL' END AS class
FROM scoring_input v JOIN all_scores s USING (row_key)
"""

BAD_CREATED_AT_SQL = VALID_DOCUMENTS_CTE + """
SELECT msg_partition, msg_offset, document_id, created_at FROM valid
WHERE created_at IS NULL
   OR NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z')
   OR try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL
"""

REDELIVERED_VALUES_SQL = """
SELECT value,
       any_value(CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                      THEN json_extract_string(value, '$.document_id') END) AS document_id,
       count(DISTINCT (msg_partition, msg_offset)) AS n_positions,
       min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM document_messages WHERE value IS NOT NULL AND value <> ''
GROUP BY value HAVING count(DISTINCT (msg_partition, msg_offset)) >= 2
"""

LATENCY_BY_HOUR_SQL = """
WITH d AS (
    SELECT json_extract_string(value, '$.document_id') AS document_id, min(msg_time) AS t_doc FROM document_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.text') IS NOT NULL
      AND json_extract_string(value, '$.document_id') IS NOT NULL
    GROUP BY 1
), p AS (
    SELECT json_extract_string(value, '$.document_id') AS document_id, min(msg_time) AS t_pred FROM prediction_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.document_id') IS NOT NULL
    GROUP BY 1
), l AS (
    SELECT date_trunc('hour', t_doc) AS hour_start, (epoch_us(t_pred) - epoch_us(t_doc)) / 1e6 AS latency_s
    FROM d JOIN p USING (document_id)
)
SELECT hour_start, count(*) AS n_docs, avg(latency_s) AS mean_latency_s, max(latency_s) AS max_latency_s,
       count(*) FILTER (WHERE latency_s < 0) AS n_negative
FROM l GROUP BY ALL
"""

VOCABULARY_COVERAGE_SQL = VALID_DOCUMENTS_CTE + """
, t AS (
    SELECT msg_partition, msg_offset, source,
           list_filter(regexp_extract_all(lower(text), '[a-z0-9_]+'), lambda x: NOT list_contains(sw, x)) AS tokens
    FROM valid, (SELECT stop_words AS sw FROM model_versions WHERE model_id = 'prod_m3')
), k AS (
    SELECT source, count(*) AS n_known FROM (SELECT source, unnest(tokens) AS tok FROM t) x
    JOIN (SELECT DISTINCT term FROM model_terms WHERE model_id = 'prod_m3') m ON m.term = x.tok GROUP BY ALL
)
SELECT t.source, count(*) AS n_docs, CAST(sum(len(tokens)) AS BIGINT) AS n_tokens, coalesce(any_value(k.n_known), 0) AS n_known,
       CASE WHEN sum(len(tokens)) > 0 THEN coalesce(any_value(k.n_known), 0) / sum(len(tokens)) END AS coverage
FROM t LEFT JOIN k ON k.source IS NOT DISTINCT FROM t.source GROUP BY t.source
"""

TERM_CONTRIBUTIONS_SQL = VALID_DOCUMENTS_CTE + """
, t AS (
    SELECT msg_partition, msg_offset, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM valid
), c AS (
    SELECT msg_partition, msg_offset, term, count(*) * any_value(m.weight) AS contribution
    FROM t JOIN (SELECT DISTINCT term, weight FROM model_terms WHERE model_id = 'prod_m3') m USING (term)
    WHERE NOT list_contains((SELECT stop_words FROM model_versions WHERE model_id = 'prod_m3'), term)
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, CAST(rank AS INTEGER) AS rank, term, contribution FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY contribution DESC, term) AS rank
    FROM c WHERE contribution > 0
) WHERE rank <= 3
"""

TOP_TERMS_SQL = VALID_DOCUMENTS_CTE + """
, t AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM valid)
SELECT term, count(*) AS est_count FROM t
WHERE term NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')
GROUP BY term ORDER BY est_count DESC, term LIMIT 50
"""
