"""Dashboard and review jobs over the predictions topic.

A post is the latest prediction message of a document (greatest msg_time,
then partition, then offset).  Every job first reduces the topic to posts
with one partially aggregated shuffle on document_id, decoding only the
fields it uses, then aggregates posts with map-side combining, so an account
or source holding a large share of posts never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postscore.functions.columns import utc_date
from postscore.functions.text import model_tokens
from postscore.operators.model import load_spec
from postscore.operators.wire import decode_predictions as decode_prediction_values
from postscore.operators.wire import distinct_messages
from postscore.operators.snapshots import upsert_latest
from postscore.plans.common import PRODUCTION_MODEL, fake_share, posts, state_dir
from postscore.schemas import PREDICTION_COLUMNS
from postscore.sources.tables import read_table

SAMPLE_SIZE = 100
SAMPLE_SEED = 20260301


def class_counts_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAKE and REAL posts per source and UTC day of the latest message."""
    p = posts(spark, tables_dir, ("source", "class"))
    return p.groupBy(utc_date("msg_time").alias("day"), "source", "class").agg(F.count("*").alias("n_posts"))


def top_fake_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty accounts with the most FAKE posts, ties by source then author id."""
    p = posts(spark, tables_dir, ("source", "author_id", "class"))
    counts = (
        p.where((F.col("class") == "FAKE") & F.col("author_id").isNotNull())
        .groupBy("source", "author_id")
        .agg(F.count("*").alias("n_fake"))
    )
    order = [F.col("n_fake").desc(), F.col("source").asc_nulls_first(), F.col("author_id").asc()]
    top = counts.orderBy(*order).limit(20)
    # At most twenty rows reach the ranking window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "author_id", "n_fake")


def author_fake_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: posts, FAKE posts and mean FAKE probability."""
    p = posts(spark, tables_dir, ("source", "author_id", "class"))
    return (
        p.where(F.col("author_id").isNotNull())
        .groupBy("source", "author_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.sum((F.col("class") == "FAKE").cast("long")).alias("n_fake"),
            F.avg("p").alias("mean_p"),
        )
        .select("source", "author_id", "n_posts", F.coalesce("n_fake", F.lit(0)).alias("n_fake"), "mean_p")
    )


def score_distribution_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean FAKE probability and FAKE share per source, to watch for drift."""
    p = posts(spark, tables_dir, ("source", "class"))
    agg = p.groupBy(utc_date("msg_time").alias("day"), "source").agg(
        F.count("*").alias("n_posts"),
        F.avg("p").alias("mean_p"),
        F.sum(F.coalesce((F.col("class") == "FAKE").cast("long"), F.lit(0))).alias("n_fake"),
    )
    return agg.select("day", "source", "n_posts", "mean_p", fake_share("n_fake", "n_posts").alias("fake_share"))


def geo_grid_fake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and FAKE posts per one-degree cell, for posts with both coordinates."""
    p = posts(spark, tables_dir, ("class", "location"))
    lon, lat = F.get(F.col("location"), 0), F.get(F.col("location"), 1)
    cells = p.where(lon.isNotNull() & lat.isNotNull()).select(
        F.floor(lon).cast("int").alias("cell_lon"), F.floor(lat).cast("int").alias("cell_lat"), "class"
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count("*").alias("n_posts"), F.sum(F.coalesce((F.col("class") == "FAKE").cast("long"), F.lit(0))).alias("n_fake")
    )


def approx_probability_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of P(FAKE) per source (rank error under 0.01%)."""
    p = posts(spark, tables_dir, ("source",)).where(F.col("p").isNotNull())
    q = F.percentile_approx("p", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), 10_000)
    agg = p.groupBy("source").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("source", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def sampled_review_queue(spark: SparkSession, tables_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform sample without replacement of up to ``size`` posts per class for fact-checkers.

    Each post draws a random key; the ``size`` smallest keys of each class
    group win.  The rank filter lets Spark keep only the best ``size`` rows
    per group in each task before the shuffle, so a large class never
    gathers in one task.
    """
    p = posts(spark, tables_dir, ("class",))
    group = F.when(F.col("class").isin("FAKE", "REAL"), F.col("class")).otherwise(F.lit("OTHER"))
    keyed = p.select(group.alias("class_group"), "document_id", "p", F.rand(seed).alias("__k"))
    order = Window.partitionBy("class_group").orderBy("__k", "document_id")
    picked = keyed.withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= size)
    return picked.select("class_group", "document_id", "p")


def top_terms_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, the 25 terms found in the most posts, ties by term."""
    spec = load_spec(read_table(spark, tables_dir, "model_versions"), read_table(spark, tables_dir, "model_terms"), PRODUCTION_MODEL)
    p = posts(spark, tables_dir, ("class", "text")).where(F.col("class").isin("FAKE", "REAL") & F.col("text").isNotNull())
    terms = p.select("class", F.explode(F.array_distinct(model_tokens(F.col("text"), spec.stop_words))).alias("term"))
    counts = terms.groupBy("class", "term").agg(F.count("*").alias("n_posts"))
    order = Window.partitionBy("class").orderBy(F.col("n_posts").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 25)
    return ranked.select("class", F.col("rank").cast("int"), "term", "n_posts")


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct prediction message decoded, the probability kept as a {type, values} struct.

    A value that is null or not a JSON object gives all fields null.
    """
    msgs = distinct_messages(read_table(spark, tables_dir, "prediction_messages"))
    decoded = decode_prediction_values(msgs, keep=["msg_partition", "msg_offset"])
    return decoded.select("msg_partition", "msg_offset", *PREDICTION_COLUMNS)


def latest_prediction_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest prediction per document, merged into the compacted predictions table."""
    p = posts(spark, tables_dir, ("class", "prediction"))
    updates = p.select("document_id", "class", "prediction", F.col("p").alias("probability"), "msg_time", "msg_partition", "msg_offset")
    target = state_dir(spark, tables_dir, "compacted_predictions")
    table = upsert_latest(updates, target, key="document_id", order=["msg_time", "msg_partition", "msg_offset"])
    return table.select("document_id", "class", "prediction", "probability", "msg_time")


def audit_prediction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction messages whose label, prediction and probability contradict each other."""
    msgs = distinct_messages(read_table(spark, tables_dir, "prediction_messages"))
    d = decode_prediction_values(msgs, keep=["msg_partition", "msg_offset"]).where("is_object")
    values = F.col("probability")["values"]
    two = F.size(values) == 2
    p0, p1 = F.get(values, 0), F.get(values, 1)
    bad_probability = (
        F.col("probability").isNull()
        | values.isNull()
        | ~two
        | p0.isNull()
        | p1.isNull()
        | (F.abs(p0 + p1 - F.lit(1.0)) > F.lit(1e-9))
    )
    pred = F.col("prediction")
    label = F.when(F.isnan(pred) | (pred != 0), F.lit("FAKE")).otherwise(F.lit("REAL"))
    bad_class = ~F.col("class").eqNullSafe(label)
    expected = F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    bad_prediction = F.coalesce(two, F.lit(False)) & ~F.coalesce(pred == expected, F.lit(False))
    issues = F.array(
        F.when(F.coalesce(bad_probability, F.lit(True)), F.lit("bad_probability")),
        F.when(bad_class, F.lit("bad_class")),
        F.when(bad_prediction, F.lit("bad_prediction")),
    )
    out = d.select("msg_partition", "msg_offset", "document_id", F.explode(F.array_compact(issues)).alias("issue"))
    return out


# Reference SQL (DuckDB) over the landed tables, used by the tests.
LATEST_POSTS_CTE = """
WITH decoded AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(value, '$.document_id') AS document_id,
           json_extract_string(value, '$.source') AS source,
           json_extract_string(value, '$.author_id') AS author_id,
           json_extract_string(value, '$.class') AS class,
           TRY_CAST(json_extract(value, '$.probability.values[1]') AS DOUBLE) AS p
    FROM prediction_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), posts AS (
    SELECT * FROM decoded WHERE document_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
"""

CLASS_COUNTS_BY_SOURCE_DAY_SQL = LATEST_POSTS_CTE + """
SELECT CAST(msg_time AS DATE) AS day, source, class, count(*) AS n_posts
FROM posts GROUP BY ALL
"""

AUTHOR_FAKE_RATE_SQL = LATEST_POSTS_CTE + """
SELECT source, author_id, count(*) AS n_posts,
       count(*) FILTER (WHERE class = 'FAKE') AS n_fake, avg(p) AS mean_p
FROM posts WHERE author_id IS NOT NULL GROUP BY ALL
"""

TOP_FAKE_AUTHORS_SQL = LATEST_POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_fake DESC, source NULLS FIRST, author_id) AS INTEGER) AS rank,
       source, author_id, n_fake
FROM (SELECT source, author_id, count(*) AS n_fake FROM posts
      WHERE class = 'FAKE' AND author_id IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 20
"""

SCORE_DISTRIBUTION_BY_DAY_SQL = LATEST_POSTS_CTE + """
SELECT CAST(msg_time AS DATE) AS day, source, count(*) AS n_posts, avg(p) AS mean_p,
       count(*) FILTER (WHERE class = 'FAKE') / count(*) AS fake_share
FROM posts GROUP BY ALL
"""

GEO_GRID_SQL = """
WITH decoded AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(j, '$.document_id') AS document_id, json_extract_string(j, '$.class') AS class,
           CASE WHEN json_type(j, '$.location') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.location') AS DOUBLE[]) END AS location
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages) WHERE json_type(j) = 'OBJECT'
), posts AS (
    SELECT * FROM decoded WHERE document_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT CAST(floor(location[1]) AS INTEGER) AS cell_lon, CAST(floor(location[2]) AS INTEGER) AS cell_lat,
       count(*) AS n_posts, count(*) FILTER (WHERE class = 'FAKE') AS n_fake
FROM posts WHERE location[1] IS NOT NULL AND location[2] IS NOT NULL GROUP BY ALL
"""

LATEST_PREDICTIONS_SQL = """
WITH decoded AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(j, '$.document_id') AS document_id, json_extract_string(j, '$.class') AS class,
           TRY_CAST(json_extract(j, '$.prediction') AS DOUBLE) AS prediction,
           TRY_CAST(json_extract(j, '$.probability.values[1]') AS DOUBLE) AS probability
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages) WHERE json_type(j) = 'OBJECT'
)
SELECT document_id, class, prediction, probability, msg_time FROM decoded WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""

TOP_TERMS_BY_CLASS_SQL = """
WITH decoded AS (
    SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(j, '$.document_id') AS document_id, json_extract_string(j, '$.class') AS class,
           json_extract_string(j, '$.text') AS text
    FROM (SELECT *, TRY_CAST(value AS JSON) AS j FROM prediction_messages) WHERE json_type(j) = 'OBJECT'
), posts AS (
    SELECT * FROM decoded WHERE document_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), terms AS (
    SELECT DISTINCT document_id, class, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term
    FROM posts WHERE class IN ('FAKE', 'REAL') AND text IS NOT NULL
), counts AS (
    SELECT class, term, count(*) AS n_posts FROM terms, (SELECT stop_words AS sw FROM model_versions WHERE model_id = 'prod_m3')
    WHERE NOT list_contains(sw, term) GROUP BY ALL
)
SELECT class, CAST(rank AS INTEGER) AS rank, term, n_posts FROM (
    SELECT *, row_number() OVER (PARTITION BY class ORDER BY n_posts DESC, term) AS rank FROM counts
) WHERE rank <= 25
"""

PREDICTION_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) *, TRY_CAST(value AS JSON) AS j FROM prediction_messages),
d AS (
    SELECT msg_partition, msg_offset, json_extract_string(j, '$.document_id') AS document_id,
           json_extract_string(j, '$.class') AS class, TRY_CAST(json_extract(j, '$.prediction') AS DOUBLE) AS prediction,
           json_extract(j, '$.probability') AS prob,
           TRY_CAST(json_extract(j, '$.probability.values') AS DOUBLE[]) AS vals
    FROM m WHERE json_type(j) = 'OBJECT'
), issues AS (
    SELECT *, unnest([
        CASE WHEN prob IS NULL OR json_type(prob) = 'NULL' OR vals IS NULL OR len(vals) <> 2 OR vals[1] IS NULL OR vals[2] IS NULL
                  OR abs(vals[1] + vals[2] - 1.0) > 1e-9 THEN 'bad_probability' END,
        CASE WHEN class IS DISTINCT FROM (CASE WHEN isnan(prediction) OR prediction <> 0 THEN 'FAKE' ELSE 'REAL' END)
             THEN 'bad_class' END,
        CASE WHEN len(vals) = 2 AND NOT coalesce(prediction = (CASE WHEN vals[2] > 0.5 THEN 1.0 ELSE 0.0 END), false)
             THEN 'bad_prediction' END
    ]) AS issue FROM d
)
SELECT msg_partition, msg_offset, document_id, issue FROM issues WHERE issue IS NOT NULL
"""

DECODED_PREDICTIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_partition, msg_offset) *, TRY_CAST(value AS JSON) AS v FROM prediction_messages),
o AS (SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM m)
SELECT msg_partition, msg_offset,
       json_extract_string(j, '$.source') AS source, json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.author_id') AS author_id, json_extract_string(j, '$.author_name') AS author_name,
       json_extract_string(j, '$.author_username') AS author_username, json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.document_id') AS document_id,
       CASE WHEN json_type(j, '$.location') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.location') AS DOUBLE[]) END AS location,
       CASE WHEN json_type(j, '$.probability') = 'OBJECT' THEN {
           'type': TRY_CAST(json_extract(j, '$.probability.type') AS BIGINT),
           'values': CASE WHEN json_type(j, '$.probability.values') = 'ARRAY'
                          THEN TRY_CAST(json_extract(j, '$.probability.values') AS DOUBLE[]) END} END AS probability,
       TRY_CAST(json_extract(j, '$.prediction') AS DOUBLE) AS prediction,
       json_extract_string(j, '$.class') AS class
FROM o
"""
