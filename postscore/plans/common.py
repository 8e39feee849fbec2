"""Helpers shared by the jobs: table access, stored models, scoring and posts."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscore.operators.model import ModelStore, build_pipeline, classify, flatten_probability, load_spec
from postscore.operators.snapshots import full_path
from postscore.operators.wire import decode_documents, distinct_messages, prediction_posts
from postscore.schemas import DOCUMENT_COLUMNS, RESULT_COLUMNS
from postscore.session import shared_dir
from postscore.sources.tables import read_table

PRODUCTION_MODEL = "prod_m3"
CANDIDATE_MODEL = "cand_m4"

_loaded: dict[tuple[str, str, str], PipelineModel] = {}


def state_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder on shared storage that outlives the application, kept apart per tables folder."""
    key = hashlib.sha1(full_path(spark, tables_dir).encode()).hexdigest()[:12]
    return shared_dir(spark, name, key)


def model_store(spark: SparkSession, tables_dir: str) -> ModelStore:
    """The lasting store of the pipelines built from, or trained on, one tables folder."""
    return ModelStore(state_dir(spark, tables_dir, "models"))


def stored_model(spark: SparkSession, tables_dir: str, model_id: str) -> PipelineModel:
    """Load a model from storage by id: a version of the model tables, or a model trained here.

    A version that no application has used yet is first built from the model
    tables and saved.  One with a new training time counts as another model.
    """
    store = model_store(spark, tables_dir)
    key = (spark.sparkContext.applicationId, store.root, model_id)
    if key not in _loaded:
        _loaded[key] = store.load(stored_name(spark, tables_dir, model_id))
    return _loaded[key]


def stored_name(spark: SparkSession, tables_dir: str, model_id: str) -> str:
    """The name that a model has in the store; a version of the model tables is saved there if it wasn't yet."""
    store = model_store(spark, tables_dir)
    versions = read_table(spark, tables_dir, "model_versions")
    known = versions.where(F.col("model_id") == model_id).select(F.unix_micros("trained_at")).first()
    name = model_id if known is None else f"{model_id}-{known[0]}"
    if known is not None and not store.has(name):
        store.save(name, build_pipeline(spark, load_spec(versions, read_table(spark, tables_dir, "model_terms"), model_id)))
    return name


def active_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model last promoted by any application, or the production model if none was."""
    store = model_store(spark, tables_dir)
    return stored_model(spark, tables_dir, PRODUCTION_MODEL) if store.active() is None else store.load_active()


def model_ids(spark: SparkSession, tables_dir: str) -> list[str]:
    """Ids of all stored model versions (a small fixed table)."""
    rows = read_table(spark, tables_dir, "model_versions").select("model_id").orderBy("model_id").collect()
    return [r["model_id"] for r in rows]


def valid_documents(
    spark: SparkSession, tables_dir: str, fields: Sequence[str] | None = None, distinct: bool = True
) -> DataFrame:
    """raw_documents messages that can be scored, with their topic position and time.

    With ``fields``, only those and ``text`` are decoded, and only they are shuffled
    to leave out messages landed twice.
    """
    messages = read_table(spark, tables_dir, "document_messages")
    decoded = decode_documents(messages, keep=["msg_partition", "msg_offset", "msg_time"], fields=fields)
    valid = decoded.where("is_valid").drop("is_object", "is_valid")
    return distinct_messages(valid) if distinct else valid


def results(scored: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Scored Documents as flat results: P(FAKE) replaces the probability vector."""
    flat = flatten_probability(scored)
    return flat.select(*(extra or []), *RESULT_COLUMNS)


def score_results(df: DataFrame, model: PipelineModel, extra: list[str] | None = None) -> DataFrame:
    return results(classify(df.select(*(extra or []), *DOCUMENT_COLUMNS), model), extra)


def posts(spark: SparkSession, tables_dir: str, fields: tuple[str, ...]) -> DataFrame:
    """Latest prediction message per document, with the requested decoded fields and p."""
    return prediction_posts(read_table(spark, tables_dir, "prediction_messages"), fields)


def fake_share(n_fake: str, n: str):
    return F.try_divide(F.col(n_fake).cast("double"), F.col(n).cast("double"))


# Reference SQL (DuckDB) for scoring: given a CTE ``scoring_input(row_key, text)``,
# the CTE ``scores_{model}(row_key, p)`` of a stored model version.
SCORING_SQL_TEMPLATE = """
model_{model} AS (SELECT * FROM model_versions WHERE model_id = '{model}'),
terms_{model} AS (SELECT DISTINCT term, weight FROM model_terms WHERE model_id = '{model}'),
tokens_{model} AS (
    SELECT row_key, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS tok FROM scoring_input
),
sums_{model} AS (
    SELECT t.row_key, sum(w.weight) AS s
    FROM tokens_{model} t JOIN terms_{model} w ON w.term = t.tok
    WHERE NOT list_contains((SELECT stop_words FROM model_{model}), t.tok)
    GROUP BY ALL
),
scores_{model} AS (
    SELECT i.row_key, 1 / (1 + exp(-((SELECT intercept FROM model_{model}) + coalesce(s.s, 0)))) AS p,
           (SELECT threshold FROM model_{model}) AS threshold
    FROM scoring_input i LEFT JOIN sums_{model} s USING (row_key)
)
"""
PROD_SCORING_SQL = SCORING_SQL_TEMPLATE.format(model="prod_m3")
CAND_SCORING_SQL = SCORING_SQL_TEMPLATE.format(model="cand_m4")
BARE_SCORING_SQL = SCORING_SQL_TEMPLATE.format(model="bare_m0")

# Reference SQL: raw_documents messages decoded like the scoring job decodes them.
DECODED_MESSAGES_CTE = """
objects AS (
    SELECT *, coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS is_object FROM messages
), guarded AS (
    SELECT *, CASE WHEN is_object THEN TRY_CAST(value AS JSON) END AS j FROM objects
), decoded AS (
    SELECT *,
        json_extract_string(j, '$.source') AS source,
        json_extract_string(j, '$.type') AS type,
        json_extract_string(j, '$.author_id') AS author_id,
        json_extract_string(j, '$.author_name') AS author_name,
        json_extract_string(j, '$.author_username') AS author_username,
        json_extract_string(j, '$.created_at') AS created_at,
        json_extract_string(j, '$.text') AS text,
        json_extract_string(j, '$.document_id') AS document_id,
        CASE WHEN json_type(j, '$.location') = 'ARRAY' THEN TRY_CAST(json_extract(j, '$.location') AS DOUBLE[]) END AS location
    FROM guarded
)
"""
