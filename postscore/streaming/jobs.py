"""The service's streaming jobs, each an unstarted writer with its own checkpoint.

* ``scoring_stream``: raw_documents -> predictions (plus a quarantine of
  messages that cannot be scored).
* ``result_stream``: predictions -> flat results with P(FAKE).
* ``pipeline_stream``: raw_documents -> results in one fused query.
* ``ingest_stream``: Documents of configured feeds -> raw_documents.

All four are stateless per-row projections: no shuffle, no state, and the
model's vocabulary reaches executors inside the pipeline.  Sinks are topics
(Kafka or a folder); folder sinks commit each micro-batch exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from postscore.operators.model import classify, flatten_probability
from postscore.operators.wire import decode_documents, decode_predictions, quarantine
from postscore.schemas import DOCUMENT_COLUMNS, PREDICTION_COLUMNS, RESULT_COLUMNS
from postscore.sources.topics import Topic, encode_messages, topic_writer


def _checkpoint(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def quarantine_writer(messages: DataFrame, topic: Topic, checkpoint_root: str, keep: Sequence[str] = ()) -> DataStreamWriter:
    """Messages that cannot be scored, as JSON {position..., value, reason}, into a quarantine topic."""
    return topic_writer(encode_messages(quarantine(messages, keep=keep)), topic, _checkpoint(checkpoint_root, "quarantine"))


def scored_documents(messages: DataFrame, model: Transformer, keep: Sequence[str] = ()) -> DataFrame:
    """Valid decoded Documents with probability struct, prediction and class."""
    docs = decode_documents(messages, keep=list(keep)).where("is_valid").select(*keep, *DOCUMENT_COLUMNS)
    return classify(docs, model)


def scoring_stream(
    messages: DataFrame,
    model: Transformer,
    predictions: Topic,
    quarantine: Topic,
    checkpoint_root: str,
) -> list[DataStreamWriter]:
    """raw_documents messages to Prediction messages, and unusable messages to quarantine."""
    scored = scored_documents(messages, model).select(*PREDICTION_COLUMNS)
    return [
        topic_writer(encode_messages(scored), predictions, _checkpoint(checkpoint_root, "predictions")),
        quarantine_writer(messages, quarantine, checkpoint_root),
    ]


def flat_results(prediction_messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prediction messages that are JSON objects, flattened to results (probability = P(FAKE))."""
    decoded = decode_predictions(prediction_messages, keep=list(keep)).where("is_object")
    return flatten_probability(decoded.select(*keep, *PREDICTION_COLUMNS)).select(*keep, *RESULT_COLUMNS)


def result_stream(prediction_messages: DataFrame, results: Topic, checkpoint_root: str) -> DataStreamWriter:
    """Prediction messages to flat results."""
    return topic_writer(encode_messages(flat_results(prediction_messages)), results, _checkpoint(checkpoint_root, "results"))


def scored_results(messages: DataFrame, model: Transformer, keep: Sequence[str] = ()) -> DataFrame:
    """raw_documents messages straight to flat results (scoring and flattening fused)."""
    return flatten_probability(scored_documents(messages, model, keep)).select(*keep, *RESULT_COLUMNS)


def pipeline_stream(
    messages: DataFrame,
    model: Transformer,
    results: Topic,
    quarantine: Topic,
    checkpoint_root: str,
) -> list[DataStreamWriter]:
    """raw_documents messages to results in one query, plus the quarantine."""
    out = scored_results(messages, model)
    return [
        topic_writer(encode_messages(out), results, _checkpoint(checkpoint_root, "results")),
        quarantine_writer(messages, quarantine, checkpoint_root),
    ]


def ingest_stream(documents: DataFrame, raw_documents: Topic, checkpoint_root: str) -> DataStreamWriter:
    """Documents to the raw_documents topic as one JSON object per message."""
    return topic_writer(encode_messages(documents.select(*DOCUMENT_COLUMNS)), raw_documents, _checkpoint(checkpoint_root, "ingest"))
