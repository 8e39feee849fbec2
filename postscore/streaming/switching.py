"""Scoring while models change: each message is scored by the model in force when it arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postscore.operators.model import classify_by_id
from postscore.operators.snapshots import append_changes
from postscore.operators.wire import LATEST_ORDER, decode_documents

SCORED = (
    "msg_partition int, msg_offset bigint, msg_time timestamp, document_id string, model_id string, "
    "prediction double, class string, probability double, reason string, value string"
)


def model_in_force(versions: DataFrame, time: str) -> Column:
    """The id of the last model trained by a row's time, then the greatest id; null before the first."""
    since = F.unix_micros("trained_at")
    # A row for each stored model, of which there are few.
    known = sorted(versions.select(since.alias("since"), "model_id").dropna().collect(), reverse=True)
    return F.coalesce(*[F.when(F.unix_micros(time) >= r["since"], r["model_id"]) for r in known], F.lit(None).cast("string"))


def switching_stream(
    messages: DataFrame, versions: Callable[[], DataFrame], load: Callable[[str], Transformer], table: str, checkpoint: str
) -> DataStreamWriter:
    """Score raw_documents messages into ``table``, each with the model in force at its ``msg_time``.

    The stored ``versions`` are read anew for each micro-batch, so a new model takes over without a
    restart.  Every message is written once: with its score, or with its value and the reason why it
    has none.  Read the table with ``snapshots.read_appended`` and the schema ``SCORED``.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = decode_documents(batch, keep=[*LATEST_ORDER, "value"], fields=["document_id"])
        docs = docs.withColumn("model_id", model_in_force(versions(), "msg_time"))
        reason = F.when(~F.col("is_object"), "not_object").when(~F.col("is_valid"), "no_text").when(F.col("model_id").isNull(), "no_model")
        docs = docs.withColumn("reason", reason)
        needed = sorted(r["model_id"] for r in docs.select("model_id").dropna().distinct().collect())
        scored = classify_by_id(docs, {model_id: load(model_id) for model_id in needed})
        usable = F.col("reason").isNull()
        outputs = [F.when(usable, F.col(c)).alias(c) for c in ("model_id", "prediction", "class", "probability")]
        rows = scored.select(*LATEST_ORDER, "document_id", *outputs, "reason", F.when(~usable, F.col("value")).alias("value"))
        append_changes(rows, batch_id, table)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
