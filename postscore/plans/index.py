"""A search index kept in parts: an update rewrites only the parts whose documents changed."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscore.operators.model import classify, flatten_probability
from postscore.operators.snapshots import latest_rows, next_snapshot, read_parts, snapshots, write_parts
from postscore.operators.wire import LATEST_ORDER, decode_documents, latest_per_document
from postscore.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA

#: Parts of the index; a document's id decides its part.
PARTS = 64

_ORDER = "msg_time timestamp, msg_partition int, msg_offset bigint"
_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DOCUMENT_SCHEMA.fields)
INDEX_SCHEMA = f"{_ORDER}, {_FIELDS}, prediction double, class string, probability double"


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the index, each with its score and the position of its message."""
    return read_parts(spark, f"{root}/documents", _schema(spark, INDEX_SCHEMA))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _resent(spark: SparkSession, root: str) -> DataFrame:
    """Later positions of documents that were sent again as they were."""
    folders = [f"{root}/resent/v={n}" for n in snapshots(spark, f"{root}/resent")[1]]
    ddl = f"document_id string, {_ORDER}"
    return spark.read.schema(ddl).parquet(*folders) if folders else spark.createDataFrame([], ddl)


def update_index(messages: DataFrame, model: Transformer, root: str) -> DataFrame:
    """Bring the index at ``root`` up to date with raw_documents messages, and say what they changed.

    Returns (document_id, change) for each document of the messages: ``added``, ``replaced`` if one of
    its fields changed, or ``none``.  A document's latest message counts, whatever the order of the
    updates, so the index is that of all messages at once.  Only new and changed documents are scored,
    only parts that hold some are written, and an update given again writes nothing.
    """
    spark = messages.sparkSession
    posts = decode_documents(messages, keep=LATEST_ORDER).where("is_valid")
    new = latest_per_document(posts, [c for c in DOCUMENT_COLUMNS if c != "document_id"]).checkpoint()
    part = F.pmod(F.xxhash64("document_id"), F.lit(PARTS)).cast("int")
    touched = [r["part"] for r in new.select(part.alias("part")).distinct().collect()]
    index = read_parts(spark, f"{root}/documents", _schema(spark, INDEX_SCHEMA), touched)
    fields, order = F.struct(*DOCUMENT_COLUMNS), F.struct(*LATEST_ORDER)
    seen = latest_rows(index.select("document_id", *LATEST_ORDER).union(_resent(spark, root)), ["document_id"], LATEST_ORDER)
    old = index.select("document_id", fields.alias("old")).join(seen.select("document_id", order.alias("seen")), "document_id")
    compared = new.withColumn("new", fields).withColumn("order", order).join(old, "document_id", "left")
    later, same = F.col("order") > F.col("seen"), F.col("new").eqNullSafe(F.col("old"))
    change = F.when(F.col("old").isNull(), "added").when(later & ~same, "replaced").otherwise("none")
    changes = compared.select(*new.columns, change.alias("change"), (later & same).alias("again")).checkpoint()

    changed = changes.where("change != 'none'").select(*LATEST_ORDER, *DOCUMENT_COLUMNS)
    dirty = [r["part"] for r in changed.select(part.alias("part")).distinct().collect()]
    if dirty:
        scored = flatten_probability(classify(changed, model)).select(*_schema(spark, INDEX_SCHEMA).names)
        kept = index.where(part.isin(dirty)).join(changed.select("document_id"), "document_id", "left_anti").select(*scored.columns)
        write_parts(kept.union(scored).withColumn("part", part), f"{root}/documents")
    again = changes.where("again").select("document_id", *LATEST_ORDER)
    if again.limit(1).count():
        again.write.parquet(next_snapshot(spark, f"{root}/resent"))
    return changes.select("document_id", "change")
