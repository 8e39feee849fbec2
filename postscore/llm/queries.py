"""The operators applied to whole tables: each job takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscore.llm import (
    decontaminate,
    language_model,
    licenses,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
    secrets,
    sharding,
    vector_codes,
    warc,
)
from postscore.llm.groups import join_few
from postscore.session import run_dir, work_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of each document, the rules it fails, and whether the current policy keeps it."""
    judged = quality_rules.ledger(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = F.col("quality.failed")
    rejects = lambda version: failed.bitwiseAND(F.lit(quality_rules.mask(quality_rules.POLICIES[version]))) != 0
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *(F.col(f"quality.{m}").alias(m) for m in measures),
        rejects("base").alias("base_failed"),
        (~rejects("base") & ~rejects("v1")).alias("kept"),
        failed.alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, ten or more in a row, and the items."""
    hits = decontaminate.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in eight shards of one mixture and equal row counts."""
    return sharding.interleaved_shards(_table(spark, tables_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def _fold(parts: int, fold: int):
    """Whether a row is in one of ``parts`` folds that its id decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document, their labels, and how freely the text may be reused."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def score_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a bigram model of six of seven folds."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), held_out=_fold(7, 2))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; labels are learned from two of three folds only."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    good = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    known = docs.select("doc_id").where(~_fold(3, 1)).join(good.where(~_fold(3, 1)), "doc_id", "left")
    return quality_model.score(docs, quality_model.train(docs, known)).select(
        "doc_id", _fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def cut_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that stand elsewhere too, and how many were cut."""
    return line_dedup.dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "cut_lines", "text"
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys, hexadecimal strings and random strings in each document, with their places."""
    return secrets.secret_spans(_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of each embedding, how far it is from the embedding, and the same summed over its label."""
    rows = _table(spark, tables_dir, "embeddings")
    work_root(spark)
    books = vector_codes.learn_codebooks(rows, "vec_id", "embedding")
    coded = vector_codes.encode(rows, books, "embedding", ["vec_id", "label"]).checkpoint()
    # Null labels are one group too; as a struct they meet each other.
    group = F.struct("label").alias("group")
    errors = coded.groupBy(group).agg(F.sum("error").alias("label_error")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_few(coded.withColumn("group", group), errors, "group").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, equal payloads once, and list what the files hold."""
    folder = run_dir(spark, "archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_index(spark, folder).select(
        F.col("id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )
