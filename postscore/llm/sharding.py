"""Shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source, and a row's place there, as a
fraction of the source's size, is its place in the whole: sorted by that fraction, every
stretch of rows holds each source in proportion.  The sorted rows are cut into stretches
whose sizes differ by one at most.

Neither order is made by one sort of a whole source or of the whole table.  Hash values
and fractions are spread evenly, so both are cut into equal ranges; a rank is the number
of rows in earlier ranges plus the rank within the range.  A source with a third of all
rows is thus ranked by as many tasks as its size asks for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interleaved_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, text_crc32, shard, slot) for every row of ``docs``.

    size is the text's UTF-8 bytes plus 1 (a null text: 1); slot counts a shard's rows from
    0 in their order.  A null source is treated as the source ''.  Equal rows are told
    apart arbitrarily, which leaves the result the same.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    ).withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    total = docs.count()
    ranges = max(1, math.isqrt(total))
    order = ["mixed", "doc_id", "text_crc32", "size"]

    unit = (F.col("mixed") / F.lit(2.0**64) + 0.5) * ranges
    rows = rows.withColumn("range", F.least(F.floor(unit), F.lit(ranges - 1)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        rows.groupBy("source", "range")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("of", F.sum("n").over(Window.partitionBy("source")))
        .drop("n")
    )
    within = F.row_number().over(Window.partitionBy("source", "range").orderBy(*order)) - 1
    placed = (
        rows.withColumn("within", within)
        .join(ranked, ["source", "range"])
        .withColumn("share", (F.col("before") + F.col("within") + 0.5) / F.col("of"))
        .withColumn("stretch", F.least(F.floor(F.col("share") * ranges), F.lit(ranges - 1)))
    )
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        placed.groupBy("stretch")
        .agg(F.count("*").alias("n"))
        .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n")
    )
    within = F.row_number().over(Window.partitionBy("stretch").orderBy("share", "source", *order)) - 1
    place = placed.withColumn("at", within).join(stretches, "stretch").withColumn("place", F.col("start") + F.col("at"))
    return place.withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        "shard",
        F.expr(f"place - (shard * bigint({total}) + {shards - 1}) div {shards}").alias("slot"),
    )
