"""Exact order statistics per group without gathering a group into one task.

A percentile_approx sketch (bounded memory, merged across tasks) brackets the
target rank; a second pass counts the rows below the bracket and keeps only
the rows inside it, a small slice of each group; the exact value is then
picked among those.  A group whose bracket misses the target (the sketch's
rank error bound makes that unexpected) falls back to ranking all its rows,
so the answer is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 10.0 / ACCURACY


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, the ceil(n/2)-th smallest non-null value (n = non-null values)."""
    return kth_smallest(df, keys, value, lambda n: F.ceil(n / F.lit(2.0)), 0.5)


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, rank_of, q: float) -> DataFrame:
    """Per group, the value of 1-based rank ``rank_of(n)`` in ascending order.

    ``q`` is where that rank sits as a fraction of n; it places the bracket.
    """
    keys = list(keys)
    v = F.col(value)
    values = df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull())
    lo_q, hi_q = max(0.0, q - MARGIN), min(1.0, q + MARGIN)
    stats = values.groupBy(*keys).agg(
        F.count("*").alias("__n"),
        F.percentile_approx("__v", F.array(F.lit(lo_q), F.lit(hi_q)), ACCURACY).alias("__b"),
    )
    stats = stats.select(
        *keys,
        rank_of(F.col("__n")).cast("long").alias("__k"),
        F.col("__b")[0].alias("__lo"),
        F.col("__b")[1].alias("__hi"),
    )
    joined = values.join(stats, keys)
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    counts = joined.groupBy(*keys).agg(
        F.sum((F.col("__v") < F.col("__lo")).cast("long")).alias("__below"),
        F.sum(inside.cast("long")).alias("__inside"),
    )
    plan = stats.join(counts, keys).select(
        *keys,
        "__lo",
        "__hi",
        "__k",
        "__below",
        ((F.col("__k") > F.col("__below")) & (F.col("__k") <= F.col("__below") + F.col("__inside"))).alias("__ok"),
    )
    cand = values.join(plan, keys).where(~F.col("__ok") | ((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))))
    target = F.when(F.col("__ok"), F.col("__k") - F.col("__below")).otherwise(F.col("__k"))
    order = Window.partitionBy(*keys).orderBy("__v")
    picked = cand.withColumn("__r", F.row_number().over(order)).where(F.col("__r") == target)
    return picked.select(*keys, F.col("__v").alias(value))
