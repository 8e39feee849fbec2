"""Quality of a classifier on posts of which people reviewed only some."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_quality(scored: DataFrame, group: str) -> DataFrame:
    """Precision and recall of FAKE for each value of ``group`` (null is one too), from partial reviews.

    ``scored`` has the predicted ``class`` and ``review``: FAKE, REAL or null for posts that nobody
    reviewed.  Reviewers may look at one class more than at the other, so the reviewed share of FAKE
    is scaled up to all posts of each predicted class by itself.  A class without posts adds nothing;
    one with posts but no reviews leaves what depends on it null.
    """
    columns = [F.count("*").alias("n_posts"), F.count("review").alias("n_reviewed")]
    for c in ("FAKE", "REAL"):
        mine = F.col("class") == c
        columns += [
            F.count_if(mine).alias(f"n_{c}"),
            F.avg(F.when(mine & F.col("review").isNotNull(), (F.col("review") == "FAKE").cast("double"))).alias(f"share_{c}"),
        ]
    fakes = lambda c: F.when(F.col(f"n_{c}") == 0, 0.0).otherwise(F.col(f"n_{c}") * F.col(f"share_{c}"))
    recall = F.try_divide(fakes("FAKE"), fakes("FAKE") + fakes("REAL"))
    return scored.groupBy(group).agg(*columns).select(
        group, "n_posts", "n_reviewed", F.col("share_FAKE").alias("precision"), recall.alias("recall")
    )
