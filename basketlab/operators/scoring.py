"""Comparing recommendations with expected answers or with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recommendation_accuracy(recs: DataFrame, expected: DataFrame) -> DataFrame:
    """Exact agreement over all expected users, as one row.

    ``expected`` has one row per profile_id (item may be null).  A null
    expected item or a profile without a recommendation counts as a miss;
    fallbacks compare as ordinary values.  Columns: n_users, n_equal,
    accuracy (null when there are no expected users).
    """
    joined = expected.join(recs.select("profile_id", F.col("item").alias("_rec")), "profile_id", "left")
    hit = F.col("item").isNotNull() & F.col("_rec").isNotNull() & (F.col("item") == F.col("_rec"))
    counts = joined.agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.count_if(hit).cast("long").alias("n_equal"),
    )
    return counts.withColumn("accuracy", F.try_divide(F.col("n_equal").cast("double"), F.col("n_users")))


def agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """Share of profiles where two recommenders give the same item string.

    Both inputs have one row per profile_id.  Columns: n_profiles, n_same,
    share (null when there are no profiles).
    """
    joined = first.select("profile_id", F.col("item").alias("_a")).join(
        second.select("profile_id", F.col("item").alias("_b")), "profile_id", "full"
    )
    same = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") == F.col("_b"))
    counts = joined.agg(
        F.count(F.lit(1)).cast("long").alias("n_profiles"),
        F.count_if(same).cast("long").alias("n_same"),
    )
    return counts.withColumn("share", F.try_divide(F.col("n_same").cast("double"), F.col("n_profiles")))
