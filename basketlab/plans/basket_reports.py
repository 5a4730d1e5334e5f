"""Statistics and data-quality reports over the basket and profile tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import utc_date
from basketlab.operators import mining, quality
from basketlab.operators.pairs import top_pairs
from basketlab.plans.basket_queries import baskets, profiles
from basketlab.plans.model import keep_items
from basketlab.sources.tables import load_named

_MICROS_PER_DAY = 86_400_000_000


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket count and support share of every item in any basket."""
    kept = keep_items(baskets(spark, data_dir))
    n = kept.count()
    counts = mining.item_counts(kept)
    return counts.select("item", "freq", (F.col("freq").cast("double") / F.lit(float(n))).alias("support"))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket and distinct item."""
    return mining.basket_items(baskets(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per count of distinct items (0 for empty baskets)."""
    sizes = baskets(spark, data_dir).select(F.size("items").cast("long").alias("n_items"))
    return sizes.groupBy("n_items").agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC checkout date: baskets, and those received over 24 hours later."""
    data = baskets(spark, data_dir).filter(F.col("checkout_at").isNotNull())
    delay = F.unix_micros("received_at") - F.unix_micros("checkout_at")
    return data.groupBy(utc_date("checkout_at").alias("checkout_date")).agg(
        F.count(F.lit(1)).cast("long").alias("n_baskets"),
        F.count_if(delay > F.lit(_MICROS_PER_DAY)).cast("long").alias("n_late"),
    )


def store_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets per store and each store's share of all baskets."""
    per_store = (
        baskets(spark, data_dir)
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_baskets"))
        .persist()
    )
    total = per_store.agg(F.sum("n_baskets")).first()[0] or 0
    return per_store.withColumn("share", F.col("n_baskets").cast("double") / F.lit(float(total)))


def redelivered_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket ids delivered in two or more rows, with their number of rows."""
    return quality.redelivered(load_named(spark, data_dir, "basket_lines").select("basket_id"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space and content faults of raw basket and profile lines."""
    b = quality.line_faults(load_named(spark, data_dir, "basket_lines").select("line"), "basket_lines")
    p = quality.line_faults(load_named(spark, data_dir, "profile_lines").select("line"), "profile_lines")
    return b.unionByName(p)


def answer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, null items, padded items and unknown profiles in the answers."""
    return quality.answer_quality(
        load_named(spark, data_dir, "answer_lines"), load_named(spark, data_dir, "profile_lines")
    )


def unknown_profile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile items found in no basket, with the profiles holding each."""
    known = mining.item_counts(keep_items(baskets(spark, data_dir))).select("item")
    return quality.unknown_profile_items(profiles(spark, data_dir), known)


def top_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred item pairs held together by the most baskets."""
    kept = keep_items(baskets(spark, data_dir))
    return top_pairs(kept, mining.item_counts(kept), k=100)
