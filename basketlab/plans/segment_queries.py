"""Itemsets and rules mined separately per store and per checkout month.

All segments are mined in the same jobs: the segment key is carried through
every join and aggregation of the level-wise miner, and each segment gets its
own threshold from its own basket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import utc_date
from basketlab.operators.backtest import restored_items
from basketlab.operators.pairs import top_pairs_per_group
from basketlab.operators.recommend import recommend_top1
from basketlab.operators.rules import association_rules
from basketlab.plans.basket_queries import baskets, profiles
from basketlab.plans.model import SHIPPED_CONFIDENCE, SHIPPED_FALLBACK, SHIPPED_SUPPORT, mine, shipped_model
from basketlab.sources.tables import load_named

# A store's itemset must also be held by at least this many of its baskets.
STORE_MIN_BASKETS = 20


def _store_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine(baskets(spark, data_dir), SHIPPED_SUPPORT, group_cols=["store_id"], at_least=STORE_MIN_BASKETS)[1]


def _monthly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    data = baskets(spark, data_dir).filter(F.col("checkout_at").isNotNull())
    return data.select(F.trunc(utc_date("checkout_at"), "month").alias("month"), "items")


def _month_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine(_monthly_baskets(spark, data_dir), SHIPPED_SUPPORT, group_cols=["month"])[1]


def store_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: itemsets at ceil(0.2 N_s) and at least 20 baskets."""
    return _store_itemsets(spark, data_dir).select("store_id", "items", "freq")


def store_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: rules at confidence 0.6 from the store's own counts."""
    rules = association_rules(_store_itemsets(spark, data_dir), SHIPPED_CONFIDENCE, ["store_id"])
    return rules.select("store_id", "antecedent", "consequent", "confidence")


def monthly_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC checkout month: itemsets at ceil(0.2 N_m)."""
    return _month_itemsets(spark, data_dir).select("month", "items", "freq")


def monthly_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC checkout month: rules at confidence 0.6."""
    rules = association_rules(_month_itemsets(spark, data_dir), SHIPPED_CONFIDENCE, ["month"])
    return rules.select("month", "antecedent", "consequent", "confidence")


def store_top_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the hundred item pairs held together by the most of its baskets."""
    return top_pairs_per_group(baskets(spark, data_dir), "store_id", k=100)


def store_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item per profile from the rules of the store whose online shop it browsed."""
    model = shipped_model(baskets(spark, data_dir), group_cols=["store_id"], at_least=STORE_MIN_BASKETS)
    browsed = profiles(spark, data_dir).join(load_named(spark, data_dir, "profile_stores"), "profile_id", "left")
    found = recommend_top1(browsed, model.rules, SHIPPED_FALLBACK, model.item_freq, ["store_id"])
    return found.select("profile_id", "store_id", "item", "score")


def monthly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each month's rules restore an item hidden from the next month's baskets."""
    monthly = _monthly_baskets(spark, data_dir)
    model = shipped_model(monthly, group_cols=["month"])
    following = F.add_months("month", 1).alias("month")
    tested = monthly.join(F.broadcast(model.thresholds.select(following)), "month")
    counts = restored_items(tested, model.rules.withColumn("month", following), ["month"])
    return counts.withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_trials")))
