"""Approximate basket statistics with stated error bounds.

Each function takes ``(spark, data_dir)``.  Counts are cardinality sketches of
basket ids over all lines, so copies need no de-duplication.  Only
``sampled_frequent_itemsets`` reads part of the baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import item_set
from basketlab.operators import mining
from basketlab.operators.sketches import distinct_items_estimate, estimated_frequencies, sample_by_key, sample_fraction
from basketlab.plans.model import SHIPPED_SUPPORT, keep_items
from basketlab.runtime import bounded_broadcast, cut_lineage
from basketlab.sources.lines import parse_baskets
from basketlab.sources.tables import load_named

QUANTILES = (0.5, 0.9, 0.99)


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Parsed basket lines, copies included, and the estimated number of baskets."""
    raw = load_named(spark, data_dir, "basket_lines").select("basket_id", item_set("line").alias("items"))
    return raw, raw.agg(F.approx_count_distinct("basket_id", 0.005)).first()[0]


def _held_by(rows: DataFrame, by: list[str], least: float) -> DataFrame:
    """Groups of lines with an estimated ``least`` baskets.

    Plain line counts are never below basket counts, so they tell the few groups
    that are worth a sketch.  These are sent to the lines, as lines brought together
    by group would crowd the tasks of the most frequent ones.
    """
    likely = rows.groupBy(*by).count().where(F.col("count") >= 0.95 * least).select(*by)
    return estimated_frequencies(rows.join(bounded_broadcast(likely)[0], by), by).where(F.col("est_freq") >= least)


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with estimated support >= 0.2; counts within 1% of N."""
    lines, n = _lines(spark, data_dir)
    return _held_by(lines.select("basket_id", F.explode("items").alias("item")), ["item"], SHIPPED_SUPPORT * n)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct items (HyperLogLog++, 0.5% relative error)."""
    lines = load_named(spark, data_dir, "basket_lines").select(item_set("line").alias("items"))
    return distinct_items_estimate(lines)


def approx_top_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with estimated support >= 0.05; counts within 1% of N."""
    lines, n = _lines(spark, data_dir)
    items = lines.select("basket_id", F.explode("items").alias("item"))
    # A pair is never more frequent than its rarer item; at most a few hundred items are this frequent.
    common = [r["item"] for r in items.groupBy("item").count().where(F.col("count") >= 0.0475 * n).select("item").collect()]
    listed = F.array(*map(F.lit, common)).cast("array<string>")
    kept = lines.select("basket_id", F.array_sort(F.array_intersect("items", listed)).alias("items"))
    first = kept.select("basket_id", "items", F.posexplode("items").alias("i", "item_a"))
    pairs = first.select("basket_id", "item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b"))
    return _held_by(pairs, ["item_a", "item_b"], 0.05 * n)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct items per basket."""
    sizes = parse_baskets(load_named(spark, data_dir, "basket_lines")).select(F.size("items").alias("n"))
    row = sizes.agg(F.percentile_approx("n", list(QUANTILES), 10000).alias("v"))
    pairs = row.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
        ).alias("z")
    )
    return pairs.select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("long").alias("value"))


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets with estimated support >= 0.2 from a basket sample (within 2 points)."""
    raw = load_named(spark, data_dir, "basket_lines").select("basket_id", "line")
    sample = keep_items(parse_baskets(sample_by_key(raw, "basket_id", sample_fraction(raw.count(), 0.02))))
    n = sample.count()
    thresholds = cut_lineage(mining.support_thresholds(sample, SHIPPED_SUPPORT, "ceil"))
    itemsets = mining.mine_itemsets(sample, thresholds)
    return itemsets.select("items", (F.col("freq").cast("double") / F.lit(float(max(n, 1)))).alias("est_support"))
