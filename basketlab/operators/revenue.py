"""Item sets that bring in the most revenue when bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.runtime import saved_table

# Sums of the same values in another order may differ by about this share.
_ROUNDING = 1e-9


def high_revenue_sets(lines: DataFrame, min_share: float) -> DataFrame:
    """Sets whose revenue is at least ``min_share`` of all revenue: ``items, freq, revenue``.

    ``lines`` has ``basket_id, item, revenue``, with no null and no negative
    revenue.  A set's revenue is what its items bring in within the baskets that
    hold them all, and ``freq`` counts these.

    Revenue can rise as a set grows, so a rich set may have poor parts and those
    can't be dropped.  A bound can: what a set and all later items of its baskets
    bring in together.  No set grown from it by later items exceeds that, so one
    whose bound is too low grows no further.
    """
    sold = saved_table(lines.groupBy("basket_id", "item").agg(F.sum("revenue").alias("revenue")), "basket-revenue")
    least = (sold.agg(F.sum("revenue")).first()[0] or 0.0) * min_share * (1 - _ROUNDING)
    rest = F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("rest")
    held = sold.groupBy("basket_id").agg(rest).select(F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("revenue"), "rest")
    found = None
    while True:
        grown = held.select("items", "revenue", "rest", F.posexplode("rest").alias("place", "next"))
        grown = grown.select(
            F.concat("items", F.array("next.item")).alias("items"),
            (F.col("revenue") + F.col("next.revenue")).alias("revenue"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        )
        grown = saved_table(grown, "grown-sets")
        later = F.aggregate("rest", F.lit(0.0), lambda total, x: total + x["revenue"])
        sums = grown.groupBy("items").agg(
            F.count("*").alias("freq"), F.sum("revenue").alias("revenue"), F.sum(F.col("revenue") + later).alias("bound")
        )
        sums = saved_table(sums.filter(F.col("bound") >= least), "bounded-sets")
        rich = sums.filter(F.col("revenue") >= least).select("items", "freq", "revenue")
        found = rich if found is None else found.unionByName(rich)
        if sums.isEmpty():
            return found
        held = grown.filter(F.size("rest") > 0).join(sums.select("items"), "items", "left_semi")
