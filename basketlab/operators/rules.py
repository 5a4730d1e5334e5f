"""Association rules from itemsets.

A frequent set X of two or more items gives one rule ``X - {i} => i`` per
member i; its confidence is ``freq(X) / freq(X - {i})``.  The antecedent's
count comes from an equi-join back to the itemsets on the canonical set, so
no basket is scanned again when the counts were mined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions import leave_one_out, round_half_up_ratio
from basketlab.operators.mining import count_itemsets


def expand_rules(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Leave-one-out rules of every set with two or more items.

    Columns: groups..., antecedent, consequent, freq (the full set's count).
    """
    multi = itemsets.filter(F.size("items") > 1)
    exploded = multi.select(*group_cols, "items", "freq", F.explode("items").alias("consequent"))
    return exploded.select(
        *group_cols,
        leave_one_out("items", "consequent").alias("antecedent"),
        "consequent",
        F.col("freq").cast("long").alias("freq"),
    )


def counted_rules(itemsets: DataFrame, min_confidence: float = 0.0, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rules with confidence at or above ``min_confidence``, and the counts behind it.

    ``itemsets`` must be downward closed (every subset of a listed set is
    listed), as mined itemsets are.  Columns: groups..., antecedent,
    consequent, freq, antecedent_freq, confidence.
    """
    rules = expand_rules(itemsets, group_cols)
    antecedents = itemsets.select(
        *group_cols, F.col("items").alias("antecedent"), F.col("freq").cast("long").alias("antecedent_freq")
    )
    confidence = F.col("freq").cast("double") / F.col("antecedent_freq").cast("double")
    joined = rules.join(antecedents, [*group_cols, "antecedent"]).withColumn("confidence", confidence)
    return joined.filter(F.col("confidence") >= F.lit(float(min_confidence))).select(
        *group_cols, "antecedent", "consequent", "freq", "antecedent_freq", "confidence"
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = 0.6, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rules with confidence at or above ``min_confidence`` (inclusive).

    As :func:`counted_rules`, without the counts.
    """
    return counted_rules(itemsets, min_confidence, group_cols).drop("freq", "antecedent_freq")


def rounded_rules(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every leave-one-out rule with confidence rounded half up to two decimals.

    No confidence minimum is applied.  ``itemsets`` must be downward closed.
    """
    confidence = round_half_up_ratio("freq", "antecedent_freq").alias("confidence")
    return counted_rules(itemsets, group_cols=group_cols).select(*group_cols, "antecedent", "consequent", confidence)


def rule_confidence(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Score the rules implied by arbitrary itemsets by recounting baskets.

    Counts every full set and every antecedent in one containment pass, and
    rounds the ratio half up to two decimals; null when the antecedent occurs
    in no basket.  Nothing is filtered.  Columns: antecedent, consequent,
    itemset_freq, antecedent_freq, confidence.
    """
    rules = expand_rules(itemsets.withColumn("freq", F.lit(0)), ()).drop("freq")
    full = itemsets.select("items")
    needed = full.unionByName(rules.select(F.col("antecedent").alias("items"))).distinct()
    counts = count_itemsets(needed, baskets)
    with_full = rules.withColumn("_full", F.array_sort(F.array_union("antecedent", F.array("consequent"))))
    f_full = counts.select(F.col("items").alias("_full"), F.col("freq").alias("itemset_freq"))
    f_ante = counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    scored = with_full.join(f_full, "_full").join(f_ante, "antecedent")
    return scored.select(
        "antecedent",
        "consequent",
        "itemset_freq",
        "antecedent_freq",
        round_half_up_ratio("itemset_freq", "antecedent_freq").alias("confidence"),
    )
