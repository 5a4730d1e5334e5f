"""Comparison of support and confidence thresholds from one mining run."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.recommend import best_rule, profile_rule_pairs


def compare_thresholds(
    itemsets: DataFrame,
    rules: DataFrame,
    n_baskets: int,
    profiles: DataFrame,
    answers: DataFrame,
    support_pcts: Sequence[int],
    confidence_pcts: Sequence[int],
    fallback: str = "0",
) -> DataFrame:
    """One row per pair of thresholds, in percent.

    ``itemsets`` and ``rules`` (with their counts) are those of the lowest
    thresholds; the others keep a part of them.  Every profile is matched once, and
    its best rule under each pair of thresholds found in one aggregation.

    Columns: support_pct, confidence_pct, n_itemsets, n_rules, n_recommended
    (profiles with a match), n_equal (answers that equal the recommendation; null
    ones and unknown profiles miss), accuracy (null without answers).
    """
    settings = [(s, c) for s in support_pcts for c in confidence_pcts]
    min_counts = {s: max(1, math.ceil(s / 100 * n_baskets)) for s in support_pcts}
    kept = [(F.col("freq") >= min_counts[s]) & (F.col("confidence") >= c / 100) for s, c in settings]

    n_itemsets = itemsets.agg(*[F.count_if(F.col("freq") >= min_counts[s]) for s, _ in settings]).first()
    n_rules = rules.agg(*[F.count_if(k) for k in kept]).first()

    item_freq = itemsets.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("item"), "freq")
    pairs = profile_rule_pairs(profiles, rules, item_freq, "left")
    best = pairs.groupBy("profile_id").agg(*[best_rule(k)["item"].alias(f"_{i}") for i, k in enumerate(kept)])
    expected = answers.select("profile_id", F.col("item").alias("_expected"), F.lit(True).alias("_answered"))
    checked = best.withColumn("_known", F.lit(True)).join(expected, "profile_id", "full")
    found = [F.col(f"_{i}") for i in range(len(settings))]
    equal = [F.col("_known") & (F.coalesce(f, F.lit(fallback)) == F.col("_expected")) for f in found]
    *hits, n_answers = checked.agg(*[F.count(f) for f in found], *[F.count_if(e) for e in equal], F.count("_answered")).first()
    n_recommended, n_equal = hits[: len(settings)], hits[len(settings) :]

    rows = [
        (*setting, *counts, counts[-1] / n_answers if n_answers else None)
        for setting, *counts in zip(settings, n_itemsets, n_rules, n_recommended, n_equal, strict=True)
    ]
    return itemsets.sparkSession.createDataFrame(
        rows,
        "support_pct long, confidence_pct long, n_itemsets long, n_rules long, n_recommended long, n_equal long, accuracy double",
    )
