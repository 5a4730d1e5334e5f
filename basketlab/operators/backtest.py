"""Tests of recommenders: how often they restore an item that was hidden from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.recommend import recommend_top1
from basketlab.runtime import bounded_broadcast, cut_lineage


def restored_by_rules(baskets: DataFrame, rules: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hide each item of each basket in turn and name what the rules of its group say: (groups..., hidden, best, n).

    ``n`` such trials gave ``best``, which is null if no rule matched the other
    items.  ``hidden`` is null for items that no rule has.

    Only items that occur in a rule matter for the answer.  So baskets are reduced
    to these, equal ones merged, and each set that is left is answered once.
    """
    g = list(group_cols)
    used = rules.select(*g, F.explode(F.array_append("antecedent", F.col("consequent"))).alias("item"))
    lists, _ = bounded_broadcast(used.groupBy(*g).agg(F.collect_set("item").alias("_used")))
    nothing = F.array().cast("array<string>")
    held = F.coalesce(F.array_sort(F.array_intersect("items", "_used")), nothing)
    sets = baskets.join(lists, g, "left").select(*g, F.size("items").alias("_n"), held.alias("items"))
    sets = sets.groupBy(*g, "items").agg(F.count("*").alias("_w"), F.sum("_n").alias("_n"))

    hidden = sets.select(*g, "items", "_w", F.explode("items").alias("hidden"))
    hidden = hidden.select(*g, F.array_remove("items", F.col("hidden")).alias("items"), "hidden", F.col("_w").alias("n"))
    # Hiding an item that no rule has leaves the whole reduced set.
    others = F.col("_n") - F.col("_w") * F.size("items")
    other = sets.select(*g, "items", F.lit(None).cast("string").alias("hidden"), others.alias("n"))
    trials = cut_lineage(hidden.unionByName(other))

    shown = trials.select(*g, "items").distinct().withColumn("profile_id", F.col("items"))
    best = recommend_top1(shown, rules, fallback=None, group_cols=g)
    answers = best.select(*g, F.col("profile_id").alias("items"), F.col("item").alias("best"))
    return trials.join(answers, [*g, "items"]).select(*g, "hidden", "best", "n")


def restored_items(baskets: DataFrame, rules: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Hide each item of each basket in turn and see whether the rules of its group restore it.

    Columns: groups..., n_trials (one per basket and item), n_answered (some rule
    matched the other items), n_hits (the best one gave the hidden item).  A group
    of empty baskets has no trials, but its row.
    """

    def trials_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return restored_by_rules(baskets, rules, group_cols).groupBy(*group_cols).agg(
        F.sum("n").alias("n_trials"),
        trials_where(F.col("best").isNotNull()).alias("n_answered"),
        trials_where(F.col("best") == F.col("hidden")).alias("n_hits"),
    )


def compare_recommenders(trials: Mapping[str, DataFrame]) -> DataFrame:
    """How often each recommender restored an item that was hidden from a profile.

    ``trials`` has a recommender's answers under its name: ``hidden, best`` (null where it
    had no answer) and ``n``, the number of such trials.  Columns: method, n_trials,
    n_answered, n_hits, n_items (different items named) and hit_rate, null without trials.
    """

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))

    def tested(method: str, answers: DataFrame) -> DataFrame:
        # Few different items are named, so each is counted before they are brought together.
        named = answers.groupBy("best").agg(
            total(F.lit(True)).alias("n_trials"), total(F.col("best") == F.col("hidden")).alias("n_hits")
        )
        return named.agg(
            F.lit(method).alias("method"),
            F.coalesce(F.sum("n_trials"), F.lit(0)).alias("n_trials"),
            F.coalesce(F.sum(F.when(F.col("best").isNotNull(), F.col("n_trials"))), F.lit(0)).alias("n_answered"),
            F.coalesce(F.sum("n_hits"), F.lit(0)).alias("n_hits"),
            F.count("best").alias("n_items"),
        )

    results = reduce(DataFrame.unionByName, [tested(*named) for named in trials.items()])
    return results.withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_trials").cast("double")))
