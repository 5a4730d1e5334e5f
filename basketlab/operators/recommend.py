"""Rule matching, item scoring and top-k recommendation.

A rule matches a profile when the profile holds every antecedent item and
lacks the consequent.  Matching is an *anchored containment join*: each rule
is keyed on one antecedent member (its rarest, when item counts are given),
each profile is exploded on its items, and an equi-join on the anchor meets
every (profile, rule) pair at most once; the subset and "not held" tests run
as the join condition.  The rule table is bounded by the mining thresholds
and is broadcast only after its size is checked, otherwise Spark shuffles
both sides on the anchor (with adaptive skew splitting).

Ties: among items with the best confidence the smallest item in code-point
order wins, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions import is_subset
from basketlab.runtime import bounded_broadcast


# Profiles that one task ranks items for, on average.
PROFILES_PER_TASK = 10_000


def anchor_rules(rules: DataFrame, item_freq: DataFrame | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``anchor``: the antecedent member to join profiles on.

    With ``item_freq`` (groups..., item, freq) the rarest member is chosen (ties: the
    smallest item), which keeps the join fan-out low; otherwise the first.
    Rules with an empty antecedent cannot be anchored and are dropped.
    """
    rules = rules.filter(F.size("antecedent") > 0)
    if item_freq is None:
        return rules.withColumn("anchor", F.element_at("antecedent", 1))
    key = [*group_cols, "antecedent", "consequent"]
    members = rules.select(*key, F.explode("antecedent").alias("item"))
    freq, _ = bounded_broadcast(item_freq.select(*group_cols, "item", "freq"))
    ranked = members.join(freq, [*group_cols, "item"], "left").groupBy(*key).agg(
        F.min(F.struct(F.coalesce(F.col("freq"), F.lit(0)).alias("f"), F.col("item").alias("i"))).alias("_a")
    )
    return rules.join(ranked.select(*key, F.col("_a.i").alias("anchor")), key)


def profile_rule_pairs(
    profiles: DataFrame,
    rules: DataFrame,
    item_freq: DataFrame | None,
    how: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exploded profiles joined to the rules that match them; ``how`` is inner or left.

    With ``group_cols``, which profiles, rules and ``item_freq`` then have, a
    profile meets only the rules of its own group.  All columns of the rules
    are kept.
    """
    anchored = anchor_rules(rules, item_freq, group_cols)
    anchored, _ = bounded_broadcast(anchored.withColumnsRenamed({c: f"_rule_{c}" for c in group_cols}))
    explode = F.explode_outer if how == "left" else F.explode
    exploded = profiles.select(
        "profile_id", *group_cols, F.col("items").alias("_held"), explode("items").alias("_item")
    )
    cond = (
        (exploded["_item"] == anchored["anchor"])
        & ~F.array_contains(exploded["_held"], anchored["consequent"])
        & is_subset(anchored["antecedent"], exploded["_held"])
    )
    for c in group_cols:
        cond &= exploded[c] == anchored[f"_rule_{c}"]
    return exploded.join(anchored, cond, how)


def match_rules(profiles: DataFrame, rules: DataFrame, item_freq: DataFrame | None = None) -> DataFrame:
    """Every (profile, rule) pair where the rule applies.

    Columns: profile_id, antecedent, consequent, confidence.  Profiles
    without matches (empty ones included) give no rows.
    """
    pairs = profile_rule_pairs(profiles, rules, item_freq, "inner")
    return pairs.select("profile_id", "antecedent", "consequent", "confidence")


def score_items(matches: DataFrame) -> DataFrame:
    """Each proposed item's best confidence among the matching rules."""
    return matches.groupBy("profile_id", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("score")
    )


def best_rule(among: Column | None = None) -> Column:
    """Aggregate of the best matching rule, as (neg, item): highest confidence, then smallest item.

    ``neg`` is the negated confidence.  With ``among``, only rules that fulfil it count.
    """
    counts = F.col("consequent").isNotNull()
    return F.min(
        F.when(
            counts if among is None else counts & among,
            F.struct((-F.col("confidence")).alias("neg"), F.col("consequent").alias("item")),
        )
    )


def recommend_top1(
    profiles: DataFrame,
    rules: DataFrame,
    fallback: str | None = "0",
    item_freq: DataFrame | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exactly one recommendation per profile: the best unheld item or ``fallback``.

    Columns: profile_id, groups..., item, score (0.0 for the fallback).  One outer join
    and one aggregation on ``profile_id``: profiles without a match, empty ones
    included, survive the outer join with nulls and get the fallback.
    """
    pairs = profile_rule_pairs(profiles, rules, item_freq, "left", group_cols)
    best = pairs.groupBy("profile_id", *group_cols).agg(best_rule().alias("_best"))
    return best.select(
        "profile_id",
        *group_cols,
        F.coalesce(F.col("_best.item"), F.lit(fallback).cast("string")).alias("item"),
        F.coalesce(-F.col("_best.neg") + F.lit(0.0), F.lit(0.0)).alias("score"),
    )


def _most_frequent_lacked(profiles: DataFrame, item_freq: DataFrame) -> DataFrame:
    """Add ``_new``: the item with the highest ``freq`` that a profile lacks, as (neg, item), or null.

    A profile of n items lacks one of the top n + 1, so only as many are looked at.
    """
    longest = profiles.select(F.max(F.size("items"))).first()[0] or 0
    top = item_freq.orderBy(F.col("freq").desc(), "item").limit(longest + 1)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("freq")).alias("neg"), "item")))
    top = top.agg(ranked.alias("_top")).withColumn("_k", F.lit(0))
    lacked = F.filter(F.slice("_top", F.lit(1), F.size("items") + 1), lambda c: ~F.array_contains("items", c["item"]))
    return profiles.withColumn("_k", F.lit(0)).join(F.broadcast(top), "_k").withColumn("_new", F.get(lacked, F.lit(0))).drop("_k", "_top")


def recommend_popular(profiles: DataFrame, item_freq: DataFrame) -> DataFrame:
    """The item with the highest ``freq`` that a profile lacks, or null: (profile_id, item).

    Ties go to the smallest item.
    """
    return _most_frequent_lacked(profiles, item_freq).select("profile_id", F.col("_new.item").alias("item"))


def restored_by_popularity(profiles: DataFrame, item_freq: DataFrame) -> DataFrame:
    """Hide each item of each profile in turn and name the most frequent one it then lacks: (hidden, best, n).

    That is the hidden item, where it comes before the best one that the whole profile lacks.
    """
    trials = _most_frequent_lacked(profiles, item_freq).select("_new", F.explode("items").alias("hidden"))
    known, _ = bounded_broadcast(item_freq.select(F.col("item").alias("hidden"), (-F.col("freq")).alias("_neg")))
    itself = F.when(F.col("_neg").isNotNull(), F.struct(F.col("_neg").alias("neg"), F.col("hidden").alias("item")))
    best = F.least("_new", itself)["item"].alias("best")
    return trials.join(known, "hidden", "left").select("hidden", best, F.lit(1).cast("long").alias("n"))


def best_matches(matches: DataFrame) -> DataFrame:
    """Best matching item per profile; profiles without a match are absent."""
    best = matches.groupBy("profile_id").agg(best_rule().alias("_best"))
    return best.select("profile_id", F.col("_best.item").alias("item"), (-F.col("_best.neg") + F.lit(0.0)).alias("score"))


def recommend_topn(profiles: DataFrame, rules: DataFrame, n: int = 3, item_freq: DataFrame | None = None) -> DataFrame:
    """Up to ``n`` distinct unheld items per profile, best first.

    Columns: profile_id, rank (1-based), item, score.  Unmatched profiles give
    no rows.  Ranking is by descending score, then ascending item.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    # A short profile can match very many rules.  So each task gets few profiles, and all the matches of each.
    profiles = profiles.repartition(profiles.count() // PROFILES_PER_TASK + 1, "profile_id")
    scores = score_items(match_rules(profiles, rules, item_freq))
    return rank_scores(scores, n)


def rank_scores(scores: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` best items per profile from (profile_id, item, score)."""
    order = Window.partitionBy("profile_id").orderBy(F.col("score").desc(), F.col("item").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= n).select("profile_id", "rank", "item", "score")


def rule_match_counts(profiles: DataFrame, rules: DataFrame, item_freq: DataFrame | None = None) -> DataFrame:
    """Profiles matched by each rule, zero included."""
    counts = match_rules(profiles, rules, item_freq).groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("n_profiles")
    )
    joined = rules.select("antecedent", "consequent", "confidence").join(counts, ["antecedent", "consequent"], "left")
    return joined.select(
        "antecedent", "consequent", "confidence", F.coalesce("n_profiles", F.lit(0)).cast("long").alias("n_profiles")
    )


def profile_match_counts(profiles: DataFrame, rules: DataFrame, item_freq: DataFrame | None = None) -> DataFrame:
    """Per profile (all of them): matching rules and distinct proposed items."""
    pairs = profile_rule_pairs(profiles, rules, item_freq, "left")
    return pairs.groupBy("profile_id").agg(
        F.count("consequent").cast("long").alias("n_rules"),
        F.count_distinct("consequent").cast("long").alias("n_items"),
    )


def tied_top_profiles(scores: DataFrame) -> DataFrame:
    """Profiles whose best score is shared by two or more items.

    Scores may be of any type that Spark can order.
    """
    by_profile = Window.partitionBy("profile_id")
    top = scores.withColumn("_top", F.max("score").over(by_profile)).filter(F.col("score") == F.col("_top"))
    counted = top.groupBy("profile_id", F.col("_top").alias("score")).agg(F.count(F.lit(1)).alias("n_tied"))
    return counted.filter(F.col("n_tied") >= 2).select("profile_id", "score", F.col("n_tied").cast("long"))


def recommended_item_counts(matches: DataFrame) -> DataFrame:
    """How many profiles get each item as their top recommendation (matches only)."""
    return best_matches(matches).groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("n_profiles"))
