"""Mining, rule and recommendation results over a folder of input tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``basket_lines``, ``profile_lines``, ``answer_lines`` and
``pattern_lines``, and returns a DataFrame.  Jobs that write files put them
in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import exact_ratio
from basketlab.operators import mining, recommend
from basketlab.operators import rules as rule_ops
from basketlab.operators.backtest import compare_recommenders, restored_by_rules
from basketlab.operators.daily_rules import DailyRules
from basketlab.operators.ordering import with_position
from basketlab.operators.quality import answer_quality
from basketlab.operators.scoring import agreement, recommendation_accuracy as accuracy_of
from basketlab.operators.sequences import next_purchase_rules as purchase_rules
from basketlab.operators.sequences import purchase_sequences as member_sequences
from basketlab.operators.significance import significant_rules as rules_beyond_chance
from basketlab.operators.similarity import recommend_similar, restored_by_similarity, similar_items
from basketlab.operators.tuning import compare_thresholds
from basketlab.plans import jobs
from basketlab.plans.model import (
    SHIPPED_CONFIDENCE,
    SHIPPED_FALLBACK,
    SHIPPED_SUPPORT,
    VARIANT_FALLBACK,
    VARIANT_SUPPORT,
    keep_items,
    mine,
    shipped_itemsets,
    shipped_model,
    variant_itemsets,
    variant_model,
)
from basketlab.runtime import cut_lineage, hold, release_after, shared_path
from basketlab.sources import text
from basketlab.sources.lines import parse_answers, parse_baskets, parse_patterns, parse_profiles
from basketlab.sources.tables import load_named, table_path

log = logging.getLogger(__name__)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baskets(load_named(spark, data_dir, "basket_lines"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_profiles(load_named(spark, data_dir, "profile_lines"))


def patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_patterns(load_named(spark, data_dir, "pattern_lines"))


# -- sources and sinks -------------------------------------------------------


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical item set per distinct basket, with store and times."""
    return baskets(spark, data_dir)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical item set per profile line."""
    return profiles(spark, data_dir)


def read_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty item sets listed in the saved pattern file."""
    return patterns(spark, data_dir)


def write_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipped itemsets as one text file and return its lines."""
    itemsets = shipped_itemsets(baskets(spark, data_dir))
    out = shared_path(spark, "patterns")
    text.write_patterns(itemsets, out, mode="overwrite", single_file=True)
    return text.read_numbered_lines(spark, out)


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipped recommendations as one text file and return its lines."""
    recs = recommend_top1(spark, data_dir)
    out = shared_path(spark, "recommendations")
    text.write_recommendations(recs, out, mode="overwrite", single_file=True)
    return text.read_numbered_lines(spark, out)


# -- thresholds and mining ---------------------------------------------------


def support_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum basket counts for both rounding rules (ceil 0.2, floor 0.092)."""
    kept = keep_items(baskets(spark, data_dir))
    ceil_rule = mining.support_thresholds(kept, SHIPPED_SUPPORT, "ceil").select(
        F.lit("ceil").alias("rounding"), F.lit(SHIPPED_SUPPORT).alias("min_support"), "n_baskets", "min_count"
    )
    floor_rule = mining.support_thresholds(kept, VARIANT_SUPPORT, "floor").select(
        F.lit("floor").alias("rounding"), F.lit(VARIANT_SUPPORT).alias("min_support"), "n_baskets", "min_count"
    )
    return ceil_rule.unionByName(floor_rule)


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single items at or above the variant threshold ``max(1, floor(0.092 N))``."""
    kept = keep_items(baskets(spark, data_dir))
    thresholds = mining.support_thresholds(kept, VARIANT_SUPPORT, "floor")
    return mining.frequent_items(kept, thresholds)


def fpgrowth_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent itemsets at the shipped support, mined with MLlib FP-growth."""
    return shipped_itemsets(baskets(spark, data_dir), miner="fpgrowth")


def apriori_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent itemsets at the variant support, mined level by level."""
    return variant_itemsets(baskets(spark, data_dir))


def _variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = keep_items(baskets(spark, data_dir))
    thresholds = cut_lineage(mining.support_thresholds(kept, VARIANT_SUPPORT, "floor"))
    upto_pairs = mining.mine_itemsets(kept, thresholds, max_size=2)
    return upto_pairs.filter(F.size("items") == 2)


def candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 candidates from frequent pairs that share their first item."""
    return mining.candidate_itemsets(_variant_pairs(spark, data_dir))


def candidate_itemsets_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates as the union of every two distinct frequent pairs."""
    return mining.candidate_itemsets_all_pairs(_variant_pairs(spark, data_dir))


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket counts of the saved pattern file's itemsets, zero included."""
    kept = keep_items(baskets(spark, data_dir))
    return mining.count_itemsets(patterns(spark, data_dir), kept)


def pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped itemsets as text, ordered by ascending count then text."""
    itemsets = shipped_itemsets(baskets(spark, data_dir))
    lines = itemsets.select(F.array_join("items", " ").alias("pattern"), "freq")
    return with_position(lines, [F.col("freq"), F.col("pattern")]).select("position", "pattern", "freq")


def itemset_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per size for the shipped and the variant thresholds."""
    data = baskets(spark, data_dir)
    shipped = shipped_itemsets(data).withColumn("miner", F.lit("fpgrowth"))
    variant = variant_itemsets(data).withColumn("miner", F.lit("apriori"))
    both = shipped.unionByName(variant)
    return both.groupBy("miner", F.size("items").cast("long").alias("size")).agg(
        F.count(F.lit(1)).cast("long").alias("n_itemsets")
    )


# -- rules -------------------------------------------------------------------


def expand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out rules of the shipped itemsets, with the set's count."""
    return rule_ops.expand_rules(shipped_itemsets(baskets(spark, data_dir)))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped rules: support 0.2, confidence >= 0.6."""
    return shipped_model(baskets(spark, data_dir)).rules


def apriori_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant rules: every leave-one-out rule, two-decimal confidence."""
    return variant_model(baskets(spark, data_dir)).rules


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules implied by the saved pattern file, recounted on the baskets."""
    kept = keep_items(baskets(spark, data_dir))
    return rule_ops.rule_confidence(patterns(spark, data_dir), kept)


# -- matching and recommendation ---------------------------------------------


def _shipped(spark: SparkSession, data_dir: str):
    return shipped_model(baskets(spark, data_dir)), profiles(spark, data_dir)


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (profile, shipped rule) pair where the rule applies."""
    model, profs = _shipped(spark, data_dir)
    return recommend.match_rules(profs, model.rules, model.item_freq)


def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best confidence of each item proposed to a profile."""
    return recommend.score_items(match_rules(spark, data_dir))


def recommend_top1(spark: SparkSession, data_dir: str) -> DataFrame:
    """One recommendation per profile from the shipped rules, fallback "0"."""
    model, profs = _shipped(spark, data_dir)
    return recommend.recommend_top1(profs, model.rules, SHIPPED_FALLBACK, model.item_freq)


def recommend_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three unheld items per profile, best first."""
    model, profs = _shipped(spark, data_dir)
    return recommend.recommend_topn(profs, model.rules, 3, model.item_freq)


def saved_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules implied by the saved pattern file with recounted rounded confidence."""
    kept = keep_items(baskets(spark, data_dir))
    scored = rule_ops.rule_confidence(patterns(spark, data_dir), kept)
    return cut_lineage(scored.filter(F.col("confidence").isNotNull()))


def recommend_from_saved_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item per profile from the saved pattern file's rules, fallback ""."""
    rules = saved_pattern_rules(spark, data_dir)
    return recommend.recommend_top1(profiles(spark, data_dir), rules, VARIANT_FALLBACK)


def recommend_topn_saved_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three unheld items per profile from the saved pattern file's rules, best first."""
    return recommend.recommend_topn(profiles(spark, data_dir), saved_pattern_rules(spark, data_dir), 3)


def fallback_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with no matching shipped rule, with the reason."""
    data = baskets(spark, data_dir)
    model = shipped_model(data)
    from basketlab.operators.quality import fallback_reasons

    known = mining.item_counts(keep_items(data)).select("item")
    return fallback_reasons(profiles(spark, data_dir), model.rules, known, model.item_freq)


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles matched by each shipped rule, zero included."""
    model, profs = _shipped(spark, data_dir)
    return recommend.rule_match_counts(profs, model.rules, model.item_freq)


def recommended_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles receiving each item as their top recommendation (matches only)."""
    return recommend.recommended_item_counts(match_rules(spark, data_dir))


def profile_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching shipped rules and distinct proposed items per profile."""
    model, profs = _shipped(spark, data_dir)
    return recommend.profile_match_counts(profs, model.rules, model.item_freq)


def tied_top_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose best score is shared by two or more items, compared as exact fractions."""
    model, profs = _shipped(spark, data_dir)
    ratio = exact_ratio("freq", "antecedent_freq").alias("ratio")
    rules = rule_ops.counted_rules(model.itemsets, SHIPPED_CONFIDENCE)
    rules = rules.withColumn("confidence", F.struct(ratio, F.col("confidence").alias("value")))
    tied = recommend.tied_top_profiles(recommend.score_items(recommend.match_rules(profs, rules, model.item_freq)))
    return tied.withColumn("score", F.col("score.value"))


# -- jobs and their reports ---------------------------------------------------


def _run(spark: SparkSession, data_dir: str, job) -> jobs.JobResult:
    return job(
        spark,
        table_path(data_dir, "basket_lines"),
        table_path(data_dir, "profile_lines"),
        shared_path(spark, "job-patterns"),
        shared_path(spark, "job-results"),
    )


def fpgrowth_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shipped job end to end; return its recommendations."""
    return _run(spark, data_dir, jobs.fpgrowth_recommend_job).recommendations


def apriori_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the variant job end to end; return its recommendations."""
    return _run(spark, data_dir, jobs.apriori_recommend_job).recommendations


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, frequent itemsets and rules of the shipped setting, as one row."""
    model = shipped_model(baskets(spark, data_dir))
    n = model.thresholds.select(F.coalesce(F.sum("n_baskets"), F.lit(0)).cast("long").alias("n_baskets"))
    p = model.itemsets.agg(F.count(F.lit(1)).cast("long").alias("n_patterns"))
    r = model.rules.agg(F.count(F.lit(1)).cast("long").alias("n_rules"))
    # Three one-row aggregates side by side, joined on a constant key.
    key = F.lit(0).alias("_k")
    return (
        n.select(key, "n_baskets")
        .join(p.select(key, "n_patterns"), "_k")
        .join(r.select(key, "n_rules"), "_k")
        .drop("_k")
    )


def recommendation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answered profiles whose shipped recommendation equals the answer.

    The answers are checked first, and the numbers of their faults logged.
    """
    raw_answers = load_named(spark, data_dir, "answer_lines")
    faults = answer_quality(raw_answers, load_named(spark, data_dir, "profile_lines")).collect()
    log.info("faults in the sample answers: %s", ", ".join(f"{r.fault}={r.n}" for r in faults))
    return accuracy_of(recommend_top1(spark, data_dir), parse_answers(raw_answers))


# Thresholds to compare, in percent.
COMPARED_SUPPORTS = (10, 15, 20, 25, 30)
COMPARED_CONFIDENCES = (40, 60, 80)


def threshold_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules, coverage and agreement with the sample answers under other thresholds."""
    thresholds, itemsets = mine(baskets(spark, data_dir), min(COMPARED_SUPPORTS) / 100)
    rules = cut_lineage(rule_ops.counted_rules(itemsets, min(COMPARED_CONFIDENCES) / 100))
    answers = parse_answers(load_named(spark, data_dir, "answer_lines"))
    return compare_thresholds(
        itemsets,
        rules,
        thresholds.first()["n_baskets"],
        profiles(spark, data_dir),
        answers,
        COMPARED_SUPPORTS,
        COMPARED_CONFIDENCES,
        SHIPPED_FALLBACK,
    )


def similar_item_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item per profile: the one most similar to an item it holds."""
    bought = hold(baskets(spark, data_dir).select("basket_id", "items"))
    return recommend_similar(profiles(spark, data_dir), similar_items(bought), SHIPPED_FALLBACK)


def recommender_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often rules, item similarity and plain popularity restore an item hidden from a profile."""
    with release_after():
        bought = hold(baskets(spark, data_dir).select("basket_id", "items"))
        profs = hold(profiles(spark, data_dir))
        one_group = F.lit(0).alias("everyone")
        trials = {
            "rules": restored_by_rules(profs.select(one_group, "items"), shipped_model(bought).rules.select(one_group, "*"), ["everyone"]),
            "similar": restored_by_similarity(profs, similar_items(bought)),
            "popular": recommend.restored_by_popularity(profs, mining.item_counts(bought)),
        }
        return cut_lineage(compare_recommenders(trials))


def next_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What members with a loyalty card buy later after buying an item."""
    cards = load_named(spark, data_dir, "basket_members")
    return purchase_rules(baskets(spark, data_dir).join(cards, "basket_id"), SHIPPED_SUPPORT, SHIPPED_CONFIDENCE)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What members with a loyalty card buy over three or more trips, each within 30 days of the last."""
    cards = load_named(spark, data_dir, "basket_members")
    return member_sequences(baskets(spark, data_dir).join(cards, "basket_id"), SHIPPED_SUPPORT)


def significant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliable rules between single items, rare ones included, that are unlikely to be chance."""
    return rules_beyond_chance(baskets(spark, data_dir), min_baskets=20, min_confidence=SHIPPED_CONFIDENCE, max_adjusted_p=0.05)


def daily_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped rules as of the end of each day, from the baskets delivered by then."""
    daily = DailyRules(spark, shared_path(spark, "daily-rules"), SHIPPED_SUPPORT, SHIPPED_CONFIDENCE)
    daily.add(baskets(spark, data_dir))
    return daily.rules()


def job_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the shipped and the variant job recommend the same item."""
    data = baskets(spark, data_dir)
    profs = profiles(spark, data_dir)
    shipped = shipped_model(data)
    variant = variant_model(data)
    a = recommend.recommend_top1(profs, shipped.rules, SHIPPED_FALLBACK, shipped.item_freq)
    b = recommend.recommend_top1(profs, variant.rules, VARIANT_FALLBACK, variant.item_freq)
    return agreement(a, b)
