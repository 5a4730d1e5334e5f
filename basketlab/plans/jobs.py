"""The end-to-end recommendation jobs, over Parquet tables or text files.

Each takes four locations: baskets, profiles, a pattern output and a result
output.  It mines the baskets, writes the frequent itemsets as text
(one space-joined set per line, least frequent first, no counts), derives
rules, recommends one item per profile and writes one item per line in
``profile_id`` order.  A large output is spread over files whose names follow the
order of the lines.  The counts of baskets, frequent itemsets and rules are
logged and returned.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.recommend import recommend_top1
from basketlab.plans.model import (
    SHIPPED_CONFIDENCE,
    SHIPPED_FALLBACK,
    SHIPPED_SUPPORT,
    VARIANT_FALLBACK,
    VARIANT_SUPPORT,
    RuleModel,
    shipped_model,
    variant_model,
)
from basketlab.runtime import cut_lineage, path_exists
from basketlab.sources.lines import read_baskets, read_profiles
from basketlab.sources.text import read_basket_text, read_profile_text, write_patterns, write_recommendations

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    """What a job produced: the recommendations and the counts it reports."""

    recommendations: DataFrame  # profile_id, item, score
    n_baskets: int
    n_patterns: int
    n_rules: int


def _deliver(
    model: RuleModel, profiles: DataFrame, fallback: str, pattern_path: str, result_path: str, mode: str
) -> JobResult:
    """Recommend from a mined model and write both outputs."""
    n_baskets, n_patterns, n_rules = model.counts()
    log.info("baskets=%d frequent itemsets=%d rules=%d", n_baskets, n_patterns, n_rules)
    recs = cut_lineage(recommend_top1(profiles, model.rules, fallback, model.item_freq))
    write_patterns(model.itemsets, pattern_path, mode, single_file=False)
    write_recommendations(recs, result_path, mode, single_file=False)
    return JobResult(recs, n_baskets, n_patterns, n_rules)


def fpgrowth_recommend_job(
    spark: SparkSession,
    basket_path: str,
    profile_path: str,
    pattern_path: str,
    result_path: str,
    min_support: float = SHIPPED_SUPPORT,
    min_confidence: float = SHIPPED_CONFIDENCE,
    miner: str | None = None,
) -> JobResult:
    """The shipped job: FP-growth at support 0.2 (ceil), confidence >= 0.6, fallback "0".

    Existing output at either location is replaced.
    """
    model = shipped_model(read_baskets(spark, basket_path), min_support, min_confidence, miner=miner)
    return _deliver(model, read_profiles(spark, profile_path), SHIPPED_FALLBACK, pattern_path, result_path, "overwrite")


def text_recommend_job(
    spark: SparkSession,
    basket_path: str,
    profile_path: str,
    pattern_path: str,
    result_path: str,
    min_support: float = SHIPPED_SUPPORT,
    min_confidence: float = SHIPPED_CONFIDENCE,
) -> JobResult:
    """The shipped job over text files that hold one basket or profile per line.

    ``profile_id`` is the 0-based number of the profile's line; blank lines
    count.  Existing output at either location is replaced.
    """
    model = shipped_model(read_basket_text(spark, basket_path), min_support, min_confidence)
    profiles = read_profile_text(spark, profile_path)
    return _deliver(model, profiles, SHIPPED_FALLBACK, pattern_path, result_path, "overwrite")


def apriori_recommend_job(
    spark: SparkSession,
    basket_path: str,
    profile_path: str,
    pattern_path: str,
    result_path: str,
    min_support: float = VARIANT_SUPPORT,
) -> JobResult:
    """The level-wise variant job: support 0.092 (floor), all rules rounded, fallback "".

    Fails before writing anything if either output location already exists.
    """
    for path in (pattern_path, result_path):
        if path_exists(spark, path):
            raise FileExistsError(f"output location already exists: {path}")
    model = variant_model(read_baskets(spark, basket_path), min_support)
    profiles = read_profiles(spark, profile_path)
    return _deliver(model, profiles, VARIANT_FALLBACK, pattern_path, result_path, "errorifexists")
