"""Rule models: baskets -> thresholds -> frequent itemsets -> rules.

Two settings are used throughout the project:

* the **shipped** setting: support 0.2 with ``ceil(0.2 * N)``, confidence at
  least 0.6 (unrounded), fallback "0";
* the **variant** (level-wise) setting: support 0.092 with
  ``max(1, floor(0.092 * N))``, every rule kept, confidence rounded half up to
  two decimals, fallback "".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining import fpgrowth_itemsets, mine_itemsets, support_thresholds
from basketlab.operators.rules import association_rules, rounded_rules
from basketlab.runtime import cut_lineage, hold, release_after

SHIPPED_SUPPORT = 0.2
SHIPPED_CONFIDENCE = 0.6
SHIPPED_FALLBACK = "0"
VARIANT_SUPPORT = 0.092
VARIANT_FALLBACK = ""


@dataclass
class RuleModel:
    """Mined itemsets and rules, with the threshold they were mined at."""

    thresholds: DataFrame  # groups..., n_baskets, min_count
    itemsets: DataFrame  # groups..., items, freq
    rules: DataFrame  # groups..., antecedent, consequent, confidence
    item_freq: DataFrame  # groups..., item, freq (frequent single items)

    def counts(self) -> tuple[int, int, int]:
        """(baskets, frequent itemsets, rules) for an ungrouped model."""
        n = self.thresholds.select(F.sum("n_baskets")).first()[0] or 0
        return int(n), self.itemsets.count(), self.rules.count()


def keep_items(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Project baskets to what mining needs and keep them for repeated passes."""
    return hold(baskets.select(*group_cols, "items"))


def _singletons(itemsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return itemsets.filter(F.size("items") == 1).select(*group_cols, F.element_at("items", 1).alias("item"), "freq")


def mine(
    baskets: DataFrame,
    min_support: float,
    rounding: str = "ceil",
    group_cols: Sequence[str] = (),
    at_least: int = 1,
    miner: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Thresholds and frequent itemsets for canonical baskets.

    Both miners find the same sets.  By default FP-growth mines all baskets
    together, and groups are mined by levels.
    """
    miner = miner or ("levelwise" if group_cols else "fpgrowth")
    with release_after():
        kept = keep_items(baskets, group_cols)
        thresholds = cut_lineage(support_thresholds(kept, min_support, rounding, group_cols, at_least))
        if miner == "fpgrowth":
            if group_cols:
                raise ValueError("FP-growth mines all baskets together; use the level-wise miner for groups")
            min_count = thresholds.select("min_count").first()[0]
            itemsets = cut_lineage(fpgrowth_itemsets(kept, min_count))
        elif miner == "levelwise":
            itemsets = mine_itemsets(kept, thresholds, group_cols)
        else:
            raise ValueError(f"unknown miner {miner!r}")
    return thresholds, itemsets


def shipped_itemsets(baskets: DataFrame, miner: str | None = None) -> DataFrame:
    """Frequent itemsets of the shipped setting, without rules."""
    return mine(baskets, SHIPPED_SUPPORT, "ceil", miner=miner)[1]


def variant_itemsets(baskets: DataFrame) -> DataFrame:
    """Frequent itemsets of the variant setting, without rules."""
    return mine(baskets, VARIANT_SUPPORT, "floor", miner="levelwise")[1]


def shipped_model(
    baskets: DataFrame,
    min_support: float = SHIPPED_SUPPORT,
    min_confidence: float = SHIPPED_CONFIDENCE,
    group_cols: Sequence[str] = (),
    at_least: int = 1,
    miner: str | None = None,
) -> RuleModel:
    """Itemsets at ``ceil(s * N)`` and rules at ``confidence >= min_confidence``."""
    thresholds, itemsets = mine(baskets, min_support, "ceil", group_cols, at_least, miner)
    rules = cut_lineage(association_rules(itemsets, min_confidence, group_cols))
    return RuleModel(thresholds, itemsets, rules, _singletons(itemsets, group_cols))


def variant_model(baskets: DataFrame, min_support: float = VARIANT_SUPPORT) -> RuleModel:
    """Itemsets at ``max(1, floor(s * N))``, every rule, two-decimal confidence."""
    thresholds, itemsets = mine(baskets, min_support, "floor", miner="levelwise")
    rules = cut_lineage(rounded_rules(itemsets))
    return RuleModel(thresholds, itemsets, rules, _singletons(itemsets, ()))
