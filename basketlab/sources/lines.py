"""Turn raw line tables into baskets, profiles, pattern sets and answers.

Baskets are keyed by ``basket_id``; a redelivered record is an exact copy, so
one row per id is kept.  The de-duplication is a single aggregation on
``basket_id`` with map-side partial aggregation, and it runs on the raw line
(cheaper to shuffle than the parsed array); parsing happens after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions import item_set
from basketlab.sources.tables import (
    ANSWER_LINES_SCHEMA,
    BASKET_LINES_SCHEMA,
    PATTERN_LINES_SCHEMA,
    PROFILE_LINES_SCHEMA,
    load_table,
)


def distinct_basket_lines(basket_lines: DataFrame) -> DataFrame:
    """One raw record per ``basket_id`` (redelivered copies are identical)."""
    cols = [c for c in basket_lines.columns if c != "basket_id"]
    return basket_lines.groupBy("basket_id").agg(*[F.first(c).alias(c) for c in cols])


def parse_baskets(basket_lines: DataFrame) -> DataFrame:
    """Baskets from raw basket lines: one row per distinct ``basket_id``.

    Columns: basket_id, store_id, checkout_at, received_at, items (canonical
    set, empty for a null or blank line).  Unused columns are pruned by the
    optimizer, so callers that only need ``items`` shuffle only id and line.
    """
    deduped = distinct_basket_lines(basket_lines)
    keep = [c for c in ("basket_id", "store_id", "checkout_at", "received_at") if c in deduped.columns]
    return deduped.select(*keep, item_set("line").alias("items"))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Load a basket-line table into one canonical item set per basket."""
    return parse_baskets(load_table(spark, path, BASKET_LINES_SCHEMA))


def parse_profiles(profile_lines: DataFrame) -> DataFrame:
    """Profiles from raw profile lines: every ``profile_id`` kept, equal lines too."""
    return profile_lines.select("profile_id", item_set("line").alias("items"))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Load a profile-line table into one canonical item set per profile."""
    return parse_profiles(load_table(spark, path, PROFILE_LINES_SCHEMA))


def parse_patterns(pattern_lines: DataFrame) -> DataFrame:
    """Distinct non-empty item sets listed by a pattern file, without counts."""
    sets = pattern_lines.select(item_set("line").alias("items"))
    return sets.filter(F.size("items") > 0).distinct()


def read_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved pattern table as the distinct item sets it lists."""
    return parse_patterns(load_table(spark, path, PATTERN_LINES_SCHEMA))


def parse_answers(answer_lines: DataFrame) -> DataFrame:
    """Expected answers, one row per ``profile_id`` (copies count once).

    The expected item is compared after trimming U+0020 padding only.
    """
    deduped = answer_lines.groupBy("profile_id").agg(F.first("item").alias("item"))
    return deduped.select("profile_id", F.btrim("item", F.lit(" ")).alias("item"))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Load a sample-answer table, one expected item per profile."""
    return parse_answers(load_table(spark, path, ANSWER_LINES_SCHEMA))
