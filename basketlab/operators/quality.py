"""Input checks: white-space faults, answer faults, redeliveries, unknown items.

Each check is one aggregation pass (partial aggregation per task, one small
final merge), so the raw lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators import recommend

LINE_FAULTS = (
    "null_line",
    "blank_line",
    "leading_space",
    "trailing_space",
    "double_space",
    "tab",
    "nbsp",
    "repeated_item",
)


def _stack(df: DataFrame, label_col: str, label: str, names: tuple[str, ...], value: str) -> DataFrame:
    """One row per named column: (label_col, fault, value)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"'{label}' AS {label_col}", f"stack({len(names)}, {pairs}) AS (fault, {value})")


def line_faults(lines: DataFrame, source: str) -> DataFrame:
    """Counts of raw lines per fault: (source, fault, n_lines).

    ``null_line``: the line is null.  ``blank_line``: not null, but no
    non-empty token after splitting on U+0020.  The other faults count only
    lines holding a token: leading or trailing U+0020, two adjacent U+0020, a
    tab, a U+00A0, or a non-empty token occurring twice.  Copies count.
    """
    line = F.col("line")
    tokens = F.array_remove(F.split(F.coalesce(line, F.lit("")), " "), "")
    has_token = line.isNotNull() & (F.size(tokens) > 0)
    flags = {
        "null_line": line.isNull(),
        "blank_line": line.isNotNull() & (F.size(tokens) == 0),
        "leading_space": has_token & line.startswith(" "),
        "trailing_space": has_token & line.endswith(" "),
        "double_space": has_token & line.contains("  "),
        "tab": has_token & line.contains("\t"),
        "nbsp": has_token & line.contains("\u00a0"),
        "repeated_item": has_token & (F.size(F.array_distinct(tokens)) < F.size(tokens)),
    }
    counts = lines.agg(*[F.count_if(flags[name]).cast("long").alias(name) for name in LINE_FAULTS])
    return _stack(counts, "source", source, LINE_FAULTS, "n_lines")


ANSWER_FAULTS = ("repeated_row", "null_item", "padded_item", "unknown_profile")


def answer_quality(answer_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Faults in a sample-answer table: (fault, n).

    ``repeated_row``: rows beyond the first per profile_id; ``null_item``;
    ``padded_item``: item starts or ends with U+0020; ``unknown_profile``:
    distinct answer profile_ids absent from the profiles.
    """
    per_profile = answer_lines.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("item").isNull()).alias("_null"),
        F.count_if(F.col("item").startswith(" ") | F.col("item").endswith(" ")).alias("_pad"),
    )
    known = profile_lines.select("profile_id")
    flagged = per_profile.join(known.withColumn("_known", F.lit(True)), "profile_id", "left")
    counts = flagged.agg(
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("repeated_row"),
        F.coalesce(F.sum("_null"), F.lit(0)).cast("long").alias("null_item"),
        F.coalesce(F.sum("_pad"), F.lit(0)).cast("long").alias("padded_item"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("unknown_profile"),
    )
    pairs = ", ".join(f"'{n}', `{n}`" for n in ANSWER_FAULTS)
    return counts.selectExpr(f"stack({len(ANSWER_FAULTS)}, {pairs}) AS (fault, n)")


def redelivered(basket_lines: DataFrame) -> DataFrame:
    """Basket ids carried by two or more raw rows, with their row count."""
    counts = basket_lines.groupBy("basket_id").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return counts.filter(F.col("n_rows") >= 2)


def unknown_profile_items(profiles: DataFrame, known_items: DataFrame) -> DataFrame:
    """Profile items that occur in no basket, with the profiles holding each.

    Profile items are counted first (partial aggregation), then the distinct
    items are anti-joined with the basket vocabulary.
    """
    held = profiles.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).cast("long").alias("n_profiles")
    )
    return held.join(known_items.select("item"), "item", "left_anti")


def fallback_reasons(
    profiles: DataFrame, rules: DataFrame, known_items: DataFrame, item_freq: DataFrame | None = None
) -> DataFrame:
    """Profiles matched by no rule, with why: empty, unknown_items or no_rule."""
    matched = recommend.profile_match_counts(profiles, rules, item_freq).filter(F.col("n_rules") == 0)
    exploded = profiles.select("profile_id", F.explode_outer("items").alias("item"))
    known = known_items.select("item").withColumn("_known", F.lit(1))
    status = exploded.join(known, "item", "left").groupBy("profile_id").agg(
        F.count("item").alias("_n"), F.count("_known").alias("_k")
    )
    reason = (
        F.when(F.col("_n") == 0, F.lit("empty"))
        .when(F.col("_k") == 0, F.lit("unknown_items"))
        .otherwise(F.lit("no_rule"))
    )
    return matched.join(status, "profile_id").select("profile_id", reason.alias("reason"))
