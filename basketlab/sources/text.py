"""Plain-text files: one record per line, no header, no id column.

Text has no line numbers, and ``monotonically_increasing_id`` alone is not
one.  ``read_numbered_lines`` derives exact 0-based line numbers from the
file path and split offset of every row: within a split rows keep file order,
so a row's index is its id minus the split's first id, and a running total of
the split sizes (one small row per split) gives each split its offset.  No
line is shuffled to number it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions import item_set, set_key
from basketlab.operators.ordering import with_position


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines as ``(line_no, line)``, numbered across files in path order."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(F.broadcast(offsets), ["_file", "_block"])
    return numbered.select(
        (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long").alias("line_no"), "line"
    )


def read_basket_text(spark: SparkSession, path: str) -> DataFrame:
    """Baskets from a text file: ``items`` of every line, blank ones too."""
    return spark.read.text(path).select(item_set("value").alias("items"))


def read_profile_text(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from a text file: ``profile_id`` is the 0-based line number.

    Blank and repeated lines are kept as separate profiles.
    """
    lines = read_numbered_lines(spark, path)
    return lines.select(F.col("line_no").alias("profile_id"), item_set("line").alias("items"))


def read_pattern_text(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-empty item sets from a saved pattern text file."""
    sets = spark.read.text(path).select(item_set("value").alias("items"))
    return sets.filter(F.size("items") > 0).distinct()


def _write_text(lines: DataFrame, order: list[str], path: str, mode: str, single_file: bool) -> None:
    """Write ``value`` in the given order, in one file or in several whose names follow it."""
    ordered = lines.repartition(1).sortWithinPartitions(*order) if single_file else lines.orderBy(*order)
    ordered.select("value").write.mode(mode).text(path)


def write_patterns(itemsets: DataFrame, path: str, mode: str = "overwrite", single_file: bool = True) -> None:
    """Write itemsets as text, one space-joined set per line, least frequent first.

    Lines are ordered by ascending ``freq`` and then by the line text; counts
    are not written.  ``mode`` is a Spark save mode ("overwrite" replaces an
    existing output, "errorifexists" refuses to touch it).
    """
    lines = itemsets.select(set_key("items").alias("value"), "freq")
    _write_text(lines, ["freq", "value"], path, mode, single_file)


def write_recommendations(recs: DataFrame, path: str, mode: str = "overwrite", single_file: bool = True) -> None:
    """Write one recommended item per line, in ascending ``profile_id`` order."""
    lines = recs.select("profile_id", F.col("item").alias("value"))
    _write_text(lines, ["profile_id"], path, mode, single_file)


def pattern_lines(itemsets: DataFrame) -> DataFrame:
    """The lines ``write_patterns`` writes, as ``(line_no, line)``."""
    lines = itemsets.select(set_key("items").alias("line"), "freq")
    return with_position(lines, [F.col("freq"), F.col("line")], "line_no").select("line_no", "line")
