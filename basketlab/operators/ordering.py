"""Dense 0-based positions in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted in parallel, each partition's
size is counted (one small row per partition), and a running total of those
sizes gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.runtime import cut_lineage


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ``order_by`` order.

    The sort keys should be unique; ties get distinct but arbitrary positions.
    """
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Fix the partition contents so both passes below see identical rows.
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long")
    )
    return positioned.drop("_part", "_row", "_first", "_offset")
