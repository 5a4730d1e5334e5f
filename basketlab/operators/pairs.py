"""Item-pair co-occurrence counts.

Pairs are counted on weighted transactions: baskets reduced to a chosen item
set and pre-aggregated, so a pair is emitted once per distinct reduced basket
per task rather than once per basket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.mining import item_counts, reduce_transactions
from basketlab.operators.ordering import with_position
from basketlab.runtime import bounded_broadcast, cut_lineage, saved_table


def reduce_to(baskets: DataFrame, items: DataFrame, min_size: int = 2) -> DataFrame:
    """Weighted transactions: baskets reduced to ``items`` (item), equal ones merged.

    Columns: items (canonical), _w (number of baskets).
    """
    tx = baskets.select(F.lit(0).alias("_g"), "items", F.lit(1).cast("long").alias("_w"))
    listed = items.select(F.lit(0).alias("_g"), "item")
    return reduce_transactions(tx, listed, ["_g"], min_size).drop("_g")


def pair_counts(transactions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts of unordered pairs (item_a < item_b) in weighted transactions, per group."""
    first = transactions.select(*group_cols, "items", "_w", F.posexplode("items").alias("_i", "item_a"))
    second = first.select(
        *group_cols, "item_a", "_w", F.explode(F.slice("items", F.col("_i") + 2, F.size("items"))).alias("item_b")
    )
    return second.groupBy(*group_cols, "item_a", "item_b").agg(F.sum("_w").cast("long").alias("freq"))


# Pairs of this many most frequent items are few but occur in many baskets.
COMMON_ITEMS = 256
# Different pairs that one task counts on average.
PAIRS_PER_TASK = 4_000_000


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different ``codes`` and the sums of their ``counts``."""
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[starts], np.add.reduceat(counts[order], starts)


def _count_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[starts], np.diff(starts, append=len(codes))


def _count_earlier(batches: Iterator[pa.RecordBatch], min_freq: int) -> Iterator[pa.RecordBatch]:
    """Count how often each number stands in the list of another: ``place, earlier`` to ``place, other, freq``."""
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, n = [], 0

    def settle() -> tuple[np.ndarray, np.ndarray]:
        new, times = _count_codes(np.concatenate(waiting))
        return _merged(np.concatenate((codes, new)), np.concatenate((counts, times))) if len(codes) else (new, times)

    for batch in batches:
        place, earlier = batch.column(0).to_numpy(), batch.column(1)
        lengths = np.diff(earlier.offsets.to_numpy())
        waiting.append(np.repeat(place.astype(np.int64) << 32, lengths) | earlier.flatten().to_numpy())
        n += len(waiting[-1])
        if n > max(PAIRS_PER_TASK, len(codes)):
            codes, counts = settle()
            waiting, n = [], 0
    if n:
        codes, counts = settle()
    kept = counts >= min_freq
    codes, counts = codes[kept], counts[kept]
    for i in range(0, len(codes), 100_000):
        part = codes[i : i + 100_000]
        columns = [(part >> 32).astype(np.int32), (part & 0xFFFFFFFF).astype(np.int32), counts[i : i + 100_000]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "other", "freq"])


def numbered_items(item_freq: DataFrame) -> DataFrame:
    """``item, freq, place``: items numbered from the most frequent one, which has place 0."""
    placed = with_position(item_freq.select("item", "freq"), [F.col("freq").desc(), F.col("item")], "place")
    return saved_table(placed.withColumn("place", F.col("place").cast("int")), "numbered-items")


def numbered_pair_counts(baskets: DataFrame, numbered: DataFrame, min_freq: int = 1) -> DataFrame:
    """Baskets with both items of each pair that occurs ``min_freq`` times: (place, other, freq), place > other.

    ``baskets`` has ``basket_id`` (one row each) and ``items``; items that ``numbered``
    lacks are left out.  A pair is counted where its rarer item is: each item of a basket
    goes there with the list of the more frequent ones, so pairs are not sent one by one.
    Only pairs of the most frequent items, whose rows would crowd a few tasks, are counted
    in place.
    """
    places, n_items = bounded_broadcast(numbered.select("item", "place"))
    known = baskets.select("basket_id", F.explode("items").alias("item")).join(places, "item")
    known = known.groupBy("basket_id").agg(F.array_sort(F.collect_list("place")).alias("_p"))
    known = saved_table(known.filter(F.size("_p") > 1).select("_p"), "numbered-baskets")
    occurring = known.agg(F.sum(F.size("_p").cast("long") * (F.size("_p") - 1) / 2)).first()[0] or 0
    tasks = int(min(occurring, n_items * (n_items - 1) / 2) // PAIRS_PER_TASK) + 1
    tasks = max(tasks, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    each = known.select("_p", F.posexplode("_p").alias("_i", "place"))
    sent = each.filter((F.col("place") >= COMMON_ITEMS) & (F.col("_i") > 0)).select("place", F.slice("_p", F.lit(1), F.col("_i")).alias("earlier"))
    rare = sent.repartition(tasks, "place").mapInArrow(lambda batches: _count_earlier(batches, min_freq), "place int, other int, freq long")
    common = known.select(F.filter("_p", lambda p: p < COMMON_ITEMS).alias("items"), F.lit(1).alias("_w"))
    common = pair_counts(common).filter(F.col("freq") >= min_freq)
    return rare.unionByName(common.select(F.col("item_b").alias("place"), F.col("item_a").alias("other"), "freq"))


def top_pairs(baskets: DataFrame, item_freq: DataFrame, k: int = 100, start_items: int = 64) -> DataFrame:
    """The ``k`` most frequent pairs, exactly: (rank, item_a, item_b, freq).

    A pair occurs in no more baskets than its rarer item.  So with every item
    of count >= t included, every pair left out has count < t; once k counted
    pairs reach t, the top k are exact and ties cannot reach across the cut.
    Otherwise t is lowered and the count repeated, down to t = 1 (all pairs).
    The rank order is descending freq, then item_a, then item_b.
    """
    freqs = item_freq.select("item", "freq")
    ordered = freqs.orderBy(F.col("freq").desc(), "item")
    m = start_items
    while True:
        cut = ordered.select("freq").offset(m - 1).limit(1).collect()
        threshold = int(cut[0][0]) if cut else 1
        included = freqs.filter(F.col("freq") >= threshold)
        counts = cut_lineage(pair_counts(reduce_to(baskets, included)))
        if threshold <= 1 or counts.filter(F.col("freq") >= threshold).count() >= k:
            break
        m *= 4
    best = counts.orderBy(F.col("freq").desc(), "item_a", "item_b").limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.col("freq").desc(), "item_a", "item_b")).cast("long")
    return best.select(rank.alias("rank"), "item_a", "item_b", "freq")


def top_pairs_per_group(baskets: DataFrame, group: str, k: int = 100, start_items: int = 64) -> DataFrame:
    """The ``k`` most frequent pairs of each group's baskets, exactly: (group, rank, item_a, item_b, freq).

    Pairs of a group's ``start_items`` most frequent items come first.  If they give
    ``k`` pairs, the last of these tells how frequent both items of any better pair
    must be; otherwise all items of the group count.  Groups are compared as they are,
    null included.
    """
    held = saved_table(baskets.filter(F.size("items") > 1).select(F.struct(group).alias("_g"), "items"), "group-baskets")
    order = Window.partitionBy("_g").orderBy(F.col("freq").desc(), "item")
    items = saved_table(item_counts(held, ["_g"]), "group-items")
    first = items.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= start_items)
    best = Window.partitionBy("_g").orderBy(F.col("freq").desc(), "item_a", "item_b")

    def ranked(included: DataFrame) -> DataFrame:
        tx = held.withColumn("_w", F.lit(1).cast("long"))
        counts = pair_counts(reduce_transactions(tx, included, ["_g"]), ["_g"])
        return counts.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    least = F.broadcast(cut_lineage(ranked(first).filter(F.col("rank") == k).select("_g", F.col("freq").alias("_least"))))
    included = items.join(least, "_g", "left").filter(F.col("freq") >= F.coalesce("_least", F.lit(1)))
    return ranked(included).select(f"_g.{group}", F.col("rank").cast("long"), "item_a", "item_b", "freq")
