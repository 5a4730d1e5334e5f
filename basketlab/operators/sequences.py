"""What buyers take home later, from baskets that carry a buyer and a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.mining import min_count_expr
from basketlab.runtime import hold, saved_table

# Sequences whose followers one pass over the trips counts; bounds each task's memory.
_AT_ONCE = 1000


def next_purchase_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Pairs of items that enough members bought one after the other: (item, later_item, members, confidence).

    ``baskets`` has ``member_id, checkout_at, items``; rows without a member or a
    time are left out.  A member counts once for a pair when some basket with the
    later item is newer than one with the first; both may be the same item.
    Support is relative to all members with a basket, confidence to those who
    bought the first item.

    Both items of such a pair have the support themselves.  So a member's list of
    items to pair is as short as the support allows, however much they buy.
    """
    known = baskets.filter(F.col("member_id").isNotNull() & F.col("checkout_at").isNotNull())
    bought = known.select("member_id", "checkout_at", F.explode_outer("items").alias("item"))
    spans = bought.groupBy("member_id", "item").agg(F.min("checkout_at").alias("first"), F.max("checkout_at").alias("last"))
    spans = saved_table(spans, "member-items")
    members = spans.agg(F.count_distinct("member_id").alias("n"))
    min_count = members.select(min_count_expr(F.col("n"), min_support)).first()[0]

    holders = spans.filter(F.col("item").isNotNull()).groupBy("item").agg(F.count("*").alias("holders"))
    holders = saved_table(holders.filter(F.col("holders") >= min_count), "item-holders")
    lists = spans.join(holders, "item").groupBy("member_id").agg(F.collect_list(F.struct("item", "first", "last")).alias("_items"))
    pairs = lists.select("_items", F.explode("_items").alias("_a")).select("_a", F.explode("_items").alias("_b"))
    pairs = pairs.filter(F.col("_a.first") < F.col("_b.last"))
    counts = pairs.groupBy(F.col("_a.item").alias("item"), F.col("_b.item").alias("later_item")).agg(F.count("*").alias("members"))
    confidence = F.col("members").cast("double") / F.col("holders")
    found = counts.filter(F.col("members") >= min_count).join(holders, "item").withColumn("confidence", confidence)
    return found.filter(F.col("confidence") >= min_confidence).select("item", "later_item", "members", "confidence")


def purchase_sequences(baskets: DataFrame, min_support: float, max_gap_days: int = 30, min_steps: int = 3) -> DataFrame:
    """Items that enough members bought one after the other, trip by trip: (items, members).

    ``baskets`` has ``member_id, checkout_at, items``; rows without a member or a
    time are left out.  Each step needs a later basket than the one before, by at
    most ``max_gap_days``.  Items may repeat.  Support is relative to all members
    with a basket, and a member counts once per sequence.

    Sequences grow by one item a level.  Each level reads the members' trips once
    per thousand frequent sequences and counts all items that follow them.  Only
    items with the support themselves are kept in the trips.
    """
    gap = max_gap_days * 86_400_000_000
    known = baskets.filter(F.col("member_id").isNotNull() & F.col("checkout_at").isNotNull())
    known = saved_table(known.select("member_id", F.unix_micros("checkout_at").alias("at"), "items"), "member-baskets")
    min_count = known.agg(F.count_distinct("member_id").alias("n")).select(min_count_expr(F.col("n"), min_support)).first()[0]

    # What enough members bought is in as many baskets, which takes less to count.
    bought = known.select("member_id", "at", F.explode("items").alias("item")).filter(F.col("item").isNotNull())
    often = saved_table(bought.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count).select("item"), "bought-often")
    holders = bought.join(often, "item").groupBy("item").agg(F.count_distinct("member_id").alias("members"))
    names = sorted(row["item"] for row in holders.filter(F.col("members") >= min_count).select("item").collect())
    numbers = baskets.sparkSession.createDataFrame(list(enumerate(names)), "number int, item string")
    trips = hold(_trips(bought.join(F.broadcast(numbers), "item"), gap))

    found = baskets.sparkSession.createDataFrame([], "items array<int>, members long")
    level, size = numbers.select(F.array("number").alias("items")), 1
    while not level.isEmpty():
        counts = [_count_next(trips, part, len(names), gap) for part in _parts(level)]
        grown = reduce(DataFrame.unionByName, counts).groupBy("items").agg(F.sum("members").alias("members"))
        level, size = saved_table(grown.filter(F.col("members") >= min_count), "frequent-sequences"), size + 1
        if size >= min_steps:
            found = found.unionByName(level)
    name_of = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    return found.select(F.transform("items", lambda number: F.get(name_of, number)).alias("items"), "members")


def _trips(bought: DataFrame, gap: int) -> DataFrame:
    """Each member's trips in order: ``since, numbers``.

    ``since`` is the time since the member's trip before, cut to just over ``gap``,
    and null for their first.  Baskets of the same time are one trip.
    """
    trips = bought.repartition("member_id").groupBy("member_id", "at").agg(F.collect_set("number").alias("numbers"))
    before = F.lag("at").over(Window.partitionBy("member_id").orderBy("at"))
    trips = trips.withColumn("since", F.least(F.col("at") - before, F.when(before.isNotNull(), F.lit(gap + 1))))
    return trips.sortWithinPartitions("member_id", "at").select("since", "numbers")


def _parts(level: DataFrame) -> Iterator[list[tuple[int, ...]]]:
    """The sequences of a level, so many at a time as one pass over the trips counts."""
    rows = (tuple(row["items"]) for row in level.select("items").toLocalIterator())
    while part := list(islice(rows, _AT_ONCE)):
        yield part


def _count_next(trips: DataFrame, sequences: list[tuple[int, ...]], n_items: int, gap: int) -> DataFrame:
    """For each of the sequences with one more item, how many members of each task follow it: ``items, members``."""
    # In this order each sequence comes right after its own beginnings.
    steps = sorted({sequence[: k + 1] for sequence in sequences for k in range(len(sequence))})
    place = {sequence: k for k, sequence in enumerate(sequences)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros((len(sequences), n_items), dtype=np.int64)
        counted = np.zeros_like(members)  # the last member counted
        latest = np.full(len(steps), -gap - 1)  # where each step was last taken, before the end of the rows read
        member = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.cumsum(batch["since"].fill_null(gap + 1).to_numpy(zero_copy_only=False))
            buyer = member + np.cumsum(batch["since"].is_null().to_numpy(zero_copy_only=False))
            member = buyer[-1]
            item = batch["numbers"].flatten().to_numpy(zero_copy_only=False)
            trip = np.repeat(np.arange(len(at)), batch["numbers"].value_lengths().to_numpy(zero_copy_only=False))
            order = np.argsort(item, kind="stable")
            item, trip = item[order], trip[order]
            begins = np.searchsorted(item, np.arange(n_items + 1))
            soon: list[np.ndarray] = []  # for each step of a sequence, the trips that can be the next
            for k, step in enumerate(steps):
                del soon[len(step) - 1 :]
                taken = trip[begins[step[-1]] : begins[step[-1] + 1]]
                if soon:
                    taken = taken[soon[-1][taken]]
                last = np.full(len(at) + 1, latest[k])
                last[taken + 1] = at[taken]
                last = np.maximum.accumulate(last)
                latest[k] = max(last[-1] - at[-1], -gap - 1)
                soon.append(at - last[:-1] <= gap)
                if step in place:
                    row, follows = place[step], soon[-1][trip]
                    i, who = item[follows], buyer[trip[follows]]
                    new = np.ones(len(i), dtype=bool)
                    new[1:] = (i[1:] != i[:-1]) | (who[1:] != who[:-1])
                    new &= counted[row, i] != who
                    members[row] += np.bincount(i[new], minlength=n_items)
                    counted[row, i] = who  # of several, the last one stays
        rows, items = np.nonzero(members)
        grown = [[*sequences[row], item] for row, item in zip(rows.tolist(), items.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(grown, pa.list_(pa.int32())), pa.array(members[rows, items])], ["items", "members"])

    return trips.mapInArrow(count, "items array<int>, members long")
