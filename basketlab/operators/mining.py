"""Frequent-itemset mining as DataFrame jobs.

Two miners produce the same itemsets:

* ``mine_itemsets`` (level-wise, "Apriori"): counts single items, reduces every
  basket to its frequent items and pre-aggregates identical reduced baskets
  into weighted transactions (map-side partial aggregation keeps the shuffle
  at one row per distinct reduced basket per task).  Each further level joins
  frequent (k-1)-sets that share a (k-2)-prefix and prunes candidates that have
  an infrequent subset.  Transactions are kept as blocks of bits, one row of bits
  for each item, in which thousands of candidates are counted at once.  Levels
  stop at the first empty one.  Any grouping columns (store,
  month, ...) are carried through every join, so all groups are mined in the
  same jobs.
* ``fpgrowth_itemsets``: MLlib's parallel FP-growth on the same baskets.

Thresholds follow the project's rules: ``ceil(s * N)`` or ``floor(s * N)``
computed in double precision and raised to at least one basket.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions import is_subset
from basketlab.runtime import bounded_broadcast, broadcast_limit, cut_lineage, hold, release_after

log = logging.getLogger(__name__)

# Internal constant group key, so ungrouped mining uses the same equi-joins.
_G = "_all"


def min_count_expr(n_baskets: Column, min_support: float, rounding: str = "ceil", at_least: int = 1) -> Column:
    """Minimum basket count for a relative support, in double arithmetic."""
    product = F.lit(float(min_support)) * n_baskets.cast("double")
    if rounding == "ceil":
        rounded = F.ceil(product)
    elif rounding == "floor":
        rounded = F.floor(product)
    else:
        raise ValueError(f"rounding must be 'ceil' or 'floor', not {rounding!r}")
    return F.greatest(rounded.cast("long"), F.lit(int(at_least)).cast("long"))


def support_thresholds(
    baskets: DataFrame,
    min_support: float,
    rounding: str = "ceil",
    group_cols: Sequence[str] = (),
    at_least: int = 1,
    weight_col: str | None = None,
) -> DataFrame:
    """Basket count and minimum count, per group (one row without groups).

    Columns: group columns, ``n_baskets``, ``min_count``.  Empty baskets count.
    With ``weight_col`` each row stands for that many baskets.
    """
    if not 0.0 <= float(min_support) <= 1.0:
        raise ValueError("min_support must lie in [0, 1]")
    n = F.coalesce(F.sum(F.col(weight_col).cast("long")), F.lit(0).cast("long")) if weight_col else F.count(F.lit(1))
    counts = baskets.groupBy(*group_cols).agg(n.alias("n_baskets"))
    return counts.withColumn("min_count", min_count_expr(F.col("n_baskets"), min_support, rounding, at_least))


def basket_items(baskets: DataFrame, keep: Sequence[str] = ("basket_id",)) -> DataFrame:
    """One row per basket and item of its set; empty baskets give no rows."""
    return baskets.select(*keep, F.explode("items").alias("item"))


def item_counts(baskets: DataFrame, group_cols: Sequence[str] = (), weight_col: str | None = None) -> DataFrame:
    """Baskets holding each item (items are distinct within a canonical set)."""
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    exploded = baskets.select(*group_cols, w.alias("_w"), F.explode("items").alias("item"))
    return exploded.groupBy(*group_cols, "item").agg(F.sum("_w").alias("freq"))


def frequent_items(baskets: DataFrame, thresholds: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Items whose basket count reaches the threshold: ``(groups..., item, freq)``."""
    counts = item_counts(baskets, group_cols)
    if group_cols:
        th, _ = bounded_broadcast(thresholds.select(*group_cols, "min_count"))
        joined = counts.join(th, list(group_cols))
    else:
        min_count = thresholds.select("min_count").first()[0]
        joined = counts.withColumn("min_count", F.lit(min_count))
    return joined.filter(F.col("freq") >= F.col("min_count")).select(*group_cols, "item", "freq")


# Up to this many allowed (group, item) pairs are shipped to every task as one
# sorted array per group and intersected with each basket in place; more go
# through a join.  So do longer arrays, as each basket reads its group's whole one.
ARRAY_MAX_ITEMS = 10_000
ARRAY_MAX_LENGTH = 200


def reduce_transactions(tx: DataFrame, items: DataFrame, g: Sequence[str], min_size: int = 2) -> DataFrame:
    """Weighted transactions reduced to allowed items, equal ones merged.

    ``tx`` has the group columns ``g``, ``items`` and a weight ``_w``;
    ``items`` lists the allowed ``(g..., item)``.  Reduced sets with fewer
    than ``min_size`` items are dropped.  A small allowed list is intersected
    with each transaction where it lies.  A large one is joined to the
    exploded transactions instead (broadcast only under the checked size
    limit), after equal transactions are merged, so no list of all items is
    gathered in one place.  Columns: ``g...``, ``items``, ``_w``.
    """
    g = list(g)
    allowed, n = bounded_broadcast(items.select(*g, "item").distinct())
    short = n <= min(ARRAY_MAX_LENGTH, ARRAY_MAX_ITEMS)
    if not short and n <= ARRAY_MAX_ITEMS:
        short = allowed.groupBy(*g).count().agg(F.max("count")).first()[0] <= ARRAY_MAX_LENGTH
    if short:
        lists = F.broadcast(allowed.groupBy(*g).agg(F.array_sort(F.collect_list("item")).alias("_u")))
        reduced = tx.join(lists, g).select(*g, F.array_sort(F.array_intersect("items", "_u")).alias("items"), "_w")
    else:
        merged = tx.groupBy(*g, F.col("items").alias("_t")).agg(F.sum("_w").alias("_w"))
        kept = merged.select(*g, "_t", "_w", F.explode("_t").alias("item")).join(allowed, [*g, "item"])
        reduced = kept.groupBy(*g, "_t", "_w").agg(F.array_sort(F.collect_list("item")).alias("items"))
    out = reduced.filter(F.size("items") >= min_size).groupBy(*g, "items").agg(F.sum("_w").alias("_w"))
    return out.select(*g, "items", F.col("_w").cast("long").alias("_w"))


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_G, F.lit(0)), [_G]


def _anchor_on_rarest(sets: DataFrame, item_freq: DataFrame, g: list[str]) -> DataFrame:
    """Key each set on its least frequent member (ties: smallest item).

    A rare anchor keeps the containment join small: each set meets only the
    transactions holding its rarest item.  Members with no count rank first.
    """
    members = sets.select(*g, "items", F.explode("items").alias("item"))
    ranked = members.join(item_freq.select(*g, "item", "freq"), [*g, "item"], "left")
    anchors = ranked.groupBy(*g, "items").agg(
        F.min(F.struct(F.coalesce(F.col("freq"), F.lit(0)).alias("f"), F.col("item").alias("i"))).alias("_a")
    )
    return anchors.select(*g, "items", F.col("_a.i").alias("anchor"))


def _count_contained(anchored: DataFrame, transactions: DataFrame, g: list[str]) -> DataFrame:
    """Weighted count of transactions that contain each anchored set.

    ``transactions`` has ``g``, ``items`` and weight ``_w``.  Exploding a
    transaction on its items and equi-joining on the anchor meets each
    (transaction, set) pair exactly once; the subset test keeps containments.
    Sets contained in no transaction are absent from the result.
    """
    sets, _ = bounded_broadcast(anchored.select(*g, F.col("items").alias("_set"), "anchor"))
    exploded = transactions.select(*g, F.col("items").alias("_tx"), "_w", F.explode("items").alias("anchor"))
    joined = exploded.join(sets, [*g, "anchor"]).filter(is_subset("_set", "_tx"))
    return joined.groupBy(*g, F.col("_set").alias("items")).agg(F.sum("_w").alias("freq"))


def _candidates(prev: DataFrame, k: int, g: list[str]) -> DataFrame:
    """Size-k candidates from frequent (k-1)-sets sharing their first k-2 items."""
    a = prev.select(*g, F.col("items").alias("_a"))
    b = prev.select(*g, F.col("items").alias("_b"))
    if k == 2:
        joined = a.join(b, g).filter(F.element_at("_a", 1) < F.element_at("_b", 1))
    else:
        a = a.withColumn("_p", F.slice("_a", 1, k - 2))
        b = b.withColumn("_p", F.slice("_b", 1, k - 2))
        joined = a.join(b, [*g, "_p"]).filter(F.element_at("_a", k - 1) < F.element_at("_b", k - 1))
    return joined.select(*g, F.concat("_a", F.array(F.element_at("_b", k - 1))).alias("items"))


def _prune(cands: DataFrame, prev: DataFrame, k: int, g: list[str]) -> DataFrame:
    """Keep candidates whose every (k-1)-subset is frequent."""
    subsets = cands.select(*g, "items", F.explode("items").alias("_drop")).select(
        *g, "items", F.array_remove("items", F.col("_drop")).alias("_sub")
    )
    known = prev.select(*g, F.col("items").alias("_sub"))
    hits = subsets.join(known, [*g, "_sub"]).groupBy(*g, "items").agg(F.count(F.lit(1)).alias("_n"))
    return hits.filter(F.col("_n") == k).select(*g, "items")


def mine_itemsets(
    baskets: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """All frequent itemsets, level by level: ``(groups..., items, freq)``.

    ``baskets`` has canonical ``items`` (and the group columns, and optionally
    a weight: the number of baskets a row stands for).  ``thresholds`` has the
    group columns and ``min_count``.  Single items are included.  ``max_size``
    optionally stops after that itemset size.

    Every level is written to a checkpoint.  The number of sets found so far is
    logged after it, the first empty level included.
    """
    with release_after():
        return _mine(baskets, thresholds, group_cols, weight_col, max_size)


def _mine(
    baskets: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str],
    weight_col: str | None,
    max_size: int | None,
) -> DataFrame:
    b, g = _with_group(baskets, group_cols)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    tx = b.select(*g, "items", w.alias("_w"))
    if group_cols:
        limits, _ = bounded_broadcast(thresholds.select(*group_cols, "min_count"))
    else:
        limits = None
        min_count = int(thresholds.select("min_count").first()[0])

    def frequent(counts: DataFrame) -> DataFrame:
        reached = counts.join(limits, g) if group_cols else counts.withColumn("min_count", F.lit(min_count))
        return cut_lineage(reached.filter(F.col("freq") >= F.col("min_count")).select(*counts.columns))

    most = broadcast_limit(baskets.sparkSession)
    singles = frequent(item_counts(tx, g, "_w"))
    level = singles.select(*g, F.array("item").alias("items"), "freq")
    levels = [level]
    n = total = singles.count()
    log.info("itemsets of up to 1 item: %d", total)
    if n == 0 or (max_size is not None and max_size < 2):
        return _union(levels, group_cols)
    # Equal sets are merged by now, so there are few bytes but much to count: spread them.
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reduced = cut_lineage(reduce_transactions(tx, singles, g).repartition(tasks))
    blocks = None
    k = 2
    while max_size is None or k <= max_size:
        if k == 2:
            counts = _count_pairs(reduced, g)
        else:
            known = F.broadcast(level) if n <= most else level
            blocks = blocks or _blocks(reduced, level, g)
            counts = _count_in_blocks(blocks, _prune(_candidates(known, k, g), known, k, g), g)
        level = frequent(counts)
        n = level.count()
        total += n
        log.info("itemsets of up to %d items: %d", k, total)
        if n == 0:
            break
        levels.append(level)
        k += 1
    return _union(levels, group_cols)


def _count_pairs(transactions: DataFrame, g: list[str]) -> DataFrame:
    """Weighted count of every pair that some transaction holds: ``(g..., items, freq)``."""
    first = transactions.select(*g, "items", "_w", F.posexplode("items").alias("_i", "_a"))
    pairs = first.select(*g, "_w", "_a", F.explode(F.slice("items", F.col("_i") + 2, F.size("items"))).alias("_b"))
    return pairs.groupBy(*g, "_a", "_b").agg(F.sum("_w").alias("freq")).select(*g, F.array("_a", "_b").alias("items"), "freq")


# Transactions whose items are kept together as one table of bits, and sets counted in it at once.
BLOCK_ROWS = 65_536
SETS_PER_PASS = 20_000


def _to_bits(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> np.ndarray:
    """A table of ``height`` rows of ``width`` bits, in words of 64, with the given bits set."""
    bits = np.zeros((height, -(-width // 64)), np.uint64)
    np.bitwise_or.at(bits, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64))
    return bits


def _block_bits(table: pa.Table) -> pa.Table:
    """One row for a block of transactions: its items, and for each the transactions that hold it.

    The weights are kept likewise, a row of bits for each binary digit.
    """
    order = np.argsort(-table["_w"].to_numpy(), kind="stable")  # heavy ones first, so high digits end early
    table = table.take(pa.array(order)).combine_chunks()
    lists, weights = table["items"].chunk(0), table["_w"].to_numpy()
    coded = lists.flatten().dictionary_encode()
    holders = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
    bits = _to_bits(coded.indices.to_numpy(), holders, len(coded.dictionary), len(table))
    digits = np.arange(int(weights.max()).bit_length())
    digit, row = np.nonzero((weights[None, :] >> digits[:, None]) & 1)
    columns = {name: table[name].slice(0, 1) for name in table.column_names if name not in ("items", "_w", "_block")}
    columns |= {"_names": [coded.dictionary.to_pylist()], "_bits": [bits.tobytes()]}
    return pa.table(columns | {"_weights": [_to_bits(digit, row, len(digits), len(table)).tobytes()]})


def _blocks(transactions: DataFrame, pairs: DataFrame, g: list[str]) -> DataFrame:
    """Transactions as blocks of bits, as far as they can hold a set of three items."""
    members = pairs.select(*g, F.explode("items").alias("item")).distinct()
    kept = cut_lineage(reduce_transactions(transactions, members, g, min_size=3))
    n_blocks = F.ceil(F.count("*") / BLOCK_ROWS).alias("_n")
    kept = kept.join(F.broadcast(kept.groupBy(*g).agg(n_blocks)), g)
    kept = kept.withColumn("_block", F.pmod(F.xxhash64("items"), "_n")).drop("_n")
    groups = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(*g).schema)
    bits = kept.groupBy(*g, "_block").applyInArrow(_block_bits, f"{groups}, _names array<string>, _bits binary, _weights binary")
    return cut_lineage(bits)


def _counts_of_sets(names: pa.Array, bits: bytes, weights: bytes, sets: pa.Array) -> np.ndarray:
    """Weighted count of a block's transactions that hold each of ``sets``, which are equally long."""
    held = np.frombuffer(bits, np.uint64).reshape(len(names), -1)
    digits = [np.trim_zeros(d, "b") for d in np.frombuffer(weights, np.uint64).reshape(-1, held.shape[1])]
    places = pc.fill_null(pc.index_in(sets.flatten(), names), -1).to_numpy().reshape(len(sets), -1)
    counts = np.zeros(len(sets), np.int64)
    present = np.flatnonzero((places >= 0).all(axis=1))
    step = max(1, 262_144 // held.shape[1])
    for i in range(0, len(present), step):
        some = present[i : i + step]
        all_held = held[places[some, 0]]
        for column in places[some, 1:].T:
            all_held &= held[column]
        for power, digit in enumerate(digits):
            counts[some] += np.bitwise_count(all_held[:, : len(digit)] & digit).sum(axis=1, dtype=np.int64) << power
    return counts


def _count_in_blocks(blocks: DataFrame, candidates: DataFrame, g: list[str]) -> DataFrame:
    """Weighted count of the transactions that hold each candidate: ``(g..., items, freq)``.

    Every block meets the candidates of its group, some thousands at a time.
    """
    candidates = hold(candidates)
    passes = candidates.count() // SETS_PER_PASS + 1
    part = F.pmod(F.xxhash64("items"), F.lit(passes)).alias("_part")
    chunks, _ = bounded_broadcast(candidates.groupBy(*g, part).agg(F.collect_list("items").alias("_sets")).drop("_part"))
    fields = blocks.select(*g).schema.fields

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sets = row["_sets"].values
                counts = _counts_of_sets(row["_names"].values, row["_bits"].as_py(), row["_weights"].as_py(), sets)
                found = pa.array(np.flatnonzero(counts))
                columns = [pa.repeat(row[f.name], len(found)) for f in fields]
                yield pa.RecordBatch.from_arrays([*columns, sets.take(found), pc.take(pa.array(counts), found)], [*g, "items", "freq"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "items array<string>", "freq long"])
    return blocks.join(chunks, g).mapInArrow(count, schema).groupBy(*g, "items").agg(F.sum("freq").alias("freq"))


def _union(levels: list[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out if group_cols else out.drop(_G)


def count_itemsets(
    itemsets: DataFrame,
    baskets: DataFrame,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Baskets containing each given itemset, zero included: ``(groups..., items, freq)``.

    ``itemsets`` holds canonical ``items`` (distinct per group).  Baskets are
    first reduced to the items that occur in any listed set and identical
    reduced baskets are pre-aggregated, so the containment join works on
    weighted transactions.  The empty set is contained in every basket.
    """
    b, g = _with_group(baskets, group_cols)
    sets, _ = _with_group(itemsets.select(*group_cols, "items"), group_cols)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    tx = b.select(*g, "items", w.alias("_w"))

    listed = sets.select(*g, F.explode("items").alias("item"))
    reduced = cut_lineage(reduce_transactions(tx, listed, g, min_size=1))
    freq_of_item = item_counts(reduced, g, "_w")
    non_empty = sets.filter(F.size("items") > 0)
    anchored = _anchor_on_rarest(non_empty, freq_of_item, g)
    counted = _count_contained(anchored, reduced, g)

    found = non_empty.join(counted, [*g, "items"], "left")
    empty = sets.filter(F.size("items") == 0)
    if not empty.isEmpty():
        totals = tx.groupBy(*g).agg(F.sum("_w").alias("freq"))
        found = found.unionByName(empty.join(totals, g, "left"))
    result = found.select(*g, "items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))
    return result if group_cols else result.drop(_G)


def candidate_itemsets(frequent_sets: DataFrame, group_cols: Sequence[str] = (), prune: bool = False) -> DataFrame:
    """Size-(k+1) candidates from frequent k-sets that share their first k-1 items.

    Candidates aren't counted.  With ``prune``, those that hold a k-set not
    given are left out.  All input sets must have the same size k >= 1.
    """
    sets, g = _with_group(frequent_sets.select(*group_cols, "items"), group_cols)
    k = sets.select(F.max(F.size("items"))).first()[0]
    if k is None:
        out = sets.limit(0)
    else:
        out = _candidates(sets, k + 1, g).distinct()
        out = _prune(out, sets, k + 1, g) if prune else out
    return out if group_cols else out.drop(_G)


def candidate_itemsets_all_pairs(frequent_sets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Candidates as the sorted union of every two distinct frequent sets.

    This is the unrestricted level step: for pairs it yields sets of three or
    four items.  The input is bounded by the frequent sets of one level.
    """
    sets, g = _with_group(frequent_sets.select(*group_cols, "items"), group_cols)
    a = sets.select(*g, F.col("items").alias("_a"))
    b = sets.select(*g, F.col("items").alias("_b"))
    pairs = a.join(b, g).filter(F.col("_a") < F.col("_b"))
    out = pairs.select(*g, F.array_sort(F.array_union("_a", "_b")).alias("items")).distinct()
    return out if group_cols else out.drop(_G)


def fpgrowth_itemsets(
    baskets: DataFrame,
    min_count: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """All frequent itemsets with MLlib's parallel FP-growth: ``(items, freq)``.

    MLlib derives its count threshold as ``ceil(minSupport * N)``; passing
    ``(min_count - 0.5) / N`` makes that exactly ``min_count`` for either
    rounding rule.  Items come back unsorted, so they are put in canonical
    order.
    """
    from pyspark.ml.fpm import FPGrowth

    items = baskets.select(F.col("items"))
    n = items.count()
    if n == 0:
        return items.sparkSession.createDataFrame([], "items array<string>, freq long")
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    model = fp.fit(items)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
