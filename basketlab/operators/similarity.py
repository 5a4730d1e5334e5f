"""Recommendation by item similarity, which also reaches items too rare for a frequent set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.mining import item_counts
from basketlab.operators.pairs import numbered_items, numbered_pair_counts
from basketlab.runtime import bounded_broadcast, saved_table

# The closest items that are looked at first.
FIRST_CLOSEST = 8


def similar_items(baskets: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Pairs of different items held together by ``min_baskets`` baskets: (item, other, similarity).

    The similarity is the share of the baskets with either item that hold both.
    Each pair comes both ways round.
    """
    counts = numbered_items(item_counts(baskets).filter(F.col("freq") >= min_baskets))
    pairs = numbered_pair_counts(baskets, counts, min_baskets)
    for side in ("place", "other"):
        named = counts.select(F.col("place").alias(side), F.col("item").alias(f"_{side}"), F.col("freq").alias(f"_n_{side}"))
        pairs = pairs.join(bounded_broadcast(named)[0], side)
    either = F.col("_n_place") + F.col("_n_other") - F.col("freq")
    both_ways = F.explode(
        F.array(
            F.struct(F.col("_place").alias("item"), F.col("_other").alias("other")),
            F.struct(F.col("_other").alias("item"), F.col("_place").alias("other")),
        )
    )
    pairs = pairs.select(both_ways.alias("_p"), (F.col("freq").cast("double") / either).alias("similarity"))
    return pairs.select("_p.item", "_p.other", "similarity")


def closest_lacked(profiles: DataFrame, similar: DataFrame, key: str = "profile_id") -> DataFrame:
    """For each item a profile holds, the most similar ones up to the first that it lacks.

    Columns: key, similar_to (null without items), _held (those before, as ``neg, item``)
    and _new (the first lacked one, or null).  ``neg`` is the negated similarity.

    Of the items most similar to a held one, a profile of n items holds at most
    n - 1.  So the best n are enough.  The first few nearly always have one; only
    otherwise is the whole list looked up.
    """
    longest = max(profiles.select(F.max(F.size("items"))).first()[0] or 0, FIRST_CLOSEST)
    closest = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "other")
    ranked = similar.withColumn("_rank", F.row_number().over(closest)).filter(F.col("_rank") <= longest)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("neg"), F.col("other").alias("item"))))
    lists = saved_table(ranked.groupBy(F.col("item").alias("similar_to")).agg(ordered.alias("_closest")), "similar-items")
    first, _ = bounded_broadcast(lists.withColumn("_closest", F.slice("_closest", 1, FIRST_CLOSEST)))

    def searched(held: DataFrame, among: DataFrame) -> DataFrame:
        found = held.join(among, "similar_to", "left")
        new = F.get(F.filter("_closest", lambda c: ~F.array_contains(F.col("items"), c["item"])), F.lit(0))
        before = F.slice("_closest", F.lit(1), F.array_position("_closest", F.col("_new")).cast("int") - 1)
        found = found.withColumn("_new", new)
        return found.withColumn("_held", F.when(F.col("_new").isNull(), F.col("_closest")).otherwise(before))

    held = searched(profiles.select(key, "items", F.explode_outer("items").alias("similar_to")), first)
    # Shorter profiles can't hold all of the first ones, so only longer ones are asked.
    long_enough = F.size("items") > FIRST_CLOSEST
    all_held = long_enough & F.col("_new").isNull() & F.coalesce(F.size("_closest") == FIRST_CLOSEST, F.lit(False))
    rest = searched(held.filter(all_held).select(key, "items", "similar_to"), lists)
    columns = [key, "similar_to", "_held", "_new"]
    return held.filter(~all_held).select(*columns).unionByName(rest.select(*columns))


def _proposed(new: Column) -> Column:
    """What a held item proposes, in the order of preference."""
    return F.when(new.isNotNull(), F.struct(new["neg"].alias("neg"), new["item"].alias("item"), F.col("similar_to")))


def recommend_similar(profiles: DataFrame, similar: DataFrame, fallback: str = "0") -> DataFrame:
    """The item most similar to one that the profile holds: (profile_id, item, similar_to, score).

    Ties go to the smallest item, then to the smallest ``similar_to``.  A profile
    without any gets ``fallback``, null and 0.0.
    """
    found = closest_lacked(profiles, similar)
    return found.groupBy("profile_id").agg(F.min(_proposed(F.col("_new"))).alias("_best")).select(
        "profile_id",
        F.coalesce("_best.item", F.lit(fallback)).alias("item"),
        F.col("_best.similar_to").alias("similar_to"),
        F.coalesce(-F.col("_best.neg"), F.lit(0.0)).alias("score"),
    )


def restored_by_similarity(profiles: DataFrame, similar: DataFrame) -> DataFrame:
    """Hide each item of each profile in turn and name the one most similar to the others: (hidden, best, n).

    A hidden item counts as lacked.  So the answer is the hidden item itself, where
    another one's list has it before all lacked ones, or the best proposal of the
    others.  The two best proposals of a profile tell that for all its items.
    """
    sets = profiles.groupBy("items").agg(F.count("*").alias("n")).filter(F.size("items") > 0)
    sets = saved_table(sets.withColumn("_id", F.monotonically_increasing_id()), "profile-sets")
    named = F.transform("_held", lambda c: F.struct(c["neg"].alias("neg"), c["item"].alias("item"), F.col("similar_to")))
    found = closest_lacked(sets, similar, "_id").select("_id", _proposed(F.col("_new")).alias("_new"), named.alias("_held"))
    found = found.groupBy("_id").agg(
        F.slice(F.array_sort(F.collect_list("_new")), 1, 2).alias("_new"), F.flatten(F.collect_list("_held")).alias("_held")
    )
    trials = sets.join(found, "_id").select("n", "_new", "_held", F.explode("items").alias("hidden"))
    other = F.get(F.filter("_new", lambda c: c["similar_to"] != F.col("hidden")), F.lit(0))
    itself = F.array_min(F.filter("_held", lambda c: c["item"] == F.col("hidden")))
    return trials.select("hidden", F.least(other, itself)["item"].alias("best"), "n")
