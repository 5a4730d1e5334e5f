"""Rules between single items that are unlikely to be chance, after a correction for all pairs tested."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketlab.operators.mining import item_counts
from basketlab.operators.pairs import numbered_items, numbered_pair_counts
from basketlab.runtime import bounded_broadcast, saved_table

_SMALL = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, 256)))))


def log_factorial(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of ``n!``, by Stirling's series beyond a small table."""
    x = np.maximum(n, len(_SMALL)).astype(float)
    series = x * np.log(x) - x + np.log(2 * np.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < len(_SMALL), _SMALL[np.minimum(n, len(_SMALL) - 1)], series)


def chance_of_overlap(both: np.ndarray, a: np.ndarray, b: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance that ``a`` of ``total`` baskets, drawn at random, include at least ``both`` of ``b`` given ones.

    The first term comes from factorials, each further one from the one before,
    until they no longer matter.  Where ``both`` isn't above what chance would
    give, the result is 1: the true value is far from small there.
    """
    both, a, b, total = (np.asarray(x, dtype=np.int64) for x in (both, a, b, total))
    f = log_factorial
    first = f(a) + f(total - a) + f(b) + f(total - b) - f(total) - f(both) - f(a - both) - f(b - both) - f(total - a - b + both)
    above = both.astype(float) * total > a.astype(float) * b
    sums, term, x = np.ones(len(both)), np.ones(len(both)), both.astype(float)
    left = np.flatnonzero(above)
    while len(left):
        k = x[left]
        term[left] *= (a[left] - k) * (b[left] - k) / ((k + 1) * (total[left] - a[left] - b[left] + k + 1))
        sums[left] += term[left]
        x[left] += 1
        left = left[term[left] > 1e-17 * sums[left]]
    return np.where(above, np.minimum(np.exp(first) * sums, 1.0), 1.0)


@F.pandas_udf(DoubleType())
def _chance(both: pd.Series, a: pd.Series, b: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series(chance_of_overlap(both.to_numpy(), a.to_numpy(), b.to_numpy(), total.to_numpy()))


def adjusted_by_rank(tested: DataFrame, n_tests: int) -> DataFrame:
    """Benjamini-Hochberg: ``p_value, adjusted_p`` for each distinct ``p_value`` of ``tested``.

    ``tested`` has ``p_value`` and ``n``, how many tests gave it; tests left out
    must have larger values than all these.  Ranks are running totals within bands
    of similar values, on top of the totals of the bands before, so no task sorts
    all values.
    """
    band = F.floor(F.log10(F.greatest("p_value", F.lit(1e-300))) * 1024)
    values = tested.groupBy("p_value").agg(F.sum("n").alias("n")).withColumn("band", band)
    values = saved_table(values, "test-results")
    before = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)  # at most 307,201 bands
    totals = values.groupBy("band").agg(F.sum("n").alias("n")).select("band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    upto = Window.partitionBy("band").orderBy("p_value")
    ranked = values.join(totals, "band").withColumn("rank", F.col("earlier") + F.sum("n").over(upto))
    ranked = saved_table(ranked.withColumn("ratio", F.col("p_value") * n_tests / F.col("rank")), "ranked-tests")
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    later = ranked.groupBy("band").agg(F.min("ratio").alias("ratio")).select("band", F.min("ratio").over(after).alias("later"))
    down = Window.partitionBy("band").orderBy(F.desc("p_value"))
    # Nulls, where no band follows, don't count.
    return ranked.join(later, "band").select("p_value", F.least(F.lit(1.0), F.min("ratio").over(down), "later").alias("adjusted_p"))


def significant_rules(baskets: DataFrame, min_baskets: int, min_confidence: float, max_adjusted_p: float) -> DataFrame:
    """Pairs of items bought together reliably and more often than chance explains.

    ``baskets`` has ``basket_id, items``.  Columns: ``antecedent, consequent, confidence,
    p_value, adjusted_p``.  All ordered pairs of items with ``min_baskets`` each are
    tested, together or not.
    """
    baskets = saved_table(baskets.select("basket_id", "items"), "baskets")
    items = numbered_items(item_counts(baskets).filter(F.col("freq") >= min_baskets))
    n_baskets, n_items = baskets.count(), items.count()
    n_tests = n_items * (n_items - 1)
    together = numbered_pair_counts(baskets, items).withColumnsRenamed({"place": "place_a", "other": "place_b"})
    for side in ("a", "b"):
        held = items.select(F.col("place").alias(f"place_{side}"), F.col("freq").alias(f"n_{side}"))
        together = together.join(bounded_broadcast(held)[0], f"place_{side}")
    together = together.withColumn("p_value", _chance("freq", "n_a", "n_b", F.lit(n_baskets)))
    # Pairs that are no more frequent than by chance are all ranked after the others.
    together = saved_table(together.filter(F.col("p_value") < 1), "tested-pairs")
    # A rank is at most twice the number of these pairs, so larger values can't be adjusted to the limit or below.
    largest = max_adjusted_p * 2 * together.count() / max(n_tests, 1) * (1 + 1e-9)
    tested = together.filter(F.col("p_value") <= largest)
    adjusted = adjusted_by_rank(tested.select("p_value", F.lit(2).alias("n")), n_tests)
    reliable = tested.filter(F.col("freq").cast("double") / F.least("n_a", "n_b") >= min_confidence)
    found = reliable.join(adjusted.filter(F.col("adjusted_p") <= max_adjusted_p), "p_value")
    for side in ("a", "b"):
        found = found.join(items.select(F.col("place").alias(f"place_{side}"), F.col("item").alias(f"item_{side}")), f"place_{side}")
    found = found.select("*", F.inline(F.array(*(F.struct(F.col(f"item_{x}").alias("antecedent"), F.col(f"item_{y}").alias("consequent"), F.col(f"n_{x}").alias("n")) for x, y in ("ab", "ba")))))
    found = found.withColumn("confidence", F.col("freq").cast("double") / F.col("n"))
    return found.filter(F.col("confidence") >= min_confidence).select("antecedent", "consequent", "confidence", "p_value", "adjusted_p")
