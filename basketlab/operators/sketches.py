"""Approximate answers from cardinality sketches or a basket sample.

The sketches read all baskets.  Sampling, for mining on part of the baskets, is by id: a basket is kept when a hash of its id falls below
``p`` of the hash range.  Redelivered copies share the id, so they are kept
or dropped together and the de-duplication shuffle only sees the sample.
The fraction is chosen from an absolute error target on shares:

    p = min(1, z^2 / (4 * tolerance^2 * rows))

since a share estimated from ``p * N`` baskets has standard error at most
``0.5 / sqrt(p * N)``.  With ``z = 6`` an estimate misses the target with
probability far below one in a million.  Small inputs get ``p = 1`` (exact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_Z = 6.0


def sample_fraction(rows: int, tolerance: float, z: float = DEFAULT_Z) -> float:
    """Smallest basket fraction whose share estimates meet ``tolerance`` at ``z`` sigma."""
    if rows <= 0:
        return 1.0
    return min(1.0, (z * z) / (4.0 * tolerance * tolerance * rows))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose key hashes below ``fraction`` of the range (all copies of a key together)."""
    if fraction >= 1.0:
        return df
    return df.filter(F.xxhash64(F.col(key), F.lit(seed)) < F.lit(hash_limit(fraction)))


def hash_limit(fraction: float) -> int:
    """The 64-bit hash value that ``fraction`` of all hashes lie below."""
    return int(fraction * 2**64) - 2**63


def estimated_frequencies(rows: DataFrame, by: list[str], key: str = "basket_id", rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct ``key`` values per group: ``(by..., est_freq)``.

    Copies of a row share its key, so the rows need no de-duplication first.
    """
    return rows.groupBy(*by).agg(F.approx_count_distinct(key, rsd).cast("long").alias("est_freq"))


def distinct_items_estimate(baskets: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct items over all basket sets: (n_items_est).

    Copies add no new items, so no de-duplication is needed.
    """
    items = baskets.select(F.explode("items").alias("item"))
    return items.agg(F.approx_count_distinct("item", rsd).cast("long").alias("n_items_est"))
