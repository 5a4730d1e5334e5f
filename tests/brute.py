"""Brute-force Python versions of the mining and recommendation rules.

They enumerate every subset of every basket, so they only suit the small
inputs the tests build, but they share no code with the Spark operators.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations


def itemset_counts(baskets: list[list[str]]) -> Counter:
    """Baskets holding each non-empty itemset that occurs at all."""
    counts: Counter = Counter()
    for basket in baskets:
        items = sorted(set(basket))
        for k in range(1, len(items) + 1):
            for sub in combinations(items, k):
                counts[sub] += 1
    return counts


def frequent_itemsets(baskets: list[list[str]], min_count: int, max_size: int | None = None) -> dict[tuple, int]:
    return {
        s: c
        for s, c in itemset_counts(baskets).items()
        if c >= min_count and (max_size is None or len(s) <= max_size)
    }


def leave_one_out_rules(itemsets: dict[tuple, int]) -> list[tuple[tuple, str, float]]:
    """(antecedent, consequent, confidence) for every member of every set of size >= 2."""
    out = []
    for items, freq in itemsets.items():
        if len(items) < 2:
            continue
        for member in items:
            ante = tuple(i for i in items if i != member)
            out.append((ante, member, freq / itemsets[ante]))
    return out


def round_half_up(f: int, g: int) -> float:
    """f / g rounded half up to two decimals with integer arithmetic."""
    return ((200 * f + g) // (2 * g)) / 100


def top1(profiles: dict[str, list[str]], rules, fallback: str) -> dict[str, tuple[str, float]]:
    """Best unheld consequent per profile (highest confidence, then smallest item)."""
    out = {}
    for pid, items in profiles.items():
        held = set(items)
        best = None
        for ante, cons, conf in rules:
            if set(ante) <= held and cons not in held:
                key = (-conf, cons)
                if best is None or key < best:
                    best = key
        out[pid] = (fallback, 0.0) if best is None else (best[1], -best[0])
    return out


def scores(profiles: dict[str, list[str]], rules) -> dict[tuple[str, str], float]:
    """Best confidence of each unheld consequent proposed to each profile."""
    out: dict[tuple[str, str], float] = {}
    for pid, items in profiles.items():
        held = set(items)
        for ante, cons, conf in rules:
            if set(ante) <= held and cons not in held:
                out[(pid, cons)] = max(conf, out.get((pid, cons), conf))
    return out
