"""Rules beyond chance: exact tail probabilities and the correction for many tests."""

from __future__ import annotations

import os
from math import comb

import numpy as np
import pytest

from basketlab.operators.significance import adjusted_by_rank, chance_of_overlap, log_factorial
from basketlab.plans import basket_queries, basket_sql
from oracle import duckdb_rows


def test_chances_match_exact_counts_of_draws():
    cases = [(3, 5, 6, 20), (5, 5, 5, 300), (40, 60, 50, 400), (1, 1, 1, 900), (20, 20, 20, 20), (300, 400, 500, 1000), (0, 3, 4, 9)]
    for both, a, b, total in cases:
        exact = sum(comb(b, x) * comb(total - b, a - x) for x in range(both, min(a, b) + 1)) / comb(total, a)
        found = chance_of_overlap(*(np.array([x]) for x in (both, a, b, total)))[0]
        assert found == pytest.approx(exact if both * total > a * b else 1, rel=1e-9)
    assert log_factorial(np.array([255, 256, 1000])) == pytest.approx([np.log(np.arange(1.0, n + 1)).sum() for n in (255, 256, 1000)], rel=1e-14)


def test_adjusted_values_match_a_sorted_list(spark):
    rng = np.random.default_rng(2)
    p = np.concatenate((10.0 ** -rng.uniform(0.3, 30, 400), [1e-5] * 7, [0.0]))
    adjusted = {r.p_value: r.adjusted_p for r in adjusted_by_rank(spark.createDataFrame([(float(x), 2) for x in p], "p_value double, n int"), 5000).collect()}
    tested = np.sort(np.repeat(p, 2))
    for x in set(p.tolist()):
        later = tested[tested >= x]
        assert adjusted[x] == pytest.approx(min(1.0, (later * 5000 / np.searchsorted(tested, later, side="right")).min()), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_match_the_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, rows = duckdb_rows(data_dir, basket_sql.SIGNIFICANT_RULES_SQL)
    expected = {r[:2]: r[2:] for r in rows}
    found = {tuple(r[:2]): r[2:] for r in basket_queries.significant_rules(spark, data_dir).collect()}
    assert found.keys() == expected.keys() and found
    for pair, values in found.items():
        assert values == pytest.approx(expected[pair], rel=1e-5, abs=1e-280)
