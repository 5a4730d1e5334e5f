"""High-revenue sets against all subsets of every order."""

from __future__ import annotations

import os

import pytest

from basketlab.operators.revenue import high_revenue_sets


def test_a_rich_set_is_found_although_its_parts_are_poor(spark):
    lines = [(1, "a", 1.0), (1, "b", 1.0), (1, "c", 98.0), (2, "d", 100.0), (2, "d", 0.0)]
    found = high_revenue_sets(spark.createDataFrame(lines, "basket_id long, item string, revenue double"), 0.495)
    assert {tuple(r["items"]): (r["freq"], r["revenue"]) for r in found.collect()} == {
        ("a", "c"): (1, 99.0),
        ("b", "c"): (1, 99.0),
        ("a", "b", "c"): (1, 100.0),
        ("d",): (1, 100.0),
    }
    assert high_revenue_sets(spark.createDataFrame([], "basket_id long, item string, revenue double"), 0.5).count() == 0
