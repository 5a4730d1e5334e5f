"""Approximate queries checked against exact counts within their stated bounds.

They run on the largest data folder, where the basket sample is a real
fraction of the input, and on the smallest, where the fraction is one and the
answers must be exact.  Exact values come from DuckDB over the same tables.
"""

from __future__ import annotations

import os

import pytest

from basketlab.operators.sketches import sample_fraction
from basketlab.plans import approx_queries, basket_queries, basket_sql
from oracle import duckdb_rows

# One canonical set per distinct basket id (reference SQL for parsed baskets).
_BASKETS = f"WITH parsed AS ({basket_sql.PARSED_BASKETS_SQL}) SELECT basket_id, items FROM parsed"


def _exact(data_dir: str, select: str) -> list[tuple]:
    return duckdb_rows(data_dir, f"WITH baskets AS ({_BASKETS}) {select}")[1]


@pytest.fixture(scope="module", params=["sf0.1", "sf0.001"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def n_baskets(data_dir):
    return _exact(data_dir, "SELECT count(*) FROM baskets")[0][0]


def test_sample_fraction_shrinks_with_input():
    assert sample_fraction(0, 0.01) == 1.0
    assert sample_fraction(1000, 0.01) == 1.0
    assert sample_fraction(10**9, 0.01) == pytest.approx(9e-5)


def test_approx_frequent_items(spark, data_dir, n_baskets):
    exact = dict(_exact(data_dir, "SELECT item, count(*) FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item"))
    got = {r.item: r.est_freq for r in approx_queries.approx_frequent_items(spark, data_dir).collect()}
    for item, freq in exact.items():
        if freq >= 0.21 * n_baskets:
            assert item in got, item
        if freq < 0.19 * n_baskets:
            assert item not in got, item
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.01 * n_baskets, item


def test_approx_top_item_pairs(spark, data_dir, n_baskets):
    exact = {
        (a, b): c
        for a, b, c in _exact(
            data_dir,
            """SELECT a.item, b.item, count(*) FROM
                 (SELECT basket_id, unnest(items) AS item FROM baskets) a
                 JOIN (SELECT basket_id, unnest(items) AS item FROM baskets) b
                 ON a.basket_id = b.basket_id AND a.item < b.item
               GROUP BY 1, 2 HAVING count(*) >= 0.03 * (SELECT count(*) FROM baskets)""",
        )
    }
    got = {(r.item_a, r.item_b): r.est_freq for r in approx_queries.approx_top_item_pairs(spark, data_dir).collect()}
    for pair, freq in exact.items():
        if freq >= 0.06 * n_baskets:
            assert pair in got, pair
    for pair, est in got.items():
        assert pair in exact, pair
        assert exact[pair] >= 0.04 * n_baskets and abs(est - exact[pair]) <= 0.01 * n_baskets, pair


def test_approx_distinct_items(spark, data_dir):
    exact = _exact(data_dir, "SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM baskets)")[0][0]
    est = approx_queries.approx_distinct_items(spark, data_dir).first().n_items_est
    assert abs(est - exact) <= 0.02 * exact


def test_approx_basket_size_quantiles(spark, data_dir, n_baskets):
    sizes = sorted(r[0] for r in _exact(data_dir, "SELECT len(items) FROM baskets"))
    got = {r.q: r.value for r in approx_queries.approx_basket_size_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        # Some rank holding this size lies within 0.01 N of q N.
        first = sizes.index(value)
        last = len(sizes) - 1 - sizes[::-1].index(value)
        target = q * n_baskets
        gap = 0 if first <= target <= last + 1 else min(abs(first - target), abs(last + 1 - target))
        assert gap <= 0.01 * n_baskets, (q, value)


def test_sampled_frequent_itemsets(spark, data_dir, n_baskets):
    exact = {
        tuple(items): freq / n_baskets
        for items, freq in duckdb_rows(data_dir, basket_sql.SHIPPED_ITEMSETS_SQL.replace("0.2::DOUBLE", "0.15::DOUBLE"))[1]
    }
    got = {tuple(r.items): r.est_support for r in approx_queries.sampled_frequent_itemsets(spark, data_dir).collect()}
    for items, support in exact.items():
        if support >= 0.22:
            assert items in got, items
    for items, est in got.items():
        support = exact.get(items, 0.0)
        assert support >= 0.18 and abs(est - support) <= 0.02, items


def test_job_agreement_counts_equal_recommendations(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    row = basket_queries.job_agreement(spark, data_dir).first()
    a = dict(duckdb_rows(data_dir, f"SELECT profile_id, item FROM ({basket_sql.SHIPPED_TOP1_SQL})")[1])
    b = dict(duckdb_rows(data_dir, f"SELECT profile_id, item FROM ({basket_sql.VARIANT_TOP1_SQL})")[1])
    same = sum(1 for p in a if p in b and a[p] == b[p])
    assert (row.n_profiles, row.n_same) == (len(set(a) | set(b)), same)
    assert row.share == pytest.approx(same / row.n_profiles)
