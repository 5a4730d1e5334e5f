"""Frequent-itemset mining checked against brute-force subset enumeration."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketlab.operators import mining
from brute import frequent_itemsets, itemset_counts

ITEMS = [f"i{n:02d}" for n in range(14)] + ["x y", "\tz", "É"]


def _random_baskets(
    seed: int, n: int, groups: tuple[str, ...] = ("s1",), long_basket: bool = True
) -> list[tuple[str, list[str]]]:
    rng = random.Random(seed)
    weights = [1.0 / (1 + k) for k in range(len(ITEMS))]
    out = []
    for _ in range(n):
        size = rng.choice([0, 1, 2, 3, 3, 4, 4, 5, 6, 8])
        items = sorted(set(rng.choices(ITEMS, weights=weights, k=size)))
        # A third of the rows fall into the first group (a hot group).
        group = groups[0] if rng.random() < 0.34 else rng.choice(groups)
        out.append((group, items))
    if long_basket:
        # One basket with every item forces the level-wise path.
        out.append((groups[0], sorted(ITEMS)))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "g string, items array<string>")


def _as_dict(rows, group: bool = False):
    if group:
        return {(r.g, tuple(r.items)): r.freq for r in rows}
    return {tuple(r.items): r.freq for r in rows}


def _thresholds(spark, min_count: int):
    return spark.createDataFrame([(min_count,)], "min_count long")


@pytest.mark.parametrize(("seed", "min_count", "long_basket"), [(1, 3, False), (1, 25, False), (2, 2, True), (2, 10, True)])
def test_each_level_is_reported_until_one_is_empty(spark, caplog, seed, min_count, long_basket):
    caplog.set_level("INFO", logger=mining.__name__)
    rows = _random_baskets(seed, 300, long_basket=long_basket)
    got = mining.mine_itemsets(_df(spark, rows).select("items"), _thresholds(spark, min_count))
    want = frequent_itemsets([items for _, items in rows], min_count)
    assert _as_dict(got.collect()) == want
    sizes = Counter(map(len, want))
    totals = [sum(n for size, n in sizes.items() if size <= k) for k in range(1, max(sizes) + 2)]
    assert [record.args[-1] for record in caplog.records] == totals


def test_max_size_stops_early(spark):
    rows = _random_baskets(4, 200)
    got = mining.mine_itemsets(_df(spark, rows).select("items"), _thresholds(spark, 3), max_size=2)
    assert _as_dict(got.collect()) == frequent_itemsets([items for _, items in rows], 3, max_size=2)


def test_grouped_mining_uses_each_groups_threshold(spark):
    rows = _random_baskets(5, 400, groups=("hot", "a", "b", "c"))
    baskets = _df(spark, rows)
    thresholds = mining.support_thresholds(baskets, 0.1, "ceil", ["g"])
    got = mining.mine_itemsets(baskets, thresholds, ["g"])
    n = Counter(g for g, _ in rows)
    want = {}
    for group in n:
        min_count = max(1, -(-n[group] // 10))
        for s, c in frequent_itemsets([i for g, i in rows if g == group], min_count).items():
            want[(group, s)] = c
    assert _as_dict(got.collect(), group=True) == want


def test_weighted_transactions_count_their_weight(spark):
    rows = [(["a", "b"], 3), (["a"], 2), (["b", "c"], 1), ([], 5)]
    df = spark.createDataFrame(rows, "items array<string>, w long")
    got = _as_dict(mining.mine_itemsets(df, _thresholds(spark, 3), weight_col="w").collect())
    assert got == {("a",): 5, ("b",): 4, ("a", "b"): 3}


def test_no_frequent_item_gives_no_sets(spark):
    rows = [("s1", ["a"]), ("s1", ["b"]), ("s1", [])]
    got = mining.mine_itemsets(_df(spark, rows).select("items"), _thresholds(spark, 2))
    assert got.collect() == []


def test_support_thresholds_round_as_stated(spark):
    df = spark.createDataFrame([([],)] * 23, "items array<string>")
    ceil_row = mining.support_thresholds(df, 0.2, "ceil").first()
    floor_row = mining.support_thresholds(df, 0.02, "floor").first()
    assert (ceil_row.n_baskets, ceil_row.min_count) == (23, 5)
    # floor(0.46) = 0 is raised to one basket.
    assert floor_row.min_count == 1
    with pytest.raises(ValueError):
        mining.support_thresholds(df, 1.5)


def test_fpgrowth_agrees_with_level_wise(spark):
    rows = _random_baskets(6, 300)
    baskets = _df(spark, rows).select("items")
    fp = _as_dict(mining.fpgrowth_itemsets(baskets, 12).collect())
    assert fp == frequent_itemsets([items for _, items in rows], 12)


@pytest.mark.parametrize("array_max", [10_000, 0])
def test_count_itemsets_includes_zero_and_empty_sets(spark, monkeypatch, array_max):
    monkeypatch.setattr(mining, "ARRAY_MAX_ITEMS", array_max)
    rows = _random_baskets(7, 150)
    baskets = _df(spark, rows).select("items")
    wanted = [["i00"], ["i00", "i01"], ["i00", "i01", "i02"], ["never"], [], ["i03", "x y"]]
    sets = spark.createDataFrame([(s,) for s in wanted], "items array<string>")
    got = _as_dict(mining.count_itemsets(sets, baskets).collect())
    counts = itemset_counts([items for _, items in rows])
    for s in wanted:
        expected = len(rows) if not s else counts.get(tuple(s), 0)
        assert got[tuple(s)] == expected, s


def test_candidates_share_prefix_and_all_pairs(spark):
    sets = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["b", "c"],), (["b", "d"],)], "items array<string>")
    prefix = sorted(tuple(r.items) for r in mining.candidate_itemsets(sets).collect())
    assert prefix == [("a", "b", "c"), ("b", "c", "d")]
    pairs = sorted(tuple(r.items) for r in mining.candidate_itemsets_all_pairs(sets).collect())
    assert pairs == sorted([("a", "b", "c"), ("a", "b", "d"), ("a", "b", "c", "d"), ("b", "c", "d")])


@pytest.mark.parametrize("array_max", [10_000, 0])
def test_reduce_to_merges_equal_reduced_baskets(spark, monkeypatch, array_max):
    from basketlab.operators import pairs

    monkeypatch.setattr(mining, "ARRAY_MAX_ITEMS", array_max)
    rows = [(["a", "b", "c"],), (["a", "b"],), (["b", "a", "x"],), (["c"],), ([],), (["a", "b", "c"],)]
    baskets = spark.createDataFrame(rows, "items array<string>")
    items = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    got = {tuple(r.items): r._w for r in pairs.reduce_to(baskets, items).collect()}
    assert got == {("a", "b", "c"): 2, ("a", "b"): 2}
    counts = {(r.item_a, r.item_b): r.freq for r in pairs.pair_counts(pairs.reduce_to(baskets, items)).collect()}
    assert counts == {("a", "b"): 4, ("a", "c"): 2, ("b", "c"): 2}
