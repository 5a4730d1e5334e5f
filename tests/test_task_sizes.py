"""Work stays spread: no task gets more as an item or a table grows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from basketlab.operators import mining, recommend, significance
from basketlab.plans import approx_queries, basket_queries


def test_sets_are_counted_in_a_block_of_weighted_transactions():
    table = pa.table({"items": [["a", "b", "c"], ["a", "b"], ["b", "c"], ["a", "b", "c", "d"]], "_w": [1, 6, 2, 70_000], "_block": [0] * 4})
    row = mining._block_bits(table).slice(0, 1).to_pylist()[0]
    sets = pa.array([["a", "b"], ["b", "c"], ["c", "d"], ["a", "x"]])
    counts = mining._counts_of_sets(pa.array(row["_names"]), row["_bits"], row["_weights"], sets)
    assert np.array_equal(counts, [70_007, 70_003, 70_000, 0])


def test_lines_are_not_brought_together_by_item_to_find_frequent_ones(spark, data_root):
    found = approx_queries.approx_frequent_items(spark, os.path.join(data_root, "sf0.001"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_each_task_ranks_items_for_few_profiles(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PROFILES_PER_TASK", 5)
    profiles = spark.createDataFrame([(i, ["a"]) for i in range(100)], "profile_id long, items array<string>")
    rules = spark.createDataFrame([(["a"], item, 0.5) for item in "bcde"], "antecedent array<string>, consequent string, confidence double")
    found = recommend.recommend_topn(profiles, rules, 3)
    assert found.rdd.getNumPartitions() == 21
    assert {(r.profile_id, r["rank"], r["item"]) for r in found.collect()} == {(i, k, "bcd"[k - 1]) for i in range(100) for k in (1, 2, 3)}


def test_only_chances_that_can_reach_the_limit_are_ranked(spark, data_root, monkeypatch):
    ranked = []
    plain = significance.adjusted_by_rank
    monkeypatch.setattr(significance, "adjusted_by_rank", lambda tested, n: ranked.append(tested) or plain(tested, n))
    assert basket_queries.significant_rules(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert ranked[0].agg({"p_value": "max"}).first()[0] <= 0.05
