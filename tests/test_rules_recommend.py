"""Association rules, rule matching and recommendation against brute force."""

from __future__ import annotations

import random

import pytest

from basketlab.operators import mining, recommend, rules
from brute import frequent_itemsets, leave_one_out_rules, round_half_up, scores, top1

ITEMS = ["a", "b", "c", "d", "e", "f", "g", "h"]


def _baskets(seed: int, n: int) -> list[list[str]]:
    rng = random.Random(seed)
    weights = [8, 7, 6, 5, 3, 2, 1, 1]
    return [sorted(set(rng.choices(ITEMS, weights=weights, k=rng.randint(0, 6)))) for _ in range(n)]


def _profiles(seed: int, n: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    out = {f"p{k:03d}": sorted(set(rng.choices(ITEMS, k=rng.randint(0, 4)))) for k in range(n)}
    # Odd rows: an empty profile and one holding items no rule knows.
    out["empty"] = []
    out["unknown"] = ["zz", " a"]
    return out


def _itemsets_df(spark, itemsets: dict[tuple, int]):
    return spark.createDataFrame([(list(s), c) for s, c in itemsets.items()], "items array<string>, freq long")


def _profiles_df(spark, profiles: dict[str, list[str]]):
    return spark.createDataFrame(list(profiles.items()), "profile_id string, items array<string>")


def _rules_df(spark, rule_list):
    return spark.createDataFrame(
        [(list(a), c, conf) for a, c, conf in rule_list], "antecedent array<string>, consequent string, confidence double"
    )


def _assert_same(got: dict, want: dict) -> None:
    """Equal keys and items; scores equal to within float rounding."""
    assert set(got) == set(want)
    for key, (item, score) in want.items():
        assert got[key][0] == item and got[key][1] == pytest.approx(score), key


@pytest.fixture(scope="module")
def mined():
    baskets = _baskets(11, 400)
    return baskets, frequent_itemsets(baskets, 20)


def test_association_rules_keep_confidence_at_or_above_minimum(spark, mined):
    _, itemsets = mined
    got = rules.association_rules(_itemsets_df(spark, itemsets), 0.6).collect()
    want = {(a, c): conf for a, c, conf in leave_one_out_rules(itemsets) if conf >= 0.6}
    assert {(tuple(r.antecedent), r.consequent): r.confidence for r in got} == pytest.approx(want)
    assert want, "the fixture should produce some rules"


def test_rounded_rules_keep_every_rule(spark, mined):
    _, itemsets = mined
    got = rules.rounded_rules(_itemsets_df(spark, itemsets)).collect()
    want = {}
    for items, freq in itemsets.items():
        for member in items if len(items) > 1 else ():
            ante = tuple(i for i in items if i != member)
            want[(ante, member)] = round_half_up(freq, itemsets[ante])
    assert {(tuple(r.antecedent), r.consequent): r.confidence for r in got} == want


def test_rule_confidence_recounts_arbitrary_sets(spark, mined):
    baskets, _ = mined
    sets = [["a", "b"], ["a", "zz"], ["c", "d", "e"], ["h"]]
    itemsets = spark.createDataFrame([(s,) for s in sets], "items array<string>")
    baskets_df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = {(tuple(r.antecedent), r.consequent): r for r in rules.rule_confidence(itemsets, baskets_df).collect()}

    def count(s):
        return sum(1 for b in baskets if set(s) <= set(b))

    assert len(got) == 2 + 2 + 3
    for s in sets:
        for member in s if len(s) > 1 else ():
            ante = tuple(i for i in s if i != member)
            row = got[(ante, member)]
            assert row.itemset_freq == count(s) and row.antecedent_freq == count(ante)
            expected = round_half_up(count(s), count(ante)) if count(ante) else None
            assert row.confidence == expected


@pytest.mark.parametrize("with_freq", [False, True])
def test_recommend_top1_matches_brute_force(spark, mined, with_freq):
    _, itemsets = mined
    rule_list = [r for r in leave_one_out_rules(itemsets) if r[2] >= 0.3]
    profiles = _profiles(12, 150)
    item_freq = None
    if with_freq:
        item_freq = spark.createDataFrame([(s[0], c) for s, c in itemsets.items() if len(s) == 1], "item string, freq long")
    got = recommend.recommend_top1(_profiles_df(spark, profiles), _rules_df(spark, rule_list), "0", item_freq).collect()
    want = top1(profiles, rule_list, "0")
    _assert_same({r.profile_id: (r.item, r.score) for r in got}, want)
    assert want["empty"] == ("0", 0.0) and want["unknown"] == ("0", 0.0)


def test_top1_tie_takes_smallest_item(spark):
    rule_list = [(("a",), "c", 0.7), (("a",), "b", 0.7), (("b",), "d", 0.7)]
    profiles = {"p": ["a"], "q": ["a", "b"]}
    got = recommend.recommend_top1(_profiles_df(spark, profiles), _rules_df(spark, rule_list), "").collect()
    assert {r.profile_id: r.item for r in got} == {"p": "b", "q": "c"}


def test_recommend_topn_and_scores(spark, mined):
    _, itemsets = mined
    rule_list = [r for r in leave_one_out_rules(itemsets) if r[2] >= 0.2]
    profiles = _profiles(13, 120)
    got = recommend.recommend_topn(_profiles_df(spark, profiles), _rules_df(spark, rule_list), 3).collect()
    best = scores(profiles, rule_list)
    want = {}
    for pid in profiles:
        ranked = sorted(((-s, item) for (p, item), s in best.items() if p == pid))[:3]
        for rank, (neg, item) in enumerate(ranked, start=1):
            want[(pid, rank)] = (item, -neg)
    _assert_same({(r.profile_id, r.rank): (r.item, r.score) for r in got}, want)
    with pytest.raises(ValueError):
        recommend.recommend_topn(_profiles_df(spark, profiles), _rules_df(spark, rule_list), 0)


def test_match_counts(spark):
    rule_list = [(("a",), "b", 0.9), (("a", "c"), "d", 0.8), (("e",), "a", 0.7)]
    profiles = {"p1": ["a"], "p2": ["a", "c"], "p3": ["a", "b", "c", "d"], "p4": [], "p5": ["e"]}
    pdf, rdf = _profiles_df(spark, profiles), _rules_df(spark, rule_list)
    per_profile = {r.profile_id: r for r in recommend.profile_match_counts(pdf, rdf).collect()}
    assert {p: (r.n_rules, r.n_items) for p, r in per_profile.items()} == {
        "p1": (1, 1), "p2": (2, 2), "p3": (0, 0), "p4": (0, 0), "p5": (1, 1)
    }
    matches = recommend.match_rules(pdf, rdf)
    got = sorted((r.profile_id, tuple(r.antecedent), r.consequent) for r in matches.collect())
    assert got == [("p1", ("a",), "b"), ("p2", ("a",), "b"), ("p2", ("a", "c"), "d"), ("p5", ("e",), "a")]


def test_fpgrowth_and_level_wise_models_give_same_rules(spark, mined):
    baskets, _ = mined
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    fp = rules.association_rules(mining.fpgrowth_itemsets(df, 20), 0.6)
    lw = rules.association_rules(mining.mine_itemsets(df, spark.createDataFrame([(20,)], "min_count long")), 0.6)

    def key(rows):
        return sorted((tuple(r.antecedent), r.consequent, round(r.confidence, 12)) for r in rows)

    assert key(fp.collect()) == key(lw.collect())
