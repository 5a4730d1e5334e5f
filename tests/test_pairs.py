"""Pair counts and what is built on them, against plain loops."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from basketlab.operators import pairs, similarity
from basketlab.operators.mining import item_counts
from basketlab.operators.recommend import restored_by_popularity


def _baskets(seed: int, n: int, n_items: int) -> list[list[str]]:
    rng = random.Random(seed)
    names = [f"i{k:03d}" for k in range(n_items)]
    weights = [1 / (1 + k) for k in range(n_items)]
    return [sorted(set(rng.choices(names, weights, k=rng.choice([0, 1, 3, 5, 8, 40])))) for _ in range(n)]


def _counts(baskets):
    return Counter(pair for items in baskets for pair in combinations(items, 2))


def test_pairs_are_counted_with_their_rarer_item(spark, monkeypatch):
    monkeypatch.setattr(pairs, "COMMON_ITEMS", 5)
    baskets = _baskets(1, 300, 60)
    df = spark.createDataFrame(list(enumerate(baskets)), "basket_id long, items array<string>")
    numbered = pairs.numbered_items(item_counts(df))
    names = {r.place: r["item"] for r in numbered.collect()}
    rows = pairs.numbered_pair_counts(df, numbered, 3).collect()
    assert all(r.place > r.other for r in rows) and len(rows) == len({(r.place, r.other) for r in rows})
    found = {tuple(sorted((names[r.place], names[r.other]))): r.freq for r in rows}
    assert found == {pair: n for pair, n in _counts(baskets).items() if n >= 3}


def test_counts_are_merged_while_lists_arrive(monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 3)
    batch = pa.record_batch([pa.array([7, 7, 9], pa.int32()), pa.array([[1, 2], [2], [1, 7]], pa.list_(pa.int32()))], ["place", "earlier"])
    rows = [r for found in pairs._count_earlier(iter([batch, batch, batch]), 2) for r in found.to_pylist()]
    assert {(r["place"], r["other"]): r["freq"] for r in rows} == {(7, 1): 3, (7, 2): 6, (9, 1): 3, (9, 7): 3}


def test_best_pairs_of_each_group_leave_out_pairs_that_cannot_rank(spark, monkeypatch):
    counted = []
    plain = pairs.pair_counts
    monkeypatch.setattr(pairs, "pair_counts", lambda *a: counted.append(plain(*a)) or counted[-1])
    groups = {1: _baskets(2, 300, 60), 2: _baskets(3, 6, 30), None: [["a", "b"]], 3: [["a"]]}
    rows = [(g, items) for g, baskets in groups.items() for items in baskets]
    df = spark.createDataFrame(rows, "g long, items array<string>")
    found = {(r.g, r["rank"]): (r.item_a, r.item_b, r.freq) for r in pairs.top_pairs_per_group(df, "g", k=4, start_items=6).collect()}
    expected = {}
    for g, baskets in groups.items():
        best = sorted((-n, *pair) for pair, n in _counts(baskets).items())[:4]
        expected |= {(g, i): (a, b, -n) for i, (n, a, b) in enumerate(best, 1)}
    assert found == expected
    assert all(c.filter("_g.g = 1").count() < len(_counts(groups[1])) / 4 for c in counted)


def test_hidden_items_are_restored_as_if_each_trial_was_answered_alone(spark):
    profiles = [items for items in _baskets(4, 80, 25) if items] * 2 + [["i001", "unknown"], []]
    shown = spark.createDataFrame([(items,) for items in profiles], "items array<string>")
    rng = random.Random(5)
    names = [f"i{k:03d}" for k in range(25)]
    alike = {pair: rng.randint(1, 9) / 10 for pair in combinations(names, 2) if rng.random() < 0.8}
    alike |= {(b, a): s for (a, b), s in alike.items()}
    freq = {name: rng.randint(1, 9) for name in names}
    similar, popular = Counter(), Counter()
    for items in profiles:
        for hidden in items:
            others = set(items) - {hidden}
            best = min(((-s, b) for (a, b), s in alike.items() if a in others and b not in others), default=(0, None))
            similar[hidden, best[1]] += 1
            popular[hidden, min((-n, i) for i, n in freq.items() if i not in others)[1] if set(names) - others else None] += 1
    pair_table = spark.createDataFrame([(a, b, s) for (a, b), s in alike.items()], "item string, other string, similarity double")
    freq_table = spark.createDataFrame(list(freq.items()), "item string, freq long")
    for answers, expected in ((similarity.restored_by_similarity(shown, pair_table), similar), (restored_by_popularity(shown, freq_table), popular)):
        found = Counter()
        for r in answers.collect():
            found[r.hidden, r.best] += r.n
        assert found == expected
