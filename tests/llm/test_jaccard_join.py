"""Near duplicates and components against brute force over all pairs."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from basketlab.llm import jaccard_join
from basketlab.llm.components import connected_components
from basketlab.llm.jaccard_join import keep_one_per_group, near_duplicates


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute(rows, width, percent):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    ids = list(sets)
    pairs = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[:i]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = components(pairs, ids)
    return sorted((d, len(sets[d]), label[d]) for d in ids)


def corpus(seed):
    """Copies with few to many changes, shared passages, and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=30)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A\tb  c\nd", "x y z", "ä Ä"]
    for size in (6, 20, 60, 150):
        for _ in range(6):
            base = rng.choices(words, k=size) + (passage if rng.random() < 0.5 else [])
            for _ in range(rng.randint(1, 12)):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 25))):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize(("seed", "width", "percent", "block"), [(1, 4, 85, 256), (2, 5, 80, 16), (3, 1, 60, 256)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, seed, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int").repartition(4)
    assert sorted(map(tuple, near_duplicates(docs, width, percent).collect())) == brute(rows, width, percent)


def test_texts_sent_grow_in_step_with_a_group_of_variants(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 16)
    sent = []

    def counted(meetings, docs, with_texts=jaccard_join._with_texts):
        sent.append(meetings.count())
        return with_texts(meetings, docs)

    monkeypatch.setattr(jaccard_join, "_with_texts", counted)
    base = [f"w{i}" for i in range(300)]
    for n in (200, 800):
        # Each variant has a word of its own; one text in fifty shares only half of the others' words.
        rows = [(i, " ".join(base[: 150 if i % 50 == 7 else 300] + [f"own{i}"] * (1 + i % 2))) for i in range(n)]
        sent.clear()
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
        assert {(r.doc_id % 50 == 7, r.component_id) for r in found.collect()} == {(False, 0), (True, 7)}
        assert sum(sent) < 3 * n


def test_prefix_tokens_are_shuffled_once(spark, monkeypatch):
    plans = []

    def watched(df, name, saved_table=jaccard_join.saved_table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved_table(df, name)

    monkeypatch.setattr(jaccard_join, "saved_table", watched)
    rows = [(1, 100, [5, 6]), (2, 110, [6, 7]), (3, 900, [6]), (4, 120, [8]), (5, 901, [6, 9])]
    tokens = jaccard_join._meeting_tokens(spark.createDataFrame(rows, "doc_id long, n_shingles long, prefix array<long>"), 80)
    assert {r.doc_id for r in tokens.collect()} == {1, 2, 3, 5}
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 1


def test_hashing_long_columns_takes_little_memory():
    texts = pa.array([" ".join(f"w{k * i % 9973}" for i in range(1000)) for k in range(1, 1500)])
    tracemalloc.start()
    try:
        assert sum(len(first) - 1 for _, _, first in jaccard_join.shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(3, long, "a"), (1, long + " end", None), (2, "other text", "b"), (7, None, "c"), (8, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows[1:])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(6)
    order = rng.sample(range(1000), 300)
    pairs = list(zip(order[:200], order[1:201], strict=False)) + [(order[201], n) for n in order[202:]] + [(5000, 5000), (7, None)]
    found = connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    real = [p for p in pairs if None not in p]
    expected = components(real, {n for p in real for n in p})
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}
