"""Greedy string tiling against a direct search, and benchmark items hidden in documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketlab.llm import decontaminate
from basketlab.llm.decontaminate import contaminated_documents, drop_contaminated, tile


def longest_free_run(a, b, free_a, free_b):
    best = 0
    for i in range(len(a)):
        for j in range(len(b)):
            k = 0
            while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                k += 1
            best = max(best, k)
    return best


def test_each_tile_is_the_longest_of_what_is_free():
    rng = random.Random(8)
    for _ in range(150):
        a = np.array(rng.choices(range(4), k=rng.randint(0, 25)), dtype=np.uint64)
        b = np.array(rng.choices(range(4), k=rng.randint(0, 40)), dtype=np.uint64)
        free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
        for i, j, length in tile(a, b, 3):
            assert length == longest_free_run(a, b, free_a, free_b)
            assert (a[i : i + length] == b[j : j + length]).all()
            assert free_a[i : i + length].all() and free_b[j : j + length].all()
            free_a[i : i + length] = free_b[j : j + length] = False
        assert longest_free_run(a, b, free_a, free_b) < 3


@pytest.mark.parametrize("round_bytes", [64 << 20, 300])
def test_items_are_found_whole_reordered_or_in_part(spark, monkeypatch, round_bytes):
    monkeypatch.setattr(decontaminate, "ROUND_BYTES", round_bytes)
    words = [f"w{i}" for i in range(40)]
    item, other = " ".join(words), " ".join(f"v{i}" for i in range(30))
    noise = " ".join(f"n{i % 977}" for i in range(30_000))
    reordered = " ".join(words[30:] + ["x"] + words[10:20] + words[:10] + words[20:30])
    texts = {
        1: f"{noise} {item.upper()}\n{noise}",
        2: reordered,
        3: " ".join(words[:20]),
        4: " ".join(words[:19]) + " and no more",
        5: noise,
        6: None,
        7: "",
        8: f"{other} {item} {item}",
        9: " ".join(w for k in range(0, 40, 4) for w in [*words[k : k + 4], "x"]),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "n1 n2 n3"), (5, item)], "item_id long, text string")
    found = contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in (1, 2, 3, 8) for i in (1, 5)} | {(8, 2)}
    assert {r.covered_words for r in found if r.doc_id == 2} == {40}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7, 9]
    assert contaminated_documents(docs, benchmark.limit(0)).count() == contaminated_documents(docs.limit(0), benchmark).count() == 0
