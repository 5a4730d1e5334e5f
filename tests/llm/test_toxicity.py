"""Toxicity scores on held-out documents, and how labels are used.

The insults are made-up words.
"""

from __future__ import annotations

import random
import zlib

import numpy as np

from basketlab.llm.toxicity import posterior_labels, score_toxicity


def corpus(n):
    rng = random.Random(10)
    words, insults = [f"word{i}" for i in range(300)], ["grumbel", "snorf", "blarg", "wuzzle", "krampf"]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        said = rng.choices(words, k=rng.randint(5, 80)) + [x + rng.choice(["", "er", "!"]) for x in rng.sample(insults, 2 * toxic)]
        rng.shuffle(said)
        rows.append((i, " ".join(said), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(900)
    docs = spark.createDataFrame([(*r[:2], 0.0) for r in rows], "doc_id long, text string, score double").repartition(3)
    labels = [(i, toxic if i % 3 else None) for i, _, toxic in rows] + [(5000, 1)]
    found = {r.doc_id: r for r in score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, *_ in rows)
    tested = [(found[i], toxic) for i, _, toxic in rows if found[i].held_out]
    assert sum(r.predicted == toxic for r, toxic in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    # Labels of held-out documents change nothing.
    turned = [(i, 1 - x if x is not None and zlib.crc32(str(i).encode()) % 5 == 0 else x) for i, x in labels]
    again = {r.doc_id: r.score for r in score_toxicity(docs, spark.createDataFrame(turned, "doc_id long, toxic int")).collect()}
    assert all(abs(again[i] - found[i].score) < 1e-6 for i in again)


def test_voters_correct_wrong_labels():
    rng = np.random.default_rng(3)
    toxic = rng.random(3000) < 0.2
    votes = rng.random((3000, 20)) < np.where(toxic[:, None], 0.35, 0.03)
    for wrong in (0.0, 0.1, 0.2):
        labels = np.where(rng.random(3000) < wrong, ~toxic, toxic).astype(int)
        estimate = posterior_labels(votes, labels) >= 0.5
        assert (estimate != toxic).mean() <= max(0.005, wrong / 5)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x " * 400_000), (None, "snorf")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(docs, none).collect()} == {0}
    one = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (3, 1)], "doc_id long, toxic int")
    assert score_toxicity(docs, one).count() == 5
    assert score_toxicity(docs.limit(0), one).count() == 0
