"""Fill-in-middle: cuts at the right characters, texts rebuilt exactly, and an index that is never off."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlab.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text


@pytest.mark.parametrize("steps", [[1], [1, 2, 3, 4], [1] * 30 + [4], [1, 100_000], [50]])
def test_the_index_gives_every_value(steps):
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 1025, 20_000):
        values = np.cumsum(rng.choice(steps, n)) + 7
        index = RankIndex(values)
        assert (index[np.arange(n)] == values).all()


def test_even_steps_take_one_line_and_others_few():
    assert len(RankIndex(np.arange(500_000)).firsts) == 1
    values = np.cumsum(np.random.default_rng(1).choice([1, 1, 1, 2], 500_000))
    assert len(RankIndex(values).firsts) < 100


def _expected(doc_id, text):
    """The same rearrangement by string slicing."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_match_string_slicing_and_are_rebuilt(spark):
    rng = random.Random(5)
    parts = ["a", " ", "\n", "é", "日本", "😀", "<", "P>", "<S", ">", "\x00", "́"]
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 1, 3, 40]))) for _ in range(600)]
    texts += [None, "", "has <M> in it", "é" * 300_000, "x" * 3_000_000]
    rows = [(i - 3, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id + 3] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    first, second = fill_in_middle(docs).collect()
    assert first == second
    assert fill_in_middle(docs.limit(0)).count() == 0
