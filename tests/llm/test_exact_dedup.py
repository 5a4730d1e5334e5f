"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlab.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = (
    [(i, "the same text in a third of all rows") for i in range(40)]
    + [(100 + i, f"text {i % 30}") for i in range(60)]
    + [(200, None), (201, ""), (202, " "), (203, "ä"), (204, "a\u0308"), (205, "long " * 50_000), (206, "long " * 50_000)]
)


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    )


@pytest.mark.parametrize("digest", [None, "'one digest for all'", "substring(sha2(text, 256), 1, 1)"])
def test_groups_hold_equal_texts_whatever_the_digest(spark, digest):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, digest int").repartition(5)
    assert sorted(tuple(r) for r in exact_duplicates(docs, digest and F.expr(digest)).collect()) == expected(ROWS)


def test_dropping_copies_keeps_all_columns_and_rows_with_other_texts(spark):
    rows = [(1, "a", "x"), (2, "a", None), (1, "b", "y"), (None, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[1:], key=str)
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
