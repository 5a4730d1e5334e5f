"""Filters judge each row by itself, also where ids are missing or shared."""

from __future__ import annotations

import random

import pytest

from basketlab.llm.decontaminate import drop_contaminated
from basketlab.llm.exact_dedup import drop_exact_duplicates
from basketlab.llm.jaccard_join import keep_one_per_group
from basketlab.llm.language import keep_identified

SCHEMA = "doc_id long, text string, lang string, source string"


def left(filtered):
    return sorted((r.doc_id or 0, r.text) for r in filtered.collect())


def test_rows_without_an_id_of_their_own_are_dropped_like_others(spark):
    rng = random.Random(3)
    one, two, three = (" ".join(f"{name}{rng.randrange(10**6)}" for _ in range(60)) for name in "abc")

    def docs(*rows):
        return spark.createDataFrame([(*r, "en", "src1") for r in rows], SCHEMA).repartition(3)

    copies = docs((None, one), (None, one), (4, one), (5, two), (5, two), (5, three), (None, three))
    assert sorted(text for _, text in left(drop_exact_duplicates(copies))) == sorted((one, two, three))
    assert (4, one) in left(drop_exact_duplicates(copies))

    near = docs((None, one), (7, one + " end"), (8, two), (8, two + " end"), (None, three))
    assert left(keep_one_per_group(near))[0] == (0, three)
    assert (7, one + " end") in left(keep_one_per_group(near)) and keep_one_per_group(near).count() == 3

    benchmark = spark.createDataFrame([(1, one)], "item_id long, text string")
    assert left(drop_contaminated(docs((None, one), (3, one), (3, two), (None, three)), benchmark)) == [(0, three), (3, two)]

    english = "the people have water from this great house through the night"
    assert left(keep_identified(docs(*((i, english) for i in range(10, 40)), (None, "12"), (3, "34"), (3, english)), ["en", "de"])) == [
        (i, english) for i in (3, *range(10, 40))
    ]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, lambda docs: keep_one_per_group(docs)])
def test_ids_at_both_ends_of_their_range_are_no_trouble(spark, drop):
    text = "one two three four five six seven eight"
    ids = [2**63 - 1, -(2**63), None, None, 5, 5]
    docs = spark.createDataFrame([(i, text) for i in ids] + [(i, f"{i} alone") for i in (2**63 - 2, None, 5)], "doc_id long, text string")
    kept = drop(docs).collect()
    assert len(kept) == 4
    assert sorted(r.text for r in kept if r.text != text) == ["5 alone", "9223372036854775806 alone", "None alone"]
    assert {r.doc_id for r in kept if r.text == text} <= {2**63 - 1, -(2**63)}
