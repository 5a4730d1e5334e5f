"""Purchase sequences against a search through each member's baskets."""

from __future__ import annotations

import datetime as dt
import math
import random

from basketlab.operators import sequences
from basketlab.operators.sequences import purchase_sequences
from basketlab.runtime import saved_table

SCHEMA = "member_id long, checkout_at timestamp, items array<string>"
GAP = dt.timedelta(days=30)


def _brute(rows, support):
    """All frequent sequences by growing each from every basket that can end it."""
    by_member = {}
    for member, at, items in rows:
        if member is not None and at is not None:
            by_member.setdefault(member, []).append((at, items))
    least = max(1, math.ceil(support * len(by_member)))
    found, level = {}, [()]
    while level:
        counts = {}
        for baskets in by_member.values():
            for sequence in level:
                ends = {None}
                for item in sequence:
                    ends = {t for t, items in baskets if item in items and any(e is None or e < t <= e + GAP for e in ends)}
                following = {i for t, items in baskets for i in items if any(e is None or e < t <= e + GAP for e in ends)}
                for item in following:
                    counts[(*sequence, item)] = counts.get((*sequence, item), 0) + 1
        level = [s for s, n in counts.items() if n >= least]
        found |= {s: counts[s] for s in level if len(s) >= 3}
    return found


def test_sequences_match_a_search_of_each_member(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for member in range(30):
        for _ in range(rng.randint(1, 12)):
            # Whole days, so that some gaps are exactly as long as allowed.
            at = start + dt.timedelta(days=rng.choice([0, 10, 29, 30, 31, 59, 60, 61, 90, 120]))
            rows.append((member, at, rng.sample(["a", "b", "c", "d"], rng.randint(0, 3))))
    rows += [(None, start, ["a"]), (3, None, ["a"]), (99, start, [])]
    baskets = spark.createDataFrame(rows, SCHEMA)
    for support in (0.05, 0.2):
        expected = _brute(rows, support)
        assert expected
        assert {tuple(r["items"]): r["members"] for r in purchase_sequences(baskets, support).collect()} == expected
    assert purchase_sequences(baskets.limit(0), 0.2).count() == 0


def test_what_is_saved_grows_with_baskets_not_with_sequences(spark, monkeypatch):
    saved = []

    def save(df, name):
        table = saved_table(df, name)
        saved.append(table.count())
        return table

    monkeypatch.setattr(sequences, "saved_table", save)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(member, start + dt.timedelta(days=10 * trip), ["a", "b", "c"]) for member in range(200) for trip in range(4)]
    found = purchase_sequences(spark.createDataFrame(rows, SCHEMA), 0.5).collect()
    assert len(found) == 3**3 + 3**4
    assert all(row["members"] == 200 for row in found)
    assert sum(saved) < 2 * len(rows)


def test_members_count_once_whatever_the_batches_and_parts(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_AT_ONCE", 2)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
        rows = [(member, start + dt.timedelta(days=16 * trip), ["a" if (trip + member) % 3 else "b"]) for member in range(5) for trip in range(8)]
        found = purchase_sequences(spark.createDataFrame(rows, SCHEMA), 0.9).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {tuple(row["items"]): row["members"] for row in found} == _brute(rows, 0.9)
