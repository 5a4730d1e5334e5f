"""Daily rules: the same whether all baskets come at once or in several runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from basketlab.operators.daily_rules import DailyRules
from basketlab.plans import basket_queries, basket_sql
from oracle import assert_same_rows


def test_continued_runs_give_the_rules_of_a_single_one(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    baskets = basket_queries.baskets(spark, data_dir).cache()
    daily = DailyRules(spark, scratch_dir)
    # The second run begins in the middle of a day and repeats earlier baskets.
    noon = [dt.datetime(2026, 2, 10, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)]
    daily.add(baskets.filter(F.col("received_at") < noon[0]))
    first = daily.rules().count()
    daily.add(baskets.filter(F.col("received_at") < noon[1]))
    daily.add(baskets.limit(0))
    # A later run, in a session that knows nothing but the folder.
    daily = DailyRules(spark, scratch_dir)
    daily.add(baskets)
    assert assert_same_rows(daily.rules(), data_dir, basket_sql.DAILY_RULES_SQL) > first > 0


def test_earlier_baskets_are_read_only_for_sets_never_counted(spark, scratch_dir, monkeypatch):
    def baskets(first, n, items):
        at = dt.datetime(2026, 1, 1 + first // 100, 9, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(first + i, at, items) for i in range(n)], "basket_id long, received_at timestamp, items array<string>")

    counted = []
    count = DailyRules._count
    monkeypatch.setattr(DailyRules, "_count", staticmethod(lambda sets, rows: (counted.append((sets.count(), rows.count())), count(sets, rows))[1]))
    daily = DailyRules(spark, scratch_dir, at_least=1)
    assert daily.rules().count() == 0
    daily.add(baskets(0, 30, ["a", "b"]))
    counted.clear()
    daily.add(baskets(100, 10, ["a", "b"]))
    assert counted == [(1, 10)]
    daily.add(baskets(200, 40, ["a", "c"]))
    assert counted[2:] == [(2, 80)]  # a-c and b-c are new, so all baskets are read for them
    rules = {(r.received_date.day, *r.antecedent, r.consequent): r.confidence for r in daily.rules().collect()}
    assert rules == {(1, "a", "b"): 1, (1, "b", "a"): 1, (2, "a", "b"): 1, (2, "b", "a"): 1, (3, "b", "a"): 1, (3, "c", "a"): 1}


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    at = dt.datetime(2026, 1, 1, 9, tzinfo=dt.timezone.utc)
    rows = [spark.createDataFrame([(i, at, ["a"])], "basket_id long, received_at timestamp, items array<string>") for i in (1, None)]
    daily = DailyRules(spark, scratch_dir, at_least=1)
    for batch in (0, 0, 1, 1, 0):
        daily.add(rows[batch], batch)
    assert {tuple(r["items"]): r["n"] for r in daily._counts().collect()} == {(): 2, ("a",): 2}
