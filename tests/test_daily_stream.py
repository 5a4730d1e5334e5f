"""Daily item counts: the same table in one batch, in several, and after a restart."""

from __future__ import annotations

import datetime as dt

from basketlab.streaming.jobs import _drain
from basketlab.streaming.streams import start_daily_item_counts

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 5, 12)
# (basket_id, store_id, checkout_at, received_at, line)
FIRST = [(1, 1, START, START, "a b"), (2, 1, START + 9 * DAY, START + 9 * DAY, "a"), (1, 1, START, START + DAY, "a b")]
SECOND = [
    (3, 2, START, START + 2 * DAY, "a"),  # on time, though read after a much later checkout
    (4, 2, START, START + 3 * DAY, "a"),  # too late
    (5, 2, None, START, "a"),
    (1, 1, START, START + DAY, "a b"),
]


def counts(spark, scratch, name, batches):
    source = f"{scratch}/{name}"
    for rows in batches:
        frame = spark.createDataFrame(rows, "basket_id long, store_id long, checkout_at timestamp, received_at timestamp, line string")
        frame.coalesce(1).write.mode("append").parquet(source)
        _drain(start_daily_item_counts(spark, source, f"{source}-rows", f"{source}-table", f"{source}-checkpoint"))
    return sorted(map(tuple, spark.read.parquet(f"{source}-table").select("checkout_date", "item", "n_baskets").collect()))


def test_batches_and_restarts_change_nothing(spark, scratch_dir):
    day = START.date()
    # The last date stays open, as its limit hasn't passed.
    assert counts(spark, scratch_dir, "once", [FIRST + SECOND]) == [(day, "a", 2), (day, "b", 1)]
    assert counts(spark, scratch_dir, "twice", [FIRST, SECOND]) == [(day, "a", 2), (day, "b", 1)]
    assert counts(spark, scratch_dir, "turned", [SECOND, FIRST]) == [(day, "a", 2), (day, "b", 1)]
