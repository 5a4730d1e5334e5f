"""Streams that resume from their checkpoint, and exact text round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from basketlab.sources import text
from basketlab.streaming import streams
from brute import frequent_itemsets, itemset_counts, leave_one_out_rules

SCHEMA = "basket_id bigint, store_id int, checkout_at timestamp, received_at timestamp, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(basket_id: int, line: str | None):
    ts = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    return (basket_id, 1, ts, ts, line)


def test_item_counts_resume_and_count_each_basket_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "counts")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    first = [_row(1, "a b"), _row(2, "b c c"), _row(3, None), _row(4, "  a  ")]
    # Basket 2 is redelivered in the second batch; it must not count twice.
    second = [_row(2, "b c c"), _row(5, "c d"), _row(6, ""), _row(7, "a\tb")]
    _lines(spark, first).coalesce(1).write.parquet(os.path.join(source, "part=1"))
    streams.start_item_counts(spark, f"{source}/*", table, checkpoint).awaitTermination()
    after_first = {r.item: r.freq for r in spark.read.parquet(table).collect()}
    assert after_first == {"a": 2, "b": 2, "c": 1}

    _lines(spark, second).coalesce(1).write.parquet(os.path.join(source, "part=2"))
    streams.start_item_counts(spark, f"{source}/*", table, checkpoint).awaitTermination()
    got = {r.item: r.freq for r in spark.read.parquet(table).collect()}
    unique = {b: line for b, *_, line in first + second}
    want = Counter(i for line in unique.values() for i in set((line or "").split(" ")) if i)
    assert got == dict(want)


def test_rules_and_itemset_counts_resume_and_cover_all_baskets(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    sets = spark.createDataFrame([(["a", "b"],), (["c"],), (["never"],)], "items array<string>")
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    batches = [
        [_row(1, "a b"), _row(2, "b c c"), _row(3, None), _row(4, " a b ")],
        [_row(2, "b c c"), _row(5, "c b"), _row(6, "a b c"), _row(7, "a")],
    ]
    seen = {}
    for i, batch in enumerate(batches):
        _lines(spark, batch).coalesce(1).write.parquet(os.path.join(source, f"part={i}"))
        rules, counts = os.path.join(scratch_dir, "rules"), os.path.join(scratch_dir, "counts")
        streams.start_association_rules(
            spark, f"{source}/*", f"{rules}-rows", rules, f"{rules}-checkpoint"
        ).awaitTermination()
        streams.start_itemset_support(
            spark, f"{source}/*", sets, f"{counts}-rows", counts, f"{counts}-checkpoint"
        ).awaitTermination()
        seen |= {b: sorted({t for t in (line or "").split(" ") if t}) for b, *_, line in batch}
        min_count = -(-len(seen) // 5)
        want = [r for r in leave_one_out_rules(frequent_itemsets(list(seen.values()), min_count)) if r[2] >= 0.6]
        got = [(tuple(r.antecedent), r.consequent, r.confidence) for r in spark.read.parquet(rules).collect()]
        assert sorted(got) == sorted(want)
        every = itemset_counts(list(seen.values()))
        got = {tuple(r.items): r.freq for r in spark.read.parquet(counts).collect()}
        assert got == {s: every[s] for s in [("a", "b"), ("c",), ("never",)]}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held


def test_ingest_appends_each_basket_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "baskets")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _lines(spark, [_row(1, "x"), _row(1, "x"), _row(2, "y z")]).write.parquet(os.path.join(source, "b=1"))
    streams.start_basket_ingest(spark, f"{source}/*", table, checkpoint).awaitTermination()
    _lines(spark, [_row(2, "y z"), _row(3, "z")]).write.parquet(os.path.join(source, "b=2"))
    streams.start_basket_ingest(spark, f"{source}/*", table, checkpoint).awaitTermination()
    got = sorted((r.basket_id, tuple(r.items)) for r in spark.read.parquet(table).collect())
    assert got == [(1, ("x",)), (2, ("y", "z")), (3, ("z",))]


def test_numbered_lines_follow_file_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    files = {
        "part-0.txt": ["a b", "", "b  a", "c"],
        "part-1.txt": ["d", "   ", "a"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted((r.line_no, r.line) for r in text.read_numbered_lines(spark, folder).collect())
    want = list(enumerate(files["part-0.txt"] + files["part-1.txt"]))
    assert got == want
    profiles = {r.profile_id: r.items for r in text.read_profile_text(spark, folder).collect()}
    assert profiles[1] == [] and profiles[2] == ["a", "b"] and len(profiles) == 7


def test_patterns_and_recommendations_round_trip(spark, scratch_dir):
    itemsets = spark.createDataFrame(
        [(["a", "b"], 5), (["c"], 9), (["a"], 5), (["b", "c", "d"], 2)], "items array<string>, freq long"
    )
    path = os.path.join(scratch_dir, "patterns")
    text.write_patterns(itemsets, path)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["b c d", "a", "a b", "c"]
    back = sorted(tuple(r.items) for r in text.read_pattern_text(spark, path).collect())
    assert back == [("a",), ("a", "b"), ("b", "c", "d"), ("c",)]
    listed = [r.line for r in text.pattern_lines(itemsets).orderBy("line_no").collect()]
    assert listed == ["b c d", "a", "a b", "c"]

    recs = spark.range(0, 50).select(F.col("id").alias("profile_id"), (F.col("id") % 7).cast("string").alias("item"))
    out = os.path.join(scratch_dir, "recs")
    text.write_recommendations(recs.repartition(5), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == [str(i % 7) for i in range(50)]
