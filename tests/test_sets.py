"""Line parsing, set helpers, exact rounding and UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlab.functions import exact_ratio, is_subset, item_set, leave_one_out, round_half_up_ratio, set_key, utc_date
from brute import round_half_up


def test_item_set_splits_on_single_spaces_only(spark):
    rows = [
        (1, "b a b"),
        (2, "  a   b "),
        (3, None),
        (4, "   "),
        (5, ""),
        (6, "a\tb c d"),
        (7, "B b é é"),
    ]
    df = spark.createDataFrame(rows, "id int, line string")
    got = {r.id: r.items for r in df.select("id", item_set("line").alias("items")).collect()}
    assert got[1] == ["a", "b"]
    assert got[2] == ["a", "b"]
    assert got[3] == [] and got[4] == [] and got[5] == []
    assert got[6] == ["a\tb", "c d"]
    # Code-point order, case and Unicode forms kept apart.
    assert got[7] == sorted(["B", "b", "é", "é"])


def test_subset_leave_one_out_and_key(spark):
    df = spark.createDataFrame([(["a", "b"], ["a", "b", "c"]), (["a", "d"], ["a", "b"]), ([], [])], "s array<string>, t array<string>")
    got = df.select(
        is_subset("s", "t").alias("sub"), leave_one_out("t", F.lit("b")).alias("loo"), set_key("s").alias("k")
    ).collect()
    assert [r.sub for r in got] == [True, False, True]
    assert got[0].loo == ["a", "c"]
    assert [r.k for r in got] == ["a b", "a d", ""]


def test_round_half_up_is_exact_at_half_cent_boundaries(spark):
    cases = [(f, g) for g in range(1, 201) for f in range(0, g + 1)]
    df = spark.createDataFrame(cases + [(3, 0), (None, 5)], "f long, g long")
    got = df.select("f", "g", round_half_up_ratio("f", "g").alias("r")).collect()
    for r in got:
        if r.g == 0 or r.f is None:
            assert r.r is None
        else:
            assert r.r == round_half_up(r.f, r.g), (r.f, r.g, r.r)
    # 0.125 and 0.645 sit exactly on a half cent.
    assert round_half_up(1, 8) == 0.13 and round_half_up(129, 200) == 0.65


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_exact_ratio_tells_fractions_apart_that_doubles_do_not(spark):
    n = 10**11
    rows = [(n - 1, n), (n - 2, n - 1), (1, 3), (2, 6), (5, 5)]
    assert float(rows[0][0] / rows[0][1]) == float(rows[1][0] / rows[1][1])
    got = [r[0] for r in spark.createDataFrame(rows, "a long, b long").select(exact_ratio("a", "b")).collect()]
    assert got[0] > got[1]
    assert got[2] == got[3] == [333333] * 4
    assert got[4] > got[0]
