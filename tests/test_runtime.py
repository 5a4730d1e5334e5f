"""Intermediate tables last as long as results need them."""

from __future__ import annotations

from basketlab.runtime import passing_table, path_exists, release_after, saved_table


def test_saved_tables_go_once_results_are_written(spark):
    kept = saved_table(spark.range(3), "kept")
    with release_after():
        gone = saved_table(spark.range(4), "gone")
        assert gone.count() == 4
    assert [path_exists(spark, df.inputFiles()[0]) for df in (kept, gone)] == [True, False]
    assert kept.count() == 3

def test_passing_tables_go_with_their_block_and_leave_others(spark):
    with passing_table(spark.range(4), "gone") as gone:
        place = gone.inputFiles()[0]
        kept = saved_table(gone.where("id > 0"), "kept")
    assert not path_exists(spark, place)
    assert kept.count() == 3
