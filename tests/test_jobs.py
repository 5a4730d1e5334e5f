"""The end-to-end jobs: what they write, report, replace and refuse to replace."""

from __future__ import annotations

import os

import pytest

from basketlab.plans import jobs
from brute import frequent_itemsets, leave_one_out_rules, top1

BASKETS = ["a b c", "b  a", "", "a b d", "c a b", " ", "d", "a\tb c", "b a a"]
PROFILES = ["a", "", "b x", "a b", "a", "zz"]


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def _tokens(line):
    return sorted({t for t in line.split(" ") if t})


def test_text_job_reads_and_replaces_text_files(spark, scratch_dir):
    baskets, profiles, patterns, results = (os.path.join(scratch_dir, n) for n in ("b.txt", "p.txt", "patterns", "results"))
    for path, lines in ((baskets, BASKETS), (profiles, PROFILES)):
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    for path in (patterns, results):
        spark.createDataFrame([("old",)], "value string").write.text(path)
    done = jobs.text_recommend_job(spark, baskets, profiles, patterns, results)

    want = frequent_itemsets([_tokens(line) for line in BASKETS], 2)  # ceil(0.2 * 9)
    rules = [r for r in leave_one_out_rules(want) if r[2] >= 0.6]
    best = top1(dict(enumerate(map(_tokens, PROFILES))), rules, "0")
    assert {r.profile_id: (r.item, r.score) for r in done.recommendations.collect()} == best
    assert (done.n_baskets, done.n_patterns, done.n_rules) == (9, len(want), len(rules))
    assert _lines(spark, results) == [best[i][0] for i in range(len(PROFILES))]
    assert _lines(spark, patterns) == [line for _, line in sorted((n, " ".join(items)) for items, n in want.items())]


def test_level_wise_job_refuses_existing_output(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    inputs = [f"{data}/basket_lines.parquet", f"{data}/profile_lines.parquet"]
    patterns, results = os.path.join(scratch_dir, "patterns"), os.path.join(scratch_dir, "results")
    spark.createDataFrame([("old",)], "value string").write.text(results)
    with pytest.raises(FileExistsError):
        jobs.apriori_recommend_job(spark, *inputs, patterns, results)
    assert not os.path.exists(patterns)
    assert _lines(spark, results) == ["old"]
