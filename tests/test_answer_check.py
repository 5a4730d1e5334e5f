"""The accuracy job checks its sample answers before it uses them."""

from __future__ import annotations

import logging
import os

from basketlab.plans import basket_queries, basket_sql
from oracle import duckdb_rows


def test_faults_in_the_answers_are_counted_and_logged(spark, data_root, caplog):
    data_dir = os.path.join(data_root, "odd")
    _, faults = duckdb_rows(data_dir, basket_sql.ANSWER_QUALITY_SQL)
    assert len(faults) == 4 and any(n for _, n in faults)
    with caplog.at_level(logging.INFO, logger="basketlab"):
        basket_queries.recommendation_accuracy(spark, data_dir)
    checked = [r.getMessage() for r in caplog.records if "faults in the sample answers" in r.getMessage()]
    assert len(checked) == 1
    for fault, n in faults:
        assert f"{fault}={n}" in checked[0]
