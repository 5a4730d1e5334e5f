"""Several items per profile from saved patterns, against the single best one."""

from __future__ import annotations

import os

from basketlab.plans import basket_queries


def test_the_first_of_several_items_is_the_single_recommendation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ranked = basket_queries.recommend_topn_saved_patterns(spark, data_dir)
    assert ranked.columns == ["profile_id", "rank", "item", "score"]
    rows = ranked.collect()
    best = {r.profile_id: (r.item, r.score) for r in basket_queries.recommend_from_saved_patterns(spark, data_dir).collect() if r.item}
    assert {r.profile_id: (r.item, r.score) for r in rows if r["rank"] == 1} == best
    assert {r["rank"] for r in rows} == {1, 2, 3}
    assert len({(r.profile_id, r.item) for r in rows}) == len(rows)
