"""Erasing members from stored tables, and examples of members and items without a group."""

import os

from orderlens import jobs
from orderlens.plans import recommender
from tests.fixtures import golden_lines, normalized


def stored_rows(spark, folder, name):
    return sorted(map(str, (r.asDict() for r in spark.read.parquet(os.path.join(folder, name)).collect())))


def test_examples_of_unmatched_members_and_items(spark, sf0001):
    t = jobs.load(spark, sf0001)[1]
    usual = {(r.user_id, r.menu_id): (r.label, r.user_vec) for r in jobs.training_examples(spark, sf0001).collect()}
    data = recommender.recommender_data(t, keep_unmatched=True)
    rows = jobs.training_examples_keep_unmatched(spark, sf0001).collect()
    wide = {(r.user_id, r.menu_id): (r.label, r.user_vec) for r in rows}
    assert len(rows) == len(wide) > len(usual)
    assert {pair: wide[pair] for pair in usual} == usual

    users = {r.user_id: r for r in t.users.collect()}
    brands = {r.menu_id: r.brand for r in t.items.collect()}
    known = {(r.user_id, r.menu_id) for r in t.lines.where("quantity IS NOT NULL").collect() if r.menu_id in brands}
    assert wide.keys() == known
    begin = 2
    end = begin + len(data.vocabulary["brand"])
    for r in rows:
        user, brand = users[r.user_id], brands[r.menu_id]
        assert r.user_vec[0] == (-1 if user.user_tier_level is None else user.tier_rank)
        assert r.user_vec[3] == {"M": 1, "F": 0}.get(user.user_gender)
        assert sum(r.item_vec[begin:end]) == (brand is not None)
