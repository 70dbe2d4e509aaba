"""Estimates within their error bounds and models that learn, over the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.plans.base import workspace


def test_distinct_estimates_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact = workspace(spark, folder).action_fact()
    exact = dict(fact.groupBy("product_id").agg(F.count_distinct("user_id")).collect())
    est = dict(jobs.approx_distinct_users_per_product(spark, folder).collect())
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15


def test_purchase_count_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = sorted(r.counts for r in jobs.purchase_count(spark, folder).collect())
    n = len(counts)
    for row in jobs.approx_purchase_count_quantiles(spark, folder).collect():
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == row.counts]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_products_threshold(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact = workspace(spark, folder).action_fact()
    total = fact.count()
    exact = dict(fact.groupBy("product_id").count().collect())
    got = dict(jobs.approx_top_products(spark, folder).collect())
    assert {k for k, v in exact.items() if v >= 0.001 * total} <= set(got)
    assert all(exact[k] >= 0.0005 * total and abs(v - exact[k]) <= 0.0002 * total for k, v in got.items())


def test_recommendations_are_unseen_and_ten_at_most(spark, data_root):
    folder = f"{data_root}/sf0.01"
    recs = jobs.action_score_recommendations(spark, folder)
    seen = workspace(spark, folder).action_fact().select("user_id", "product_id").distinct()
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").count().filter(F.col("count") > 10).count() == 0
    assert recs.count() > 0


def test_segments_follow_score_shares(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r.user_id: r for r in jobs.user_segments(spark, folder).collect()}
    scores = {}
    for r in workspace(spark, folder).action_fact().groupBy("user_id", "product_type").agg(F.sum("action_score")).collect():
        scores.setdefault(r[0], {})[r[1]] = r[2] or 0
    assert set(found) == set(scores) and {r.segment for r in found.values()} <= set(range(6))
    for user, row in found.items():
        total = sum(scores[user].values())
        assert row.leading_share == pytest.approx(max(scores[user].values()) / total if total else 0)
        assert total == 0 or scores[user][row.leading_category] == max(scores[user].values())


def test_cold_start_covers_exactly_the_users_without_actions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ws = workspace(spark, folder)
    found = jobs.cold_start_persona_model(spark, folder).collect()
    idle = ws.canonical_users().join(ws.action_fact(), "user_id", "left_anti")
    assert sorted(r.user_id for r in found) == sorted(r.user_id for r in idle.collect())
    assert {r.predicted_user_type for r in found} <= {persona for _, _, persona in ws.rules.categories}
