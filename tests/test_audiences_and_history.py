"""Laws of audiences, campaign groups, tag history and purchase propensity."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.plans import history, propensity
from tagloom.plans.base import workspace


def test_naming_a_further_tag_never_makes_an_audience_larger(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = {tuple(r)[:3]: r.users for r in jobs.audience_sizes(spark, folder).collect()}
    assert sizes[None, None, None] == workspace(spark, folder).users().select("user_id").distinct().count()
    for tags, users in sizes.items():
        for i in range(3):
            assert users <= sizes[(*tags[:i], None, *tags[i + 1:])]


def test_campaign_groups_are_alike_exact_and_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = list(map(tuple, jobs.campaign_groups(spark, folder).collect()))
    strata = defaultdict(Counter)
    for _, *tags, group in rows:
        strata[tuple(tags)][group] += 1
    for groups in strata.values():
        assert groups["control"] in (groups.total() // 10, -(-groups.total() // 10))
    assert sum(g["control"] for g in strata.values()) == (len(rows) + 5) // 10
    assert sorted(map(str, rows)) == sorted(str(tuple(r)) for r in jobs.campaign_groups(spark, folder).collect())
    other = {r.user_id for r in jobs.campaign_groups(spark, folder, seed=1).filter("campaign_group = 'control'").collect()}
    assert len(other & {r[0] for r in rows if r[-1] == "control"}) < len(other) / 2


def test_history_closes_and_reopens_tags(spark, tmp_path):
    days = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    held = [{(1, "a"), (2, "b")}, {(2, "b")}, {(1, "a"), (2, "b")}, {(1, "a")}]
    previous = None
    for day, tags in zip(days, held):
        df = spark.createDataFrame([(u, "kind", t) for u, t in sorted(tags)], "user_id long, tag_kind string, tag string")
        for _ in range(2):  # a repeated computation changes nothing
            found = history.extend_history(str(tmp_path), df, day, previous)
        previous = day
    assert sorted((r.user_id, r.tag, r.valid_from.month, r.valid_to and r.valid_to.month) for r in found.collect()) == [
        (1, "a", 1, 2), (1, "a", 3, None), (2, "b", 1, 4)]
    assert history.month_starts(dt.date(2023, 11, 1), dt.date(2024, 1, 1)) == [
        dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def test_history_gives_the_profile_of_every_month(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.profile_tag_history(spark, folder).collect()
    ws = workspace(spark, folder)
    from tagloom.plans import tags as TG
    for cutoff in (dt.date(2024, 5, 1), dt.date(2025, 1, 1)):
        log = ws.raw.action_log.filter(F.col("recv_ts") < F.lit(cutoff))
        expected = sorted(tuple(r) for r in TG.all_tags(ws.action_fact_of(log), ws.rules).collect())
        assert expected == sorted((r.user_id, r.tag_kind, r.tag) for r in rows
                                  if r.valid_from <= cutoff and (r.valid_to is None or r.valid_to > cutoff))


@pytest.mark.parametrize("month", ["2024-07", "2024-08"])
def test_purchase_propensity_orders_users_and_is_calibrated(spark, data_root, month):
    folder = f"{data_root}/sf0.01"
    found = {r.user_id: r.purchase_probability for r in jobs.purchase_propensity_model(spark, folder, month).collect()}
    fact = workspace(spark, folder).action_fact(stage=False)
    seen = {r[0] for r in fact.filter(F.col("action_time") < month).select("user_id").distinct().collect()}
    assert set(found) == seen and all(0 <= p <= 1 for p in found.values())
    bought = {r[0] for r in fact.filter((F.substring("action_time", 1, 7) == month) & (F.col("action") == "购买"))
              .select("user_id").distinct().collect()}
    yes, no = [p for u, p in found.items() if u in bought], [p for u, p in found.items() if u not in bought]
    assert min(len(yes), len(no)) >= 100
    ordered = sum((p > q) + (p == q) / 2 for p in yes for q in no) / len(yes) / len(no)
    assert ordered >= 0.8
    assert abs(sum(found.values()) / len(found) - len(yes) / len(found)) <= 0.1


def test_propensity_without_a_history(spark):
    monthly = spark.createDataFrame([(1, 100, 1, 2, 3, 1)], "user_id long, month int, purchases long, actions long, score long, days long")
    assert propensity.fit(monthly, 101) is None
    assert [tuple(r) for r in propensity.predict(None, monthly, 101).collect()] == [(1, 0.5)]
