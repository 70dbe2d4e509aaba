"""Tag rules on action facts built here."""

from pyspark.sql import functions as F

from tagloom.plans import actions, tags
from tagloom.schemas import ACTION_INFO


def fact(spark, rows):
    cols = ["user_id", "user_type", "action", "action_score", "action_range"]
    df = spark.createDataFrame(rows, "user_id long, user_type string, action string, action_score int, action_range string")
    full = [F.col(c) if c in cols else F.lit(None).cast(f.dataType) .alias(c) for c, f in
            ((f.name, f) for f in ACTION_INFO.fields)]
    return df.select(*full)


def test_top_three_personas_break_ties_by_name(spark):
    rows = [(1, "a", "购买", 5, None), (1, "a", "推荐", 4, None), (1, "b", "购买", 5, None),
            (1, "c", "购买", 5, None), (1, "d", "购买", 5, None), (2, "z", "x", None, None), (2, "y", "浏览", 1, None)]
    got = sorted(tuple(r) for r in tags.tag_user_type(fact(spark, rows)).collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (2, "y"), (2, "z")]


def test_consumption_tiers_by_count_then_id(spark):
    rows = [(u, "p", "购买", 5, None) for u in range(1, 11) for _ in range(11 - u)]
    rows += [(50, "p", "浏览", 1, None)]
    got = dict(tags.tag_user_consumption(fact(spark, rows)).collect())
    assert got[1] == "鲸鱼" and got[2] == got[3] == "海豚" and got[4] == got[5] == "虾米"
    assert all(got[u] == "普通" for u in range(6, 11)) and 50 not in got
    assert tags.tag_user_consumption(fact(spark, [(1, "p", "浏览", 1, None)])).count() == 0


def test_visiting_time_ties_go_to_smallest_bucket(spark):
    rows = [(1, "p", "浏览", 1, "00~08时"), (1, "p", "浏览", 1, "13-20时"),
            (2, "p", "浏览", 1, None), (2, "p", "浏览", 1, "20-23时"),
            (3, "p", "浏览", 1, None), (3, "p", "浏览", 1, None), (3, "p", "浏览", 1, "08~13时")]
    got = dict(tags.tag_user_time(fact(spark, rows)).collect())
    assert got == {1: "凌晨访客", 2: "晚上访客", 3: "晚上访客"}


def test_product_listed_twice_gives_one_action(spark):
    log = spark.createDataFrame([(1, 7, "p1", "浏览", None, None), (1, 7, "p1", "浏览", None, None)],
                                "log_id long, user_id long, product_id string, action string, ts timestamp_ntz, recv_ts timestamp_ntz")
    users = spark.createDataFrame([(7, "n", 30, "男", 6000)], "user_id long, user_name string, user_age int, user_gender string, user_wage int")
    catalog = spark.createDataFrame([("p1", "美食", "饮食男女"), ("p1", "影视", "影视星迷"), ("p1", "美食", "饮食男女")],
                                    "product_id string, product_type string, user_type string")
    from tagloom.plans.catalog import product_lookup
    out = actions.enrich(actions.action_log_dedup(log), users, product_lookup(catalog)).collect()
    # The least category in code-point order: 影视 (U+5F71) before 美食 (U+7F8E).
    assert len(out) == 1 and out[0].product_type == "影视" and out[0].action_range is None
