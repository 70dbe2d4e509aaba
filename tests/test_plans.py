"""Physical plans: no Python outside card extraction, pushdown, no single task over user rows."""

from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.plans import tags, words
from tagloom.plans.base import Workspace


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tags_run_without_python_and_push_filters(spark, data_root):
    ws = Workspace(spark, f"{data_root}/sf0.001")
    ws.judged_cards()
    fact = ws.action_fact(stage=False)
    for df in (tags.tag_user_type(fact), tags.tag_user_consumption(fact), tags.tag_user_time(fact)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "MapInPandas" not in text and "ArrowEvalPython" not in text
    purchases = plan_text(fact.filter(F.col("action") == "购买"))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,购买)" in purchases


def test_segmentation_shuffles_no_titles(spark, data_root):
    ws = Workspace(spark, f"{data_root}/sf0.001")
    text = plan_text(words.segmented_titles(ws.catalog(), ws.raw.seg_dict))
    assert "ArrowEvalPython" in text and "Exchange" not in text


def test_tags_of_a_profile_read_the_log_once(spark, data_root):
    ws = Workspace(spark, f"{data_root}/sf0.001")
    activity = ws.activity()
    for df in (tags.personas_of(activity), tags.tiers_of(activity), tags.times_of(activity)):
        assert "action_log" not in plan_text(df)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    first = sorted(tuple(r) for r in jobs.profile_publish(spark, folder).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        ws = Workspace(spark, folder)
        again = sorted(tuple(r) for r in tags.all_tags(ws.action_fact(stage=False)).collect())
        users = sorted(tuple(r) for r in ws.users().select("user_id", "product_type_list").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == again
    assert users == sorted(tuple(r) for r in Workspace(spark, folder).users()
                           .select("user_id", "product_type_list").collect())
