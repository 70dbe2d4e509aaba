"""Laws of the queries without reference SQL, checked on the real tables."""

import collections

from pyspark.sql import functions as F

from tagloom import jobs
from tagloom.functions import users as U
from tagloom.operators.sampling import group_share_tenths
from tagloom.plans.base import workspace


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_loses_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{folder}/shop_users.parquet")
    assert bag(jobs.csv_round_trip(spark, folder)) == bag(raw)


def test_csv_scan_inferred_types_and_values(spark, data_root):
    folder = f"{data_root}/sf0.01"
    back = jobs.csv_scan_inferred(spark, folder)
    assert dict(back.dtypes) == {"product_id": "bigint", "product_name": "string", "product_price": "double",
                                 "product_type": "string", "user_type": "string"}
    catalog = workspace(spark, folder).catalog().select(
        F.col("product_id").cast("long"), F.when(F.col("product_name") != "", F.col("product_name")),
        "product_price", "product_type", "user_type")
    assert bag(back) == bag(catalog)


def test_category_list_codec_round_trip(spark, data_root):
    rows = jobs.category_list_codec(spark, f"{data_root}/odd").collect()
    assert rows
    for r in rows:
        assert r.encoded == "[" + ", ".join(f"'{x}'" for x in r.product_type_list) + "]"
        if r.product_type_list:
            assert r.decoded == r.product_type_list


def test_interest_candidates_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ws = workspace(spark, folder)
    cands = jobs.interest_product_candidates(spark, folder)
    users = ws.users()
    per_user = users.select("user_id", "user_age", "user_gender", "user_wage").distinct()
    checked = cands.join(per_user, "user_id").withColumn(
        "ok", U.eligible_for(F.col("product_type"), F.col("user_age"), F.col("user_gender"), F.col("user_wage")))
    assert checked.filter(~F.col("ok")).count() == 0
    cats = cands.groupBy("user_id").agg(F.count_distinct("product_type").alias("n")).collect()
    assert max(r.n for r in cats) <= 4
    old = checked.filter(F.col("user_age") >= 50).select("product_type").distinct().collect()
    assert {r.product_type for r in old} <= {"美食", "退休礼物", "影视"}
    # Multiplicity: user rows times catalogue rows of the category.
    user_rows = users.select("user_id", F.explode("product_type_list").alias("product_type")) \
        .groupBy("user_id", "product_type").count().withColumnRenamed("count", "u")
    cat_rows = ws.catalog().groupBy("product_type", "product_id", "product_price").count().withColumnRenamed("count", "c")
    expected = user_rows.join(cat_rows, "product_type").select(
        "user_id", "product_type", "product_id", "product_price", (F.col("u") * F.col("c")).alias("n"))
    got = cands.groupBy("user_id", "product_type", "product_id", "product_price").count()
    diff = expected.join(got, ["user_id", "product_type", "product_id", "product_price"], "full") \
        .filter(~F.col("n").eqNullSafe(F.col("count")))
    assert diff.count() == 0


def test_candidate_sample_sizes_and_subset(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cands = jobs.interest_product_candidates(spark, folder)
    kept = jobs.candidate_sample(spark, folder)
    sizes = cands.groupBy("user_id", "product_type").count().withColumn(
        "k", group_share_tenths(42, [F.col("user_id"), F.col("product_type")]))
    got = dict(((r.user_id, r.product_type), r["count"]) for r in kept.groupBy("user_id", "product_type").count().collect())
    for r in sizes.collect():
        assert got.get((r.user_id, r.product_type), 0) == round(r.k / 10.0 * r["count"])
    assert not (bag(kept) - bag(cands))


def test_tag_change_report_matches_tags(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = jobs.tag_change_report(spark, folder).collect()
    current = collections.defaultdict(set)
    for r in jobs.profile_publish(spark, folder).collect():
        current[(r.user_id, r.tag_kind)].add(r.tag)
    assert report
    for r in report:
        assert r.before_tags != r.after_tags
        assert r.after_tags == sorted(current.get((r.user_id, r.tag_kind), set()))


def test_daily_and_word_estimates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{folder}/action_log.parquet").filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    exact = dict(log.groupBy(F.to_date("ts")).agg(F.count_distinct("user_id")).collect())
    est = dict(jobs.approx_daily_active_users(spark, folder).collect())
    assert set(est) == set(exact)
    errors = [abs(est[d] - v) / v for d, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    words = workspace(spark, folder).product_words()
    exact_w = dict(words.groupBy("product_type").agg(F.count_distinct("product_word")).collect())
    est_w = dict(jobs.approx_distinct_words_per_category(spark, folder).collect())
    for k, v in exact_w.items():
        assert abs(est_w[k] - v) <= (0.05 * v if v >= 100 else 5)
