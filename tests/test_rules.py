"""Boundary cases of the bands, labels and parsers, on rows built here."""

from pyspark.sql import functions as F

from tagloom import jobs
from tagloom import rules as R
from tagloom.functions import actions as A
from tagloom.functions import codec, text
from tagloom.functions import users as U
from tagloom.plans.base import profile_rules


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_decimal_parsing(spark):
    df = one_col(spark, ["29.7", " 41 ", "x", "未知", "", None, "-1", "7,523", "7523.50", "-3.9"])
    got = [r[0] for r in df.select(U.parse_int_truncated(F.col("v"))).collect()]
    assert got == [29, 41, None, None, None, None, -1, None, 7523, -3]


def test_price_parsing(spark):
    df = one_col(spark, [" 12.5 ", "1,299", "暂无报价", "1,299.00", None, "59.90"])
    got = [r[0] for r in df.select(U.parse_decimal_double(F.col("v"))).collect()]
    assert got == [12.5, None, None, None, None, 59.9]


def test_age_bands_and_hours(spark):
    ages = [18, 19, 20, 24, 25, 26, 35, 36, 37, 45, 46, 47, 55, 56, -1, None]
    df = one_col(spark, ages, "v int")
    rows = df.select(U.age_band(F.col("v")).alias("b"), U.active_hours(F.col("v")).alias("h")).collect()
    bands = [r.b for r in rows]
    assert bands == ["青少年", "老年", "青年", "青年", "老年", "中青年", "中青年", "老年", "中年", "中年",
                     "老年", "中老年", "中老年", "老年", "青少年", None]
    hours = {a: (r.h.start, r.h.end) if r.h else None for a, r in zip(ages, rows)}
    assert hours[19] == (10, 19) and hours[20] == (10, 22) and hours[26] == (5, 23)
    assert hours[37] == (0, 23) and hours[47] == (10, 21) and hours[56] == (10, 19) and hours[None] is None


def test_wage_bands(spark):
    df = one_col(spark, [5199, 5200, 6500, 6501, 10000, 10001], "v int")
    got = [r[0] for r in df.select(U.wage_band(F.col("v"))).collect()]
    assert got == ["低收入人群", "普通收入人群", "普通收入人群", "中收入人群", "中收入人群", "高收入人群"]


def test_eligible_categories(spark):
    rows = [("女", 35, 6000), ("女", 36, 5999), ("男", 30, 6000), ("保密", 40, 5999), (None, 40, 5999),
            ("男", 50, 9000), ("女", 50, 3000)]
    df = spark.createDataFrame(rows, "g string, a int, w int")
    got = [r[0] for r in df.select(U.eligible_categories(F.col("a"), F.col("g"), F.col("w"))).collect()]
    five = ["时尚服装", "美食", "娱乐", "影视", "健身"]
    assert got[0] == ["时尚服装", "美食", "娱乐", "宝妈", "程序", "影视", "健身"]
    assert got[1] == five
    assert got[2] == ["时尚服装", "美食", "娱乐", "程序", "影视", "健身"]
    assert got[3] == ["时尚服装", "美食", "娱乐", "宝妈", "影视", "健身"]
    assert got[4] == got[3]
    assert got[5] == got[6] == ["美食", "退休礼物", "影视"]


def test_action_score_bucket_and_time(spark):
    df = spark.createDataFrame(
        [("浏览", "2024-01-02 08:59:59"), ("收藏", "2024-01-02 09:00:00"), ("分享", "2024-01-02 13:59:00"),
         ("推荐", "2024-01-02 14:00:00"), ("购买", "2024-01-02 20:59:00"), (" 购买", "2024-01-02 21:00:00"),
         ("view", None)], "a string, t string").withColumn("ts", F.col("t").cast("timestamp_ntz"))
    rows = df.select(A.action_score(F.col("a")).alias("s"), A.hour_bucket(F.col("ts")).alias("b"),
                     A.action_time_text(F.col("ts")).alias("f")).collect()
    assert [r.s for r in rows] == [1, 2, 3, 4, 5, None, None]
    assert [r.b for r in rows] == ["00~08时", "08~13时", "08~13时", "13-20时", "13-20时", "20-23时", None]
    assert rows[0].f == "2024-01-02 08:59" and rows[6].f is None


def test_visitor_labels(spark):
    df = one_col(spark, ["00~08时", "08~13时", "13-20时", "20-23时", None, "other"])
    got = [r[0] for r in df.select(A.visitor_label(F.col("v"))).collect()]
    assert got == ["凌晨访客", "上午访客", "下午访客", "晚上访客", "晚上访客", "晚上访客"]


def test_tier_label_counts(spark):
    # Whale / dolphin / shrimp / ordinary counts for N purchasers.
    expected = {1: (0, 0, 0, 1), 2: (0, 0, 1, 1), 4: (0, 1, 1, 2), 10: (1, 2, 2, 5), 15: (1, 3, 3, 8)}
    for n, counts in expected.items():
        df = spark.range(1, n + 1).select(F.col("id").alias("p"), F.lit(n).alias("n"))
        got = dict(df.groupBy(A.tier_label(F.col("p"), F.col("n")).alias("t")).count().collect())
        assert tuple(got.get(t, 0) for t in ("鲸鱼", "海豚", "虾米", "普通")) == counts


def test_text_functions(spark):
    df = spark.createDataFrame([("红色T恤 XL（新款）", "https://item.example.com/12.html?x=1", "a\r\nb\nc")],
                               "t string, u string, c string")
    row = df.select(text.han_only(F.col("t")), text.product_id_from_url(F.col("u")),
                    text.title_clean(F.col("c")), text.han_only(F.lit("XL 175"))).first()
    assert tuple(row) == ("红色恤新款", "12?x=1", "abc", "")


def test_stopword_clean(spark):
    df = one_col(spark, ["的", " 包邮", "了\r", "　！\t", "", "   "])
    got = [r[0] for r in df.select(text.stopword_clean(F.col("v"))).collect()]
    assert got == ["的", "包邮", "了", "！", "", ""]


def test_list_codec(spark):
    df = spark.createDataFrame([(["美食", "影视"],), ([],), (["a b", "c"],)], "l array<string>")
    rows = df.select(codec.encode_list(F.col("l")).alias("e"),
                     codec.decode_list(codec.encode_list(F.col("l"))).alias("d")).collect()
    assert rows[0].e == "['美食', '影视']" and rows[0].d == ["美食", "影视"]
    assert rows[1].e == "[]" and rows[1].d == [""]
    assert rows[2].d == ["ab", "c"]


def test_action_time_ignores_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:16 on 2024-03-10 does not exist in that zone; a zone-less time must keep it.
        df = spark.createDataFrame([("2024-03-10 02:16:05",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
        row = df.select(A.action_time_text(F.col("ts")), A.hour_bucket(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tuple(row) == ("2024-03-10 02:16", "00~08时")


def test_rules_from_json_reach_bands_and_eligibility(spark):
    rules = R.ProfileRules.from_json("""{"age_bands": [["young", null, 30, 8, 20]], "other_age_band": ["old", 9, 12],
        "eligibility": [["美食", {"youngest": 18, "oldest_by_gender": [["男", 40]]}]]}""")
    df = spark.createDataFrame([(30, "男"), (31, "男"), (41, "男"), (41, "女"), (17, None)], "a int, g string")
    got = [tuple(r) for r in df.select(U.age_band(F.col("a"), rules), F.size(U.eligible_categories(
        F.col("a"), F.col("g"), F.lit(1), rules))).collect()]
    assert got == [("young", 1), ("old", 1), ("old", 0), ("old", 1), ("young", 0)]
    assert rules.action_scores == R.DEFAULT_RULES.action_scores


def test_jobs_build_by_chosen_rules_beside_the_default_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    default = jobs.user_info_build(spark, folder)
    with profile_rules(R.GAP_FREE_RULES):
        gap_free = jobs.user_info_build(spark, folder)

    def band_of_19(df):
        return {r.user_age_flag for r in df.filter("user_age = 19").collect()}
    assert band_of_19(default) == {"老年"} and band_of_19(gap_free) == {"青年"}
