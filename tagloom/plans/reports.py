"""Profiling reports over the action fact, the log, the catalogue and the tags.

All are grouped aggregations that Spark combines partially on the map side, so
a hot key (the heaviest user, the most popular product) is reduced inside each
task before anything is shuffled. Totals that every row needs are scalar
subqueries (``DataFrame.scalar()``), not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import users as U
from ..operators.calendar import day_range
from ..operators.ranking import first_per_group, top_k_per_group
from .retention import month_name


def _count():
    return F.count(F.lit(1))


# Log reports ----------------------------------------------------------------

def daily_active_users(log_dedup: DataFrame) -> DataFrame:
    """Active users and actions per day from the first to the last day, gaps as zeros."""
    rows = (log_dedup.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("action_day", F.to_date("ts")))
    daily = rows.groupBy("action_day").agg(F.count_distinct("user_id").alias("active_users"),
                                          _count().alias("actions"))
    days = (rows.agg(F.min("action_day").alias("first"), F.max("action_day").alias("last"))
            .filter(F.col("first").isNotNull())
            .select(F.explode(day_range(F.col("first"), F.col("last"))).alias("action_day")))
    return (days.join(daily, "action_day", "left")
            .select("action_day", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.coalesce("actions", F.lit(0)).cast("long").alias("actions")))


def daily_action_counts(log_dedup: DataFrame) -> DataFrame:
    return (log_dedup.filter(F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("action_day"), "action")
            .agg(_count().alias("actions"), F.count_distinct("user_id").alias("users")))


def user_last_activity(log_dedup: DataFrame) -> DataFrame:
    return (log_dedup.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(_count().alias("actions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count_distinct(F.to_date("ts")).alias("active_days")))


def late_arrival_report(log_dedup: DataFrame) -> DataFrame:
    """Per event day: actions, arrivals over one hour late, over a day late, and the worst delay."""
    delay = F.expr("timestampdiff(MICROSECOND, ts, recv_ts)")
    hour = 3600 * 1000000
    return (log_dedup.filter(F.col("ts").isNotNull()).withColumn("__d", delay)
            .groupBy(F.to_date("ts").alias("action_day"))
            .agg(_count().alias("actions"),
                 F.count(F.when(F.col("__d") > hour, 1)).alias("late_actions"),
                 F.count(F.when(F.col("__d") > 24 * hour, 1)).alias("very_late_actions"),
                 F.floor(F.max("__d") / F.lit(1000000)).cast("long").alias("max_delay_seconds")))


def heavy_user_detection(log_dedup: DataFrame, raw_users: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Users whose share of all log ids is at least ``threshold``; ``known`` when registered."""
    per_user = (log_dedup.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(_count().alias("actions")))
    # The total reuses the per-user aggregate's shuffle output.
    total = per_user.select(F.sum("actions")).scalar()
    known = raw_users.select("user_id").distinct().withColumn("known", F.lit(True))
    return (per_user.filter(F.col("actions") >= F.lit(threshold) * total)
            .withColumn("share", F.col("actions") / total)
            .join(known, "user_id", "left")
            .select("user_id", "actions", "share", F.coalesce("known", F.lit(False)).alias("known")))


# Fact reports ----------------------------------------------------------------

def category_action_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_type").agg(
        _count().alias("actions"), F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("action") == R.PURCHASE, 1)).alias("purchases"),
        F.sum("action_score").cast("long").alias("score_sum"))


def category_conversion_rate(fact: DataFrame) -> DataFrame:
    """Per category: distinct viewers, buyers, viewers who bought, and their ratio."""
    per_user = (fact.filter(F.col("action").isin(R.VIEW, R.PURCHASE))
                .groupBy("product_type", "user_id")
                .agg(F.max(F.col("action") == R.VIEW).alias("v"), F.max(F.col("action") == R.PURCHASE).alias("b")))
    agg = per_user.groupBy("product_type").agg(
        F.count(F.when(F.col("v"), 1)).alias("viewers"), F.count(F.when(F.col("b"), 1)).alias("buyers"),
        F.count(F.when(F.col("v") & F.col("b"), 1)).alias("viewing_buyers"))
    cats = fact.select("product_type").distinct()
    return (cats.join(agg, "product_type", "left").select(
        "product_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("viewers", "buyers", "viewing_buyers")])
        .withColumn("conversion", F.when(F.col("viewers") > 0, F.col("viewing_buyers") / F.col("viewers"))))


def age_band_time_distribution(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return (fact.withColumn("user_age_flag", U.age_band(F.col("user_age"), rules))
            .groupBy("user_age_flag", "action_range")
            .agg(_count().alias("actions"), F.count_distinct("user_id").alias("users")))


def ineligible_category_actions(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    ok = U.eligible_for(F.col("product_type"), F.col("user_age"), F.col("user_gender"), F.col("user_wage"), rules)
    return (fact.withColumn("__bad", ~ok).groupBy("product_type")
            .agg(_count().alias("actions"), F.count(F.when(F.col("__bad"), 1)).alias("ineligible_actions"),
                 F.count_distinct(F.when(F.col("__bad"), F.col("user_id"))).alias("ineligible_users")))


def top_products_per_category(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = (fact.filter(F.col("action") == R.PURCHASE).groupBy("product_type", "product_id")
              .agg(_count().alias("purchases")))
    return top_k_per_group(counts, ["product_type"], [F.col("purchases").desc(), F.col("product_id").asc()], k)


def repeat_purchases(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("action") == R.PURCHASE).groupBy("user_id", "product_id", "product_type")
            .agg(_count().alias("purchases")).filter(F.col("purchases") >= 2)
            .select("user_id", "product_id", "product_type", "purchases"))


def user_category_affinity(fact: DataFrame) -> DataFrame:
    per_cat = (fact.groupBy("user_id", "product_type")
               .agg(F.coalesce(F.sum("action_score"), F.lit(0)).cast("long").alias("score")))
    total = F.sum("score").over(Window.partitionBy("user_id"))
    return per_cat.withColumn("share", F.when(total != 0, F.col("score") / total))


def monthly_persona_trend(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("month", F.substring("action_time", 1, 7))
            .groupBy("user_id", "month", "user_type")
            .agg(F.sum("action_score").cast("long").alias("score"), _count().alias("actions")))


def persona_transition_report(trend: DataFrame) -> DataFrame:
    """How many users' first persona moves from which to which between one month and the next.

    ``trend`` is the monthly persona trend. A null persona stands for users without actions in that month.
    """
    first = first_per_group(trend.filter(F.col("month").isNotNull()), ["user_id", "month"],
                            [F.col("score").desc_nulls_last(), F.col("user_type").asc()])
    index = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    first = first.select("user_id", "user_type", index.alias("month"))
    # A month is the later one of one pair and the earlier one of the next.
    sides = F.explode(F.array(F.struct(F.col("month").alias("pair"), F.col("user_type").alias("from_type"),
                                       F.lit(None).cast("string").alias("to_type")),
                              F.struct((F.col("month") - 1).alias("pair"), F.lit(None).cast("string").alias("from_type"),
                                       F.col("user_type").alias("to_type"))))
    moves = (first.select("user_id", sides.alias("s")).groupBy("user_id", "s.pair")
             .agg(F.max("s.from_type").alias("from_type"), F.max("s.to_type").alias("to_type"))
             .groupBy("pair", "from_type", "to_type").agg(_count().alias("users")))
    # The first and the last month have no neighbour on one side. Few rows are left, one for each kind of move.
    every = Window.partitionBy()
    inner = (moves.withColumn("__first", F.min("pair").over(every)).withColumn("__last", F.max("pair").over(every))
             .filter((F.col("pair") > F.col("__first")) & (F.col("pair") < F.col("__last"))))
    group = Window.partitionBy("pair", "from_type")
    return inner.select(month_name(F.col("pair")).alias("from_month"), month_name(F.col("pair") + 1).alias("to_month"),
                        "from_type", "to_type", "users", (F.col("users") / F.sum("users").over(group)).alias("share"))


def hourly_actions(fact: DataFrame) -> DataFrame:
    """Actions per user and hour of day: at most 24 rows a user, so nobody is too heavy to join afterwards."""
    return (fact.filter(F.col("action_time").isNotNull())
            .groupBy("user_id", F.substring("action_time", 12, 2).cast("int").alias("hour"))
            .agg(_count().alias("n")))


def active_hours_adherence(fact: DataFrame, canonical: DataFrame) -> DataFrame:
    inside = (F.col("user_action_start") <= F.col("hour")) & (F.col("hour") < F.col("user_action_end"))
    return (hourly_actions(fact).join(canonical.select("user_id", "user_action_start", "user_action_end"), "user_id")
            .groupBy("user_id").agg(F.sum("n").alias("actions"), F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("inside"))
            .withColumn("share", F.col("inside") / F.col("actions")))


def rule_change_report(fact: DataFrame, canonical: DataFrame, before: R.ProfileRules, after: R.ProfileRules) -> DataFrame:
    """Users whose age band or active hours differ between two rule sets, and how many actions fit each."""
    age = F.col("user_age")
    judged = canonical.select("user_id", "user_age", *[value.alias(name) for side, rules in (
        ("before", before), ("after", after)) for name, value in (
        (f"{side}_flag", U.age_band(age, rules)), (f"{side}_hours", U.active_hours(age, rules)))])
    changed = judged.filter(~F.col("before_flag").eqNullSafe(F.col("after_flag"))
                            | ~F.col("before_hours").eqNullSafe(F.col("after_hours")))

    def inside(side: str):
        hours = F.col(f"{side}_hours")
        return F.sum(F.when((hours["start"] <= F.col("hour")) & (F.col("hour") < hours["end"]), F.col("n")).otherwise(0))

    return (changed.join(hourly_actions(fact), "user_id", "left")
            .groupBy("user_id", "user_age", "before_flag", "after_flag")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("actions"), inside("before").alias("before_inside"),
                 inside("after").alias("after_inside")))


def tier_spend_estimate(fact: DataFrame, prices: DataFrame, consumption: DataFrame) -> DataFrame:
    spend = (fact.filter(F.col("action") == R.PURCHASE).select("user_id", "product_id")
             .join(prices, "product_id", "left")
             .groupBy("user_id").agg(_count().alias("purchases"), F.sum("price").alias("spend")))
    return consumption.join(spend, "user_id", "left").select(
        "user_id", "user_sale_type", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"), "spend")


# Tag reports -----------------------------------------------------------------

def tier_distribution(consumption: DataFrame, ranked: DataFrame) -> DataFrame:
    return (consumption.join(ranked.select("user_id", "counts"), "user_id").groupBy("user_sale_type")
            .agg(_count().alias("users"), F.min("counts").alias("min_counts"), F.max("counts").alias("max_counts")))


def persona_distribution(ranked_personas: DataFrame) -> DataFrame:
    return ranked_personas.groupBy("user_type").agg(
        _count().alias("tagged_users"), F.count(F.when(F.col("position") == 1, 1)).alias("first_users"))


def persona_by_demographics(type_tags: DataFrame, canonical: DataFrame) -> DataFrame:
    return (type_tags.join(canonical.select("user_id", "user_age_flag", "user_gender"), "user_id")
            .groupBy("user_age_flag", "user_gender", "user_type").agg(_count().alias("users")))


def wage_band_tier_crosstab(consumption: DataFrame, canonical: DataFrame) -> DataFrame:
    return (consumption.join(canonical.select("user_id", "user_wage_flag"), "user_id")
            .groupBy("user_wage_flag", "user_sale_type").agg(_count().alias("users")))


def visitor_time_by_city_tier(time_tags: DataFrame, canonical: DataFrame) -> DataFrame:
    return (time_tags.join(canonical.select("user_id", "user_city_type"), "user_id")
            .groupBy("user_city_type", "user_time_type").agg(_count().alias("users")))


def city_tier_summary(canonical: DataFrame, consumption: DataFrame, fact: DataFrame) -> DataFrame:
    purchases = (fact.filter(F.col("action") == R.PURCHASE).groupBy("user_id")
                 .agg(_count().alias("__p")))
    tiered = consumption.select("user_id").withColumn("__t", F.lit(1))
    return (canonical.select("user_id", "user_city_type", "user_wage")
            .join(tiered, "user_id", "left").join(purchases, "user_id", "left")
            .groupBy("user_city_type")
            .agg(_count().alias("users"), F.avg("user_wage").alias("avg_wage"),
                 F.count("__t").alias("purchasers"),
                 F.coalesce(F.sum(F.when(F.col("__t").isNotNull(), F.col("__p"))), F.lit(0)).cast("long")
                 .alias("purchases")))


def user_profile_wide(canonical: DataFrame, ranked_personas: DataFrame, consumption: DataFrame,
                      time_tags: DataFrame) -> DataFrame:
    personas = (ranked_personas.groupBy("user_id")
                .agg(F.array_sort(F.collect_list(F.struct("position", "user_type"))).alias("__p"))
                .select("user_id", F.transform("__p", lambda x: x["user_type"]).alias("personas")))
    return (canonical.select("user_id", "user_age_flag", "user_wage_flag", "user_city_type")
            .join(personas, "user_id", "left").join(consumption, "user_id", "left").join(time_tags, "user_id", "left")
            .select("user_id", "user_age_flag", "user_wage_flag", "user_city_type",
                    F.coalesce("personas", F.array().cast("array<string>")).alias("personas"),
                    "user_sale_type", "user_time_type"))


def tag_coverage_report(users: DataFrame, ranked_personas: DataFrame, consumption: DataFrame,
                        time_tags: DataFrame) -> DataFrame:
    per_user = (users.select("user_id").distinct()
                .join(ranked_personas.groupBy("user_id").agg(_count().alias("__np")), "user_id", "left")
                .join(consumption.select("user_id", F.lit(1).alias("__c")), "user_id", "left")
                .join(time_tags.select("user_id", F.lit(1).alias("__t")), "user_id", "left"))
    return per_user.agg(_count().alias("users"),
                        F.count("__np").alias("with_persona"),
                        F.count(F.when(F.col("__np") == 3, 1)).alias("with_three_personas"),
                        F.count("__c").alias("with_tier"), F.count("__t").alias("with_time"))


def tag_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users and tag kinds whose set of tags differs between two stacked tag tables."""
    def sets(df, name):
        return df.groupBy("user_id", "tag_kind").agg(F.array_sort(F.collect_set("tag")).alias(name))
    joined = sets(before, "before_tags").join(sets(after, "after_tags"), ["user_id", "tag_kind"], "full")
    empty = F.array().cast("array<string>")
    return (joined.select("user_id", "tag_kind", F.coalesce("before_tags", empty).alias("before_tags"),
                          F.coalesce("after_tags", empty).alias("after_tags"))
            .filter(F.col("before_tags") != F.col("after_tags")))


# Word reports ----------------------------------------------------------------

def top_title_words_per_category(frequency: DataFrame, k: int = 20) -> DataFrame:
    return top_k_per_group(frequency.select("product_type", "product_word", "occurrences"), ["product_type"],
                           [F.col("occurrences").desc(), F.col("product_word").asc()], k)




# Reference SQL (DuckDB). Log reports read ``action_log`` directly; fact and tag
# reports are bodies placed after the base CTEs by ``actions.fact_sql``.
_LOG_DEDUP = "(SELECT DISTINCT ON (log_id) * FROM action_log ORDER BY log_id)"

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT CAST(ts AS DATE) AS action_day, count(DISTINCT user_id) AS active_users, count(*) AS actions
           FROM {_LOG_DEDUP} WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(action_day), max(action_day), INTERVAL 1 DAY)) AS DATE) AS action_day
         FROM d HAVING count(*) > 0)
SELECT days.action_day, coalesce(active_users, 0) AS active_users, coalesce(actions, 0) AS actions
FROM days LEFT JOIN d USING (action_day)"""

DAILY_ACTION_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS action_day, action, count(*) AS actions, count(DISTINCT user_id) AS users
FROM {_LOG_DEDUP} WHERE ts IS NOT NULL GROUP BY 1, 2"""

USER_LAST_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS actions, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM {_LOG_DEDUP} WHERE user_id IS NOT NULL GROUP BY user_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS action_day, count(*) AS actions,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 3600000000) AS late_actions,
       count(*) FILTER (WHERE epoch_us(recv_ts) - epoch_us(ts) > 86400000000) AS very_late_actions,
       CAST(floor(max(epoch_us(recv_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM {_LOG_DEDUP} WHERE ts IS NOT NULL GROUP BY 1"""

HEAVY_USER_DETECTION_SQL = f"""
WITH l AS (SELECT * FROM {_LOG_DEDUP} WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) AS actions FROM l GROUP BY user_id)
SELECT user_id, actions, actions / (SELECT count(*) FROM l) AS share,
       user_id IN (SELECT user_id FROM shop_users) AS known
FROM c WHERE actions >= 0.01 * (SELECT count(*) FROM l)"""

CATEGORY_ACTION_SUMMARY_BODY = """
SELECT product_type, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = '购买') AS purchases, CAST(sum(action_score) AS BIGINT) AS score_sum
FROM action_info GROUP BY product_type"""

CATEGORY_CONVERSION_RATE_BODY = """
SELECT product_type, viewers, buyers, viewing_buyers,
       CASE WHEN viewers > 0 THEN viewing_buyers / viewers END AS conversion
FROM (SELECT product_type,
             count(DISTINCT user_id) FILTER (WHERE action = '浏览') AS viewers,
             count(DISTINCT user_id) FILTER (WHERE action = '购买') AS buyers,
             count(DISTINCT user_id) FILTER (WHERE v AND b) AS viewing_buyers
      FROM (SELECT *, bool_or(action = '浏览') OVER w AS v, bool_or(action = '购买') OVER w AS b
            FROM action_info WINDOW w AS (PARTITION BY product_type, user_id))
      GROUP BY product_type)"""

_AGE_BAND = """CASE WHEN user_age <= 18 THEN '青少年' WHEN user_age BETWEEN 20 AND 24 THEN '青年'
     WHEN user_age BETWEEN 26 AND 35 THEN '中青年' WHEN user_age BETWEEN 37 AND 45 THEN '中年'
     WHEN user_age BETWEEN 47 AND 55 THEN '中老年' ELSE '老年' END"""

AGE_BAND_TIME_DISTRIBUTION_BODY = f"""
SELECT {_AGE_BAND} AS user_age_flag, action_range, count(*) AS actions, count(DISTINCT user_id) AS users
FROM action_info GROUP BY 1, 2"""

_ELIGIBLE = """CASE product_type
  WHEN '时尚服装' THEN user_age < 50 WHEN '美食' THEN true WHEN '娱乐' THEN user_age < 50
  WHEN '宝妈' THEN user_age < 50 AND user_gender IS DISTINCT FROM '男'
                  AND (user_age <= 35 OR user_gender IS DISTINCT FROM '女')
  WHEN '程序' THEN user_age < 50 AND user_wage >= 6000 WHEN '退休礼物' THEN user_age >= 50
  WHEN '影视' THEN true WHEN '健身' THEN user_age < 50 ELSE false END"""

INELIGIBLE_CATEGORY_ACTIONS_BODY = f"""
SELECT product_type, count(*) AS actions, count(*) FILTER (WHERE NOT ok) AS ineligible_actions,
       count(DISTINCT user_id) FILTER (WHERE NOT ok) AS ineligible_users
FROM (SELECT *, coalesce({_ELIGIBLE}, false) AS ok FROM action_info) GROUP BY product_type"""

TOP_PRODUCTS_PER_CATEGORY_BODY = """
SELECT product_type, product_id, purchases, CAST(position AS INTEGER) AS position FROM (
  SELECT product_type, product_id, count(*) AS purchases,
         row_number() OVER (PARTITION BY product_type ORDER BY count(*) DESC, product_id) AS position
  FROM action_info WHERE action = '购买' GROUP BY product_type, product_id) WHERE position <= 10"""

REPEAT_PURCHASES_BODY = """
SELECT user_id, product_id, product_type, count(*) AS purchases
FROM action_info WHERE action = '购买' GROUP BY user_id, product_id, product_type HAVING count(*) >= 2"""

USER_CATEGORY_AFFINITY_BODY = """
SELECT user_id, product_type, score,
       CASE WHEN sum(score) OVER (PARTITION BY user_id) <> 0 THEN score / sum(score) OVER (PARTITION BY user_id) END AS share
FROM (SELECT user_id, product_type, CAST(coalesce(sum(action_score), 0) AS BIGINT) AS score
      FROM action_info GROUP BY user_id, product_type)"""

MONTHLY_PERSONA_TREND_BODY = """
SELECT user_id, substr(action_time, 1, 7) AS month, user_type, CAST(sum(action_score) AS BIGINT) AS score,
       count(*) AS actions
FROM action_info GROUP BY 1, 2, 3"""

PERSONA_TRANSITION_REPORT_BODY = """
, f AS (
  SELECT user_id, user_type, m FROM (
    SELECT user_id, user_type, strptime(substr(action_time, 1, 7) || '-01', '%Y-%m-%d') AS m, row_number() OVER (
             PARTITION BY user_id, substr(action_time, 1, 7) ORDER BY sum(action_score) DESC NULLS LAST, user_type) AS pos
    FROM action_info WHERE action_time IS NOT NULL GROUP BY user_id, user_type, substr(action_time, 1, 7)) WHERE pos = 1),
pairs AS (SELECT unnest(generate_series((SELECT min(m) FROM f), (SELECT max(m) FROM f) - INTERVAL 1 MONTH,
                                        INTERVAL 1 MONTH)) AS m),
moves AS (
  SELECT p.m, a.user_type AS from_type, b.user_type AS to_type
  FROM pairs p CROSS JOIN (SELECT DISTINCT user_id FROM f) u
  LEFT JOIN f a ON a.user_id = u.user_id AND a.m = p.m
  LEFT JOIN f b ON b.user_id = u.user_id AND b.m = p.m + INTERVAL 1 MONTH
  WHERE a.user_id IS NOT NULL OR b.user_id IS NOT NULL)
SELECT strftime(m, '%Y-%m') AS from_month, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS to_month, from_type, to_type,
       count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY m, from_type) AS share
FROM moves GROUP BY m, from_type, to_type"""

RULE_CHANGE_REPORT_BODY = """
, c AS (
  SELECT user_id, user_age, user_age_flag AS before_flag, user_action_start AS s, user_action_end AS e,
         CASE user_age WHEN 19 THEN '青年' WHEN 25 THEN '中青年' WHEN 36 THEN '中年' ELSE '中老年' END AS after_flag,
         CASE user_age WHEN 19 THEN 10 WHEN 25 THEN 5 WHEN 36 THEN 0 ELSE 10 END AS s2,
         CASE user_age WHEN 19 THEN 22 WHEN 25 THEN 23 WHEN 36 THEN 23 ELSE 21 END AS e2
  FROM canonical_users WHERE user_age IN (19, 25, 36, 46))
SELECT c.user_id, c.user_age, before_flag, after_flag, count(a.h) AS actions,
       count(*) FILTER (WHERE s <= a.h AND a.h < e) AS before_inside,
       count(*) FILTER (WHERE s2 <= a.h AND a.h < e2) AS after_inside
FROM c LEFT JOIN (SELECT user_id, CAST(substr(action_time, 12, 2) AS INTEGER) AS h FROM action_info
                  WHERE action_time IS NOT NULL) a USING (user_id)
GROUP BY c.user_id, c.user_age, before_flag, after_flag"""

ACTIVE_HOURS_ADHERENCE_BODY = """
SELECT user_id, count(*) AS actions, count(*) FILTER (WHERE inside) AS inside,
       count(*) FILTER (WHERE inside) / count(*) AS share
FROM (SELECT a.user_id, u.user_action_start <= CAST(substr(action_time, 12, 2) AS INTEGER)
                        AND CAST(substr(action_time, 12, 2) AS INTEGER) < u.user_action_end AS inside
      FROM action_info a JOIN canonical_users u USING (user_id) WHERE action_time IS NOT NULL)
GROUP BY user_id"""


def _tag(body: str) -> str:
    from . import tags
    return "(" + getattr(tags, body) + ")"


TIER_SPEND_ESTIMATE_BODY = f"""
SELECT t.user_id, t.user_sale_type, coalesce(s.purchases, 0) AS purchases, s.spend
FROM {_tag('TAG_USER_CONSUMPTION_BODY')} t LEFT JOIN (
  SELECT a.user_id, count(*) AS purchases, sum(p.price) AS spend
  FROM action_info a LEFT JOIN (SELECT product_id, min(product_price) AS price FROM product_info GROUP BY 1) p
       USING (product_id)
  WHERE a.action = '购买' GROUP BY a.user_id) s USING (user_id)"""

TIER_DISTRIBUTION_BODY = f"""
SELECT user_sale_type, count(*) AS users, min(counts) AS min_counts, max(counts) AS max_counts
FROM {_tag('TAG_USER_CONSUMPTION_BODY')} t JOIN {_tag('PURCHASER_RANK_BODY')} r USING (user_id)
GROUP BY user_sale_type"""

PERSONA_DISTRIBUTION_BODY = """
SELECT user_type, count(*) AS tagged_users, count(*) FILTER (WHERE pos = 1) AS first_users FROM (
  SELECT user_id, user_type,
         row_number() OVER (PARTITION BY user_id ORDER BY sum(action_score) DESC NULLS LAST, user_type) AS pos
  FROM action_info GROUP BY user_id, user_type) WHERE pos <= 3 GROUP BY user_type"""

PERSONA_BY_DEMOGRAPHICS_BODY = f"""
SELECT u.user_age_flag, u.user_gender, t.user_type, count(*) AS users
FROM {_tag('TAG_USER_TYPE_BODY')} t JOIN canonical_users u USING (user_id) GROUP BY 1, 2, 3"""

WAGE_BAND_TIER_CROSSTAB_BODY = f"""
SELECT u.user_wage_flag, t.user_sale_type, count(*) AS users
FROM {_tag('TAG_USER_CONSUMPTION_BODY')} t JOIN canonical_users u USING (user_id) GROUP BY 1, 2"""

VISITOR_TIME_BY_CITY_TIER_BODY = f"""
SELECT u.user_city_type, t.user_time_type, count(*) AS users
FROM {_tag('TAG_USER_TIME_BODY')} t JOIN canonical_users u USING (user_id) GROUP BY 1, 2"""

CITY_TIER_SUMMARY_BODY = f"""
SELECT u.user_city_type, count(*) AS users, avg(u.user_wage) AS avg_wage, count(t.user_id) AS purchasers,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS purchases
FROM canonical_users u
LEFT JOIN {_tag('TAG_USER_CONSUMPTION_BODY')} t USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM action_info WHERE action = '购买' GROUP BY 1) p USING (user_id)
GROUP BY u.user_city_type"""

USER_PROFILE_WIDE_BODY = f"""
SELECT u.user_id, u.user_age_flag, u.user_wage_flag, u.user_city_type,
       coalesce(p.personas, []) AS personas, c.user_sale_type, t.user_time_type
FROM canonical_users u
LEFT JOIN (SELECT user_id, list(user_type ORDER BY pos) AS personas FROM (
             SELECT user_id, user_type,
                    row_number() OVER (PARTITION BY user_id ORDER BY sum(action_score) DESC NULLS LAST, user_type) AS pos
             FROM action_info GROUP BY user_id, user_type) WHERE pos <= 3 GROUP BY user_id) p USING (user_id)
LEFT JOIN {_tag('TAG_USER_CONSUMPTION_BODY')} c USING (user_id)
LEFT JOIN {_tag('TAG_USER_TIME_BODY')} t USING (user_id)"""

TAG_COVERAGE_REPORT_BODY = f"""
SELECT count(*) AS users, count(p.n) AS with_persona, count(*) FILTER (WHERE p.n = 3) AS with_three_personas,
       count(c.user_id) AS with_tier, count(t.user_id) AS with_time
FROM (SELECT DISTINCT user_id FROM user_info) u
LEFT JOIN (SELECT user_id, count(*) AS n FROM {_tag('TAG_USER_TYPE_BODY')} GROUP BY 1) p USING (user_id)
LEFT JOIN {_tag('TAG_USER_CONSUMPTION_BODY')} c USING (user_id)
LEFT JOIN {_tag('TAG_USER_TIME_BODY')} t USING (user_id)"""

STREAM_DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS action_day, count(DISTINCT user_id) AS active_users, count(*) AS actions
FROM {_LOG_DEDUP} WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""
