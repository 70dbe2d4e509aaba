"""The user table: validation, bands, active hours and sampled interest categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import users as U
from ..operators.dedup import least_per_key
from ..operators.sampling import sample_list

RAW_USER_COLUMNS = ["user_id", "user_name", "user_age", "user_gender", "user_city",
                    "user_city_type", "user_wage"]

# Columns that pick a user's representative record when an id has several.
RECORD_ORDER = ["user_age", "user_wage", "user_gender", "user_name"]


def with_validation(raw_users: DataFrame) -> DataFrame:
    """Raw users with parsed ``__age``/``__wage`` and the first failing ``reason`` (null when valid)."""
    age = U.parse_int_truncated(F.col("user_age"))
    wage = U.parse_int_truncated(F.col("user_wage"))
    return (raw_users.select(*RAW_USER_COLUMNS)
            .withColumn("__age", age).withColumn("__wage", wage)
            .withColumn("reason",
                        F.when(F.col("__age").isNull(), "age_invalid")
                        .when(F.col("__wage").isNull(), "wage_invalid")
                        .when(F.col("user_gender").isNull(), "gender_missing")))


def user_info(raw_users: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Validated and enriched users, one row per kept raw record (repeats kept).

    Age and wage must read as decimal numbers and gender must be present; age and
    wage become INT truncated toward zero. Adds the age and wage bands, active
    hours and a repeatable sample of interest categories. One narrow ``select``:
    no shuffle.
    """
    v = with_validation(raw_users).filter(F.col("reason").isNull())
    age, wage, gender = F.col("__age"), F.col("__wage"), F.col("user_gender")
    hours = U.active_hours(age, rules)
    eligible = U.eligible_categories(age, gender, wage, rules)
    return v.select(
        "user_id", "user_name", age.alias("user_age"), "user_gender", "user_city",
        "user_city_type", wage.alias("user_wage"),
        U.age_band(age, rules).alias("user_age_flag"),
        U.wage_band(wage, rules).alias("user_wage_flag"),
        hours["start"].alias("user_action_start"), hours["end"].alias("user_action_end"),
        sample_list(eligible, rules.interest_sample_size, rules.seed, F.col("user_id"))
        .alias("product_type_list"))


def user_quarantine(raw_users: DataFrame) -> DataFrame:
    """Raw records that fail validation, unchanged, with the first reason."""
    return (with_validation(raw_users).filter(F.col("reason").isNotNull())
            .select(*RAW_USER_COLUMNS, "reason"))


def canonical_users(users: DataFrame) -> DataFrame:
    """One record per user_id: the least by (age, wage, gender, name), nulls first."""
    return least_per_key(users, ["user_id"], RECORD_ORDER)


def user_record_conflicts(raw_users: DataFrame) -> DataFrame:
    """User ids whose distinct raw records disagree, with the names of differing fields."""
    fields = [c for c in RAW_USER_COLUMNS if c != "user_id"]
    records = raw_users.groupBy(*RAW_USER_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))

    def differs(field: str):
        """Two values, or a value and a null; all in one pass, unlike counts of distinct values."""
        return (F.min(field) != F.max(field)) | F.count(field).between(1, F.count(F.lit(1)) - 1)

    return (records.groupBy("user_id").agg(
        F.sum("__n").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in fields])).alias("fields"))
        .filter(F.col("distinct_records") >= 2))


# Reference SQL (DuckDB) over the raw tables, a cross-check of the job above.
# ``user_rows`` keeps every raw record with parsed age and wage and the first failure.
USER_ROWS_SQL = r"""
user_rows AS (
  SELECT *,
         CASE WHEN age_i IS NULL THEN 'age_invalid'
              WHEN wage_i IS NULL THEN 'wage_invalid'
              WHEN user_gender IS NULL THEN 'gender_missing' END AS reason
  FROM (
    SELECT u.*,
           CASE WHEN regexp_full_match(trim(user_age), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trunc(CAST(trim(user_age) AS DOUBLE)) AS INTEGER) END AS age_i,
           CASE WHEN regexp_full_match(trim(user_wage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trunc(CAST(trim(user_wage) AS DOUBLE)) AS INTEGER) END AS wage_i
    FROM shop_users u)
),
user_info AS (
  SELECT user_id, user_name, age_i AS user_age, user_gender, user_city, user_city_type,
         wage_i AS user_wage,
         CASE WHEN age_i <= 18 THEN '青少年' WHEN age_i BETWEEN 20 AND 24 THEN '青年'
              WHEN age_i BETWEEN 26 AND 35 THEN '中青年' WHEN age_i BETWEEN 37 AND 45 THEN '中年'
              WHEN age_i BETWEEN 47 AND 55 THEN '中老年' ELSE '老年' END AS user_age_flag,
         CASE WHEN wage_i < 5200 THEN '低收入人群' WHEN wage_i <= 6500 THEN '普通收入人群'
              WHEN wage_i <= 10000 THEN '中收入人群' ELSE '高收入人群' END AS user_wage_flag,
         CASE WHEN age_i <= 18 THEN 10 WHEN age_i BETWEEN 20 AND 24 THEN 10
              WHEN age_i BETWEEN 26 AND 35 THEN 5 WHEN age_i BETWEEN 37 AND 45 THEN 0
              WHEN age_i BETWEEN 47 AND 55 THEN 10 ELSE 10 END AS user_action_start,
         CASE WHEN age_i <= 18 THEN 19 WHEN age_i BETWEEN 20 AND 24 THEN 22
              WHEN age_i BETWEEN 26 AND 35 THEN 23 WHEN age_i BETWEEN 37 AND 45 THEN 23
              WHEN age_i BETWEEN 47 AND 55 THEN 21 ELSE 19 END AS user_action_end,
         CASE WHEN len(eligible) <= 4 THEN eligible
              ELSE list_transform(
                     list_sort(list_transform(
                       list_slice(list_sort(list_transform(eligible, lambda x, i: {
                         'h': CAST('0x' || substr(md5('42|' || CAST(user_id AS VARCHAR) || '|' || x), 1, 8) AS BIGINT),
                         'o': i, 'x': x})), 1, 4),
                       lambda s: {'o': s.o, 'x': s.x})),
                     lambda s: s.x) END AS product_type_list
  FROM (
    SELECT *, list_filter([
             CASE WHEN age_i < 50 THEN '时尚服装' END,
             '美食',
             CASE WHEN age_i < 50 THEN '娱乐' END,
             CASE WHEN age_i < 50 AND user_gender IS DISTINCT FROM '男'
                       AND (age_i <= 35 OR user_gender IS DISTINCT FROM '女') THEN '宝妈' END,
             CASE WHEN age_i < 50 AND wage_i >= 6000 THEN '程序' END,
             CASE WHEN age_i >= 50 THEN '退休礼物' END,
             '影视',
             CASE WHEN age_i < 50 THEN '健身' END], lambda x: x IS NOT NULL) AS eligible
    FROM user_rows WHERE reason IS NULL)
),
canonical_users AS (
  SELECT DISTINCT ON (user_id) *
  FROM user_info
  ORDER BY user_id, user_age NULLS FIRST, user_wage NULLS FIRST, user_gender NULLS FIRST,
           user_name NULLS FIRST, user_city NULLS FIRST, user_city_type NULLS FIRST
)
"""

USER_INFO_BUILD_SQL = "WITH " + USER_ROWS_SQL + " SELECT * FROM user_info"

USER_QUARANTINE_SQL = ("WITH " + USER_ROWS_SQL + """
SELECT user_id, user_name, user_age, user_gender, user_city, user_city_type, user_wage, reason
FROM user_rows WHERE reason IS NOT NULL""")

USER_RECORD_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_users),
agg AS (
  SELECT user_id, count(*) AS distinct_records,
         count(DISTINCT coalesce('v' || user_name, 'n')) > 1 AS f1,
         count(DISTINCT coalesce('v' || user_age, 'n')) > 1 AS f2,
         count(DISTINCT coalesce('v' || user_gender, 'n')) > 1 AS f3,
         count(DISTINCT coalesce('v' || user_city, 'n')) > 1 AS f4,
         count(DISTINCT coalesce('v' || user_city_type, 'n')) > 1 AS f5,
         count(DISTINCT coalesce('v' || user_wage, 'n')) > 1 AS f6
  FROM d GROUP BY user_id HAVING count(*) >= 2)
SELECT a.user_id, r.records, a.distinct_records,
       list_filter(['user_name', 'user_age', 'user_gender', 'user_city', 'user_city_type', 'user_wage'],
                   lambda x, i: [f1, f2, f3, f4, f5, f6][i]) AS fields
FROM agg a JOIN (SELECT user_id, count(*) AS records FROM shop_users GROUP BY user_id) r USING (user_id)
"""

CATEGORY_LIST_CODEC_SQL = ("WITH " + USER_ROWS_SQL + """
SELECT user_id, product_type_list, encoded, string_split(translate(encoded, '[] ''', ''), ',') AS decoded
FROM (SELECT user_id, product_type_list,
             '[' || array_to_string(list_transform(product_type_list, lambda x: '''' || x || ''''), ', ') || ']'
             AS encoded
      FROM user_info)""")

CSV_ROUND_TRIP_SQL = "SELECT * FROM shop_users"

# The user table as flat sinks hold it, with the category list printed.
USER_INFO_FLAT_SQL = ("WITH " + USER_ROWS_SQL + """
SELECT * REPLACE ('[' || array_to_string(list_transform(product_type_list, lambda x: '''' || x || ''''), ', ') || ']'
                  AS product_type_list) FROM user_info""")
