"""The three user tags: top personas, consumption tier and preferred visiting time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import actions as A
from ..operators.ranking import first_per_group, global_rank, top_k_per_group
from ..session import stage

TAG_KINDS = ("user_type", "user_sale_type", "user_time_type")


def persona_scores(fact: DataFrame) -> DataFrame:
    """Per user and persona: summed score (null when every score is null) and row count."""
    return fact.groupBy("user_id", "user_type").agg(
        F.sum("action_score").cast("long").alias("score"), F.count(F.lit(1)).alias("actions"))


def ranked_personas(fact: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` personas per user with their ``position`` (score desc, nulls last, then name)."""
    return rank_scores(persona_scores(fact), k)


def rank_scores(scores: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` rows of a (user_id, user_type, score) table per user, with ``position``."""
    return top_k_per_group(scores, ["user_id"],
                           [F.col("score").desc_nulls_last(), F.col("user_type").asc()], k)


def tag_user_type(fact: DataFrame, k: int = 3) -> DataFrame:
    return ranked_personas(fact, k).select("user_id", "user_type")


def purchase_counts(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return (fact.filter(F.col("action") == R.PURCHASE).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("counts")))


def purchaser_rank(fact: DataFrame, with_total: bool = False) -> DataFrame:
    """All purchasers numbered 1..N by purchase count desc, then user_id asc."""
    return rank_counts(purchase_counts(fact), with_total)


def rank_counts(counts: DataFrame, with_total: bool = False) -> DataFrame:
    """A (user_id, counts) table numbered by counts desc, then user_id asc."""
    ranked = global_rank(counts, [F.col("counts").desc(), F.col("user_id").asc()], "purchase_rank",
                         total_col="purchasers" if with_total else None)
    cols = ["user_id", "counts", "purchase_rank"] + (["purchasers"] if with_total else [])
    return ranked.withColumn("purchase_rank", F.col("purchase_rank").cast("int")).select(*cols)


def tag_user_consumption(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return tiers_from_counts(purchase_counts(fact), rules)


def tiers_from_counts(counts: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Consumption tiers from a (user_id, counts) table of purchasers."""
    ranked = rank_counts(counts, with_total=True)
    return ranked.select("user_id", A.tier_label(F.col("purchase_rank"), F.col("purchasers"), rules)
                         .alias("user_sale_type"))


def time_bucket_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id", "action_range").agg(F.count(F.lit(1)).alias("counts"))


def tag_user_time(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """The visitor label of each user's most frequent bucket; ties to the smallest, null last."""
    return time_tags_from_counts(time_bucket_counts(fact), rules)


def time_tags_from_counts(bucket_counts: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Visiting-time tags from a (user_id, action_range, counts) table."""
    modal = first_per_group(bucket_counts, ["user_id"],
                            [F.col("counts").desc(), F.col("action_range").asc_nulls_last()])
    return modal.select("user_id", A.visitor_label(F.col("action_range"), rules).alias("user_time_type"))


# All three tags at once -------------------------------------------------------

def activity(fact: DataFrame, *by: Column) -> DataFrame:
    """Score, actions and purchases per user, persona and hour bucket: all that the three tags need.

    At most a few dozen rows per user, so jobs that need several tags read the fact once for this table.
    ``by`` are further columns to group by, such as a month.
    """
    return fact.groupBy("user_id", "user_type", "action_range", *by).agg(
        F.sum("action_score").cast("long").alias("score"), F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("action") == R.PURCHASE, 1)).alias("purchases"))


def personas_of(activity: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` personas per user with their position."""
    return rank_scores(activity.groupBy("user_id", "user_type").agg(F.sum("score").alias("score")), k)


def purchases_of(activity: DataFrame) -> DataFrame:
    """Purchases per purchaser."""
    return (activity.groupBy("user_id").agg(F.sum("purchases").alias("counts")).filter(F.col("counts") > 0))


def tiers_of(activity: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return tiers_from_counts(purchases_of(activity), rules)


def times_of(activity: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return time_tags_from_counts(
        activity.groupBy("user_id", "action_range").agg(F.sum("actions").alias("counts")), rules)


def stack_tags(user_type: DataFrame, consumption: DataFrame, time: DataFrame) -> DataFrame:
    """The three tag tables as (user_id, tag_kind, tag) rows."""
    return (user_type.select("user_id", F.lit("user_type").alias("tag_kind"), F.col("user_type").alias("tag"))
            .unionByName(consumption.select("user_id", F.lit("user_sale_type").alias("tag_kind"),
                                            F.col("user_sale_type").alias("tag")))
            .unionByName(time.select("user_id", F.lit("user_time_type").alias("tag_kind"),
                                     F.col("user_time_type").alias("tag"))))


def tags_of(activity: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """The three tags of every user, stacked."""
    return stack_tags(personas_of(activity), tiers_of(activity, rules), times_of(activity, rules))


def all_tags(fact: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """The three tags of every user, from one pass over the fact."""
    return tags_of(stage(activity(fact), "activity"), rules)


# Reference SQL (DuckDB), each over the action fact built by ``actions.fact_sql``.
PERSONA_SCORES_BODY = """
SELECT user_id, user_type, CAST(sum(action_score) AS BIGINT) AS score, count(*) AS actions
FROM action_info GROUP BY user_id, user_type"""

TAG_USER_TYPE_BODY = """
SELECT user_id, user_type FROM (
  SELECT user_id, user_type,
         row_number() OVER (PARTITION BY user_id ORDER BY sum(action_score) DESC NULLS LAST, user_type) AS pos
  FROM action_info GROUP BY user_id, user_type) WHERE pos <= 3"""

PURCHASER_RANK_BODY = """
SELECT user_id, counts, CAST(row_number() OVER (ORDER BY counts DESC, user_id) AS INTEGER) AS purchase_rank
FROM (SELECT user_id, count(*) AS counts FROM action_info WHERE action = '购买' GROUP BY user_id)"""

TAG_USER_CONSUMPTION_BODY = """
SELECT user_id,
       CASE WHEN 10 * purchase_rank <= n THEN '鲸鱼' WHEN 10 * purchase_rank <= 3 * n THEN '海豚'
            WHEN 10 * purchase_rank <= 5 * n THEN '虾米' ELSE '普通' END AS user_sale_type
FROM (SELECT *, count(*) OVER () AS n FROM (""" + PURCHASER_RANK_BODY + "))"

TAG_USER_TIME_BODY = """
SELECT user_id,
       CASE action_range WHEN '00~08时' THEN '凌晨访客' WHEN '08~13时' THEN '上午访客'
                         WHEN '13-20时' THEN '下午访客' ELSE '晚上访客' END AS user_time_type
FROM (SELECT user_id, action_range,
             row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action_range ASC NULLS LAST) AS pos
      FROM action_info GROUP BY user_id, action_range) WHERE pos = 1"""

STACKED_TAGS_BODY = ("""
SELECT user_id, 'user_type' AS tag_kind, user_type AS tag FROM (""" + TAG_USER_TYPE_BODY + """)
UNION ALL SELECT user_id, 'user_sale_type', user_sale_type FROM (""" + TAG_USER_CONSUMPTION_BODY + """)
UNION ALL SELECT user_id, 'user_time_type', user_time_type FROM (""" + TAG_USER_TIME_BODY + ")")

PURCHASE_COUNTS_BODY = """
SELECT user_id, count(*) AS counts FROM action_info WHERE action = '购买' GROUP BY user_id"""

PURCHASER_TOTAL_BODY = """
SELECT nullif(count(DISTINCT user_id), 0) AS purchasers FROM action_info WHERE action = '购买'"""

PERSONA_SUMS_BODY = """
SELECT user_id, user_type, CAST(sum(action_score) AS BIGINT) AS score FROM action_info GROUP BY user_id, user_type"""
