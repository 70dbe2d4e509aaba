"""The action fact: the collected log, deduplicated and widened with user and product fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import actions as A
from ..operators.calendar import months_back_days
from ..operators.dedup import distinct_by_key
from ..operators.joins import hot_key_values, salted_join
from ..operators.sampling import group_share_tenths, stratified_sample
from .users import canonical_users

LOG_COLUMNS = ["log_id", "user_id", "product_id", "action", "ts", "recv_ts"]
FACT_COLUMNS = ["user_id", "user_name", "user_age", "user_gender", "user_wage", "product_id",
                "product_type", "user_type", "action", "action_score", "action_time",
                "action_range"]


def action_log_dedup(log: DataFrame) -> DataFrame:
    """One row per log_id; redelivered rows are exact copies, so any copy serves."""
    return distinct_by_key(log.select(*LOG_COLUMNS), ["log_id"])


def users_dimension(users: DataFrame) -> DataFrame:
    """One row per user id with the fields the action fact carries."""
    return canonical_users(users).select("user_id", "user_name", "user_age", "user_gender",
                                         "user_wage")


def enrich(log: DataFrame, users_dim: DataFrame, products_dim: DataFrame,
           rules: R.ProfileRules = R.DEFAULT_RULES, keep: tuple[str, ...] = (),
           hot_source: DataFrame | None = None, hot_share: float = 0.01) -> DataFrame:
    """Join deduplicated log rows to one user and one product each and derive the action fields.

    Inner joins drop actions of unknown users or products. Both dimensions have
    one row per key, so no action is multiplied. A user holding a large share of
    the log, or a very popular product, makes a join key hot. With
    ``hot_source`` (the raw log: copies barely move a key's share, and any key
    set gives the same result) such keys are found by counting its key columns
    (a bounded list) and spread over several tasks by salting (``salted_join``);
    without it the joins are plain, as for small micro-batches.
    """
    if hot_source is None:
        joined = log.join(users_dim, "user_id").join(products_dim, "product_id")
    else:
        hot_users = hot_key_values(hot_source.select("user_id"), "user_id", hot_share)
        hot_products = hot_key_values(hot_source.select("product_id"), "product_id", hot_share)
        joined = salted_join(salted_join(log, users_dim, "user_id", hot_users, "log_id"),
                             products_dim, "product_id", hot_products, "log_id")
    return joined.select(
        *FACT_COLUMNS[:9],
        A.action_score(F.col("action"), rules).alias("action_score"),
        A.action_time_text(F.col("ts")).alias("action_time"),
        A.hour_bucket(F.col("ts"), rules).alias("action_range"),
        *keep)


def action_quarantine(log_dedup: DataFrame, users_dim: DataFrame, products_dim: DataFrame,
                      rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Deduplicated log rows that cannot be enriched or scored, with the first reason.

    Both dimensions have one row per key; as written tables they let adaptive execution split a heavy user.
    """
    known_users = users_dim.select("user_id", F.lit(True).alias("__ku"))
    known_products = products_dim.select("product_id", F.lit(True).alias("__kp"))
    flagged = (log_dedup.join(known_users, "user_id", "left")
               .join(known_products, "product_id", "left"))
    reason = (F.when(F.col("user_id").isNull(), "user_missing")
              .when(F.col("__ku").isNull(), "user_unknown")
              .when(F.col("product_id").isNull(), "product_missing")
              .when(F.col("__kp").isNull(), "product_unknown")
              .when(~A.known_action(F.col("action"), rules), "action_unknown")
              .when(F.col("ts").isNull(), "time_missing"))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("log_id", "user_id", "product_id", "action", "ts", "reason"))


def action_date_spine(log: DataFrame, months: int = 6) -> DataFrame:
    """Per acting user, every day of the ``months`` months up to their last action day."""
    last = (log.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id").agg(F.to_date(F.max("ts")).alias("as_of")))
    return last.select("user_id", F.explode(months_back_days(F.col("as_of"), months)).alias("action_day"))


def interest_candidates(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each user row paired with every catalogue row of each category in its interest list.

    The catalogue side is small beside the users and is broadcast when under the
    threshold, keeping the users' partitioning; otherwise adaptive execution splits
    the few category keys on both sides. (Salting the join was measured slower.)
    """
    interests = users.select("user_id", F.explode("product_type_list").alias("product_type"))
    return interests.join(catalog.select("product_type", "product_id", "product_price"),
                          "product_type").select("user_id", "product_type", "product_id",
                                                 "product_price")


def candidate_sample(candidates: DataFrame, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """A repeatable share (50% to 100%, drawn per group) of each user's candidates per category.

    Works on the pairs already built; ``sample_interest_candidates`` gives the
    same kind of sample without building all pairs first.
    """
    return stratified_sample(candidates, ["user_id", "product_type"], ["product_id", "product_price"],
                             seed).select("user_id", "product_type", "product_id", "product_price")


def number_catalog_rows(keyed_catalog: DataFrame, seed: int, block_bits: int = 16) -> DataFrame:
    """Number each category's catalogue rows 1..c in a repeatable hash order, with c attached.

    ``keyed_catalog`` needs a unique row key (fetch_id, card_no). Rows are cut
    into hash blocks per category, so no category's rows meet in one task; a
    running total over the small block table gives each block its offset.
    """
    h = F.xxhash64(F.lit(seed), F.col("fetch_id"), F.col("card_no"))
    rows = keyed_catalog.withColumn("__h", h).withColumn("__blk", F.shiftright(F.col("__h"), 64 - block_bits))
    sizes = rows.groupBy("product_type", "__blk").agg(F.count(F.lit(1)).alias("__n"))
    per_cat = Window.partitionBy("product_type").orderBy("__blk")
    offsets = (sizes.withColumn("__off", F.coalesce(F.sum("__n").over(
                   per_cat.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("__c", F.sum("__n").over(Window.partitionBy("product_type"))).drop("__n"))
    inner = Window.partitionBy("product_type", "__blk").orderBy("__h", "fetch_id", "card_no")
    return (rows.join(offsets, ["product_type", "__blk"])
            .select("product_type", "product_id", "product_price",
                    (F.col("__off") + F.row_number().over(inner)).alias("__r"), F.col("__c").alias("__c")))


def sample_interest_candidates(users: DataFrame, keyed_catalog: DataFrame, seed: int = R.DEFAULT_SEED,
                               low: int = 5, high: int = 10) -> DataFrame:
    """The stratified candidate sample, generated without building every (user, product) pair.

    A (user, category) group has n = u * c rows: the user's u records listing
    the category times the category's c catalogue rows. It keeps
    m = round_half_even(k / 10.0 * n) of them, k in [low, high] drawn from a
    seeded hash of the group. The group's rows are taken in the order (catalogue
    row number, user copy), starting at a seeded offset in the category's
    numbering and wrapping around, and the first m are kept; a join on
    (category, row number) fetches just those rows. Each user gets a different
    stretch of the category, the result is a subset of the pairs with repeats
    counted separately, and it does not depend on partitioning.
    """
    numbered = number_catalog_rows(keyed_catalog, seed)
    sizes = numbered.select("product_type", "__c").distinct()
    groups = (users.select("user_id", F.explode("product_type_list").alias("product_type"))
              .groupBy("user_id", "product_type").agg(F.count(F.lit(1)).alias("__u"))
              .join(sizes, "product_type"))
    k = group_share_tenths(seed, [F.col("user_id"), F.col("product_type")], low, high).cast("double")
    keep = F.bround(k / F.lit(10.0) * (F.col("__u") * F.col("__c")), 0).cast("long")
    start = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("user_id"), F.col("product_type")), F.col("__c"))
    positions = (groups.withColumn("__m", keep).filter(F.col("__m") > 0)
                 .withColumn("__start", start)
                 .select("user_id", "product_type", "__u", "__c", "__start",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("__m") - 1)).alias("__p")))
    wanted = positions.select(
        "user_id", "product_type",
        (F.pmod(F.col("__start") + F.floor(F.col("__p") / F.col("__u")), F.col("__c")) + 1).alias("__r"))
    return (wanted.join(numbered.drop("__c"), ["product_type", "__r"])
            .select("user_id", "product_type", "product_id", "product_price"))


# Reference SQL (DuckDB) of the action fact; needs the CTEs of users and catalog.
ACTION_FACT_SQL = r"""
log_dedup AS (
  SELECT DISTINCT ON (log_id) log_id, user_id, product_id, action, ts, recv_ts
  FROM action_log ORDER BY log_id
),
action_info AS (
  SELECT l.user_id, u.user_name, u.user_age, u.user_gender, u.user_wage, l.product_id,
         p.product_type, p.user_type, l.action,
         CAST(CASE l.action WHEN '浏览' THEN 1 WHEN '收藏' THEN 2 WHEN '分享' THEN 3
                            WHEN '推荐' THEN 4 WHEN '购买' THEN 5 END AS INTEGER) AS action_score,
         strftime(l.ts, '%Y-%m-%d %H:%M') AS action_time,
         CASE WHEN hour(l.ts) <= 8 THEN '00~08时' WHEN hour(l.ts) <= 13 THEN '08~13时'
              WHEN hour(l.ts) <= 20 THEN '13-20时' WHEN hour(l.ts) <= 23 THEN '20-23时' END AS action_range,
         l.ts, l.log_id
  FROM log_dedup l
  JOIN canonical_users u ON l.user_id = u.user_id
  JOIN product_lookup p ON l.product_id = p.product_id
)
"""


def fact_sql(body: str) -> str:
    """A full reference query over the action fact: all base CTEs, then ``body``."""
    from .catalog import CARDS_SQL
    from .users import USER_ROWS_SQL
    return "WITH " + USER_ROWS_SQL + "," + CARDS_SQL + "," + ACTION_FACT_SQL + body


ACTION_FACT_BUILD_SQL = fact_sql("""
SELECT user_id, user_name, user_age, user_gender, user_wage, product_id, product_type, user_type,
       action, action_score, action_time, action_range FROM action_info""")

ACTION_LOG_DEDUP_SQL = """
SELECT DISTINCT ON (log_id) log_id, user_id, product_id, action, ts, recv_ts
FROM action_log ORDER BY log_id"""

ACTION_QUARANTINE_SQL = fact_sql("""
SELECT l.log_id, l.user_id, l.product_id, l.action, l.ts,
       CASE WHEN l.user_id IS NULL THEN 'user_missing'
            WHEN l.user_id NOT IN (SELECT user_id FROM user_info) THEN 'user_unknown'
            WHEN l.product_id IS NULL THEN 'product_missing'
            WHEN l.product_id NOT IN (SELECT product_id FROM product_info) THEN 'product_unknown'
            WHEN l.action NOT IN ('浏览', '收藏', '分享', '推荐', '购买') THEN 'action_unknown'
            WHEN l.ts IS NULL THEN 'time_missing' END AS reason
FROM log_dedup l WHERE reason IS NOT NULL""")

ACTION_DATE_SPINE_SQL = """
SELECT user_id, CAST(unnest(generate_series(CAST(as_of - INTERVAL 6 MONTH AS DATE), as_of, INTERVAL 1 DAY)) AS DATE) AS action_day
FROM (SELECT user_id, CAST(max(ts) AS DATE) AS as_of FROM action_log
      WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id)"""


def _users_and_catalog_sql(body: str) -> str:
    from .catalog import CARDS_SQL
    from .users import USER_ROWS_SQL
    return "WITH " + USER_ROWS_SQL + "," + CARDS_SQL + body


INTEREST_PRODUCT_CANDIDATES_SQL = _users_and_catalog_sql("""
SELECT u.user_id, p.product_type, p.product_id, p.product_price
FROM (SELECT user_id, unnest(product_type_list) AS product_type FROM user_info) u
JOIN product_info p ON u.product_type = p.product_type""")
