"""Sales: what was bought at which price, by whom, and whom a lower price may bring back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..operators.asof import latest_before
from ..operators.ranking import global_rank

MONEY = "decimal(28,2)"


def price_times(cards: DataFrame) -> DataFrame:
    """The least price of every product at each time it was fetched (product_id, ts, price)."""
    return (cards.groupBy("product_id", F.col("fetched_at").alias("ts"))
            .agg(F.min("product_price").alias("price")))


def monthly_sales_report(timed_fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per month and category, with totals where either is null.

    A purchase is worth the latest price fetched by then, or the first one where all came later.
    """
    prices = price_times(cards)
    first = (prices.groupBy("product_id").agg(F.min_by("price", "ts").alias("price"))
             .select("product_id", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("ts"), "price"))
    bought = (timed_fact.filter((F.col("action") == R.PURCHASE) & F.col("ts").isNotNull())
              .select("log_id", "user_id", "product_id", "product_type", "ts"))
    worth = latest_before(bought, prices.unionByName(first), ["product_id"], "ts", same_time=True)
    month = F.format_string("%04d-%02d", F.year("ts"), F.month("ts"))
    # One row per user first, so that counting distinct buyers for every total stays cheap.
    per_user = (worth.groupBy(month.alias("month"), "product_type", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("last_price").cast(MONEY)).alias("worth")))
    return per_user.cube("month", "product_type").agg(
        F.sum("n").alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum("worth").cast("decimal(38,2)").alias("revenue"))


def price_drop_alerts(timed_fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Users who favourited a product, haven't bought it since, and could now have it cheaper."""
    def latest(action: str):
        return F.max(F.when(F.col("action") == action, F.col("ts")))

    waiting = (timed_fact.filter(F.col("action").isin(R.FAVOURITE, R.PURCHASE)).groupBy("user_id", "product_id")
               .agg(latest(R.FAVOURITE).alias("ts"), latest(R.PURCHASE).alias("bought"))
               .filter(F.col("ts").isNotNull() & (F.col("bought").isNull() | (F.col("bought") < F.col("ts"))))
               .drop("bought"))
    prices = price_times(cards)
    now = prices.groupBy("product_id").agg(F.max_by("price", "ts").alias("price_now"))
    return (latest_before(waiting, prices, ["product_id"], "ts", same_time=True)
            .filter(F.col("last_price").isNotNull()).join(now, "product_id")
            .filter(F.col("price_now") < F.col("last_price"))
            .select("user_id", "product_id", F.col("ts").alias("favourited_at"),
                    F.col("last_price").alias("price_then"), "price_now"))


def rfm_scores(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Every purchaser scored 1 to 5 by how recently, how often and for how much they bought.

    Each fifth of the purchasers gets one score, 5 for the best; equal values go by user_id.
    """
    bought = (fact.filter(F.col("action") == R.PURCHASE).groupBy("user_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n"), F.max("action_time").alias("last"))
              .join(prices, "product_id", "left"))
    ranked = bought.groupBy("user_id").agg(
        F.max("last").alias("last_purchase"), F.sum("n").alias("purchases"),
        F.sum(F.col("price").cast(MONEY) * F.col("n")).cast("decimal(38,2)").alias("spend"))
    scores = {"recency_score": "last_purchase", "frequency_score": "purchases", "monetary_score": "spend"}
    for name, value in scores.items():
        ranked = global_rank(ranked, [F.col(value).desc_nulls_last(), F.col("user_id").asc()], "__rank", total_col="__n")
        fifth = F.ceil(5 * F.col("__rank") / F.col("__n"))
        ranked = ranked.withColumn(name, (6 - fifth).cast("int")).drop("__rank", "__n")
    return ranked.select("user_id", "last_purchase", "purchases", "spend", *scores)


# Reference SQL (DuckDB) over the action fact.
_PRICES = """
, prices AS (
  SELECT replace(replace(link, 'https://item.example.com/', ''), '.html', '') AS product_id, fetched_at,
         min(product_price) AS price
  FROM judged_cards WHERE reason IS NULL GROUP BY 1, 2)"""

MONTHLY_SALES_REPORT_BODY = _PRICES + """
, worth AS (
  SELECT strftime(a.ts, '%Y-%m') AS month, a.product_type, a.user_id,
         CAST((SELECT p.price FROM prices p WHERE p.product_id = a.product_id
               ORDER BY p.fetched_at <= a.ts DESC,
                        CASE WHEN p.fetched_at <= a.ts THEN epoch_us(a.ts) - epoch_us(p.fetched_at)
                             ELSE epoch_us(p.fetched_at) END LIMIT 1) AS DECIMAL(28,2)) AS price
  FROM action_info a WHERE a.action = '购买' AND a.ts IS NOT NULL)
SELECT month, product_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue
FROM worth GROUP BY CUBE (month, product_type) HAVING count(*) > 0"""

PRICE_DROP_ALERTS_BODY = _PRICES + """
, fav AS (
  SELECT user_id, product_id, max(ts) FILTER (WHERE action = '收藏') AS favourited_at,
         max(ts) FILTER (WHERE action = '购买') AS bought
  FROM action_info GROUP BY 1, 2)
SELECT * FROM (
  SELECT user_id, product_id, favourited_at,
         (SELECT arg_max(p.price, p.fetched_at) FROM prices p
          WHERE p.product_id = f.product_id AND p.fetched_at <= f.favourited_at) AS price_then,
         (SELECT arg_max(p.price, p.fetched_at) FROM prices p WHERE p.product_id = f.product_id) AS price_now
  FROM fav f WHERE favourited_at IS NOT NULL AND (bought IS NULL OR bought < favourited_at))
WHERE price_now < price_then"""

RFM_SCORES_BODY = """
, cheapest AS (SELECT product_id, CAST(min(product_price) AS DECIMAL(28,2)) AS price FROM product_info GROUP BY 1),
p AS (
  SELECT user_id, max(action_time) AS last_purchase, count(*) AS purchases, CAST(sum(price) AS DECIMAL(38,2)) AS spend
  FROM action_info LEFT JOIN cheapest USING (product_id) WHERE action = '购买' GROUP BY user_id)
SELECT *, CAST(6 - ceil(5 * row_number() OVER (ORDER BY last_purchase DESC NULLS LAST, user_id) / count(*) OVER ()) AS INTEGER)
            AS recency_score,
       CAST(6 - ceil(5 * row_number() OVER (ORDER BY purchases DESC, user_id) / count(*) OVER ()) AS INTEGER) AS frequency_score,
       CAST(6 - ceil(5 * row_number() OVER (ORDER BY spend DESC, user_id) / count(*) OVER ()) AS INTEGER) AS monetary_score
FROM p"""
