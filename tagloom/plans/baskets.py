"""Products that the same users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..session import stage

# Products of one purchaser that meet in one task; larger baskets are cut into parts that meet in pairs.
PART_PRODUCTS = 64


def frequent_pairs(baskets: DataFrame, group: str, item: str, least: int,
                   part_items: int = PART_PRODUCTS) -> DataFrame:
    """Unordered pairs (a < b) of items that at least ``least`` groups hold both, with the ``count`` of these groups.

    ``baskets`` has one row for each group and item. Items too rare for any such pair are dropped first.
    Then baskets are cut into parts of about ``part_items`` by a hash of the item, and every two parts of a
    basket meet under a key of their own, so the pairs of a huge basket are made and counted by many tasks.
    """
    common = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= least).select(item)
    kept = baskets.join(common, item, "left_semi")
    parts = kept.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / part_items).cast("int").alias("__parts"))
    cut = kept.join(parts.filter(F.col("__parts") > 0), group).withColumn(
        "__part", F.pmod(F.xxhash64(item), F.col("__parts")).cast("int"))
    # An item goes to the meetings (its part, q) and (q, its part): as the first member when its part is the smaller.
    met = cut.select(group, item, "__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__other"))
    meeting = [group, "__low", "__high"]
    met = met.select(group, item, F.least("__part", "__other").alias("__low"), F.greatest("__part", "__other").alias("__high"),
                     "__part")
    gathered = met.groupBy(*meeting).agg(F.collect_list(F.struct(F.col(item), F.col("__part"))).alias("__items"))
    # Within a meeting of two parts only pairs across them count; a part's own pairs are made where it meets itself.
    first = gathered.select("__low", "__high", "__items", F.explode("__items").alias("__a"))
    partners = F.filter("__items", lambda b: (b[item] > F.col("__a")[item]) & (
        (F.col("__low") == F.col("__high")) | (b["__part"] != F.col("__a")["__part"])))
    pairs = first.select(F.col("__a")[item].alias("a"), F.explode(F.transform(partners, lambda b: b[item])).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") >= least)


def products_bought_together(fact: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all purchasers bought both, in both directions.

    ``confidence`` is the share of the first product's buyers who also bought the other, ``lift`` how many times
    as large that is as the other's share among all purchasers.
    """
    bought = stage(fact.filter(F.col("action") == R.PURCHASE).select("user_id", "product_id").distinct(), "baskets")
    purchasers = bought.select("user_id").distinct().count()
    # Whole millionths keep the limit exact where the share is a round decimal number.
    least = max(-(-round(min_support * 1_000_000) * purchasers // 1_000_000), 1)
    pairs = stage(frequent_pairs(bought, "user_id", "product_id", least), "frequent-pairs")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    both = (pairs.select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), F.col("count").alias("buyers"))
            .unionByName(pairs.select(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"),
                                      F.col("count").alias("buyers"))))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("m"))
    return (both.join(buyers, "product_id").join(others, "other_product_id")
            .select("product_id", "other_product_id", "buyers", (F.col("buyers") / F.col("n")).alias("confidence"),
                    (F.col("buyers") * F.lit(purchasers).cast("long") / (F.col("n") * F.col("m"))).alias("lift")))


# Reference SQL (DuckDB) over the action fact.
PRODUCTS_BOUGHT_TOGETHER_BODY = """
, bought AS (SELECT DISTINCT user_id, product_id FROM action_info WHERE action = '购买'),
total AS (SELECT count(DISTINCT user_id) AS n FROM bought),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS buyers,
       count(*) / any_value(x.n) AS confidence, count(*) * (SELECT n FROM total) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING 1000 * count(*) >= (SELECT n FROM total)"""
