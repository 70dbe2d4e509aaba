"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), or for many groups
HyperLogLog sketches that start small and grow with their group; quantiles use
Greenwald-Khanna summaries (``percentile_approx``): both are mergeable sketches
that Spark builds per task and combines after the shuffle, so their memory does
not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Sketches of 2 to this power cells at most: a relative standard deviation of about 0.01.
SKETCH_LOG_CELLS = 13
# Quantile summaries keep rank error under 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000
TIER_QUANTILES = (0.5, 0.7, 0.9, 0.99)


def approx_distinct_users_per_product(fact: DataFrame, log_cells: int = SKETCH_LOG_CELLS) -> DataFrame:
    """Most products have few users, for which a sketch of full size would outweigh the users themselves."""
    sketches = fact.groupBy("product_id").agg(F.hll_sketch_agg("user_id", F.lit(log_cells)).alias("users"))
    return sketches.select("product_id", F.greatest(F.hll_sketch_estimate("users"), F.lit(1)).cast("long")
                           .alias("users_estimate"))


def approx_daily_active_users(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (log.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("action_day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate")))


def approx_distinct_words_per_category(words: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return words.groupBy("product_type").agg(
        F.approx_count_distinct("product_word", rsd).cast("long").alias("words_estimate"))


def approx_count_quantiles(counts: DataFrame, column: str = "counts", quantiles=TIER_QUANTILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile q with a value of ``column`` whose rank is close to q of the rows."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = counts.agg(F.percentile_approx(column, qs, accuracy).alias("__v"))
    return summary.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("__v").alias(column)))) \
        .select(F.col("q").cast("double"), F.col(column).cast("long"))


def frequent_products(fact: DataFrame, support: float = 0.001) -> DataFrame:
    """Products with at least ``support`` of all fact rows, with their counts.

    Counting every product with a map-side combined aggregate is exact and costs
    one shuffle of at most (tasks x products) partial counts, which is as cheap
    as merging per-task heavy-hitter sketches; the total is a scalar subquery
    over the same aggregate, whose shuffle Spark reuses.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("actions_estimate"))
    total = counts.select(F.sum("actions_estimate")).scalar()
    return counts.filter(F.col("actions_estimate") >= F.lit(support) * total)
