"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def hot_key_values(facts: DataFrame, key: str, share: float) -> list:
    """The keys holding at least ``share`` of the non-null rows of ``facts``.

    At most 1 / share keys can qualify, so this small list (100 values for a
    share of 1%) is safe to bring to the driver and to put into the plan.
    Counting is a map-side combined aggregate; the total is a scalar subquery
    over it (its shuffle is reused).
    """
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    hot = counts.filter(F.col("__n") >= F.lit(share) * total).select(key)
    return [row[0] for row in hot.collect()]


def salted_join(facts: DataFrame, dim: DataFrame, key: str, hot: list, salt_by: str,
                salts: int = SALTS) -> DataFrame:
    """Inner join of a large table to a dimension with one row per key, spreading hot keys.

    Rows of a hot key get a salt in [0, salts) from a hash of ``salt_by`` and the
    key's dimension row is repeated once per salt, so a key holding a third of
    the rows is joined by ``salts`` tasks instead of one; other keys keep salt 0.
    Without hot keys this is a plain join. The result equals ``facts.join(dim, key)``.
    """
    if not hot:
        return facts.join(dim, key)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted_facts = facts.withColumn(
        "__salt", F.when(is_hot, F.pmod(F.xxhash64(salt_by), F.lit(salts))).otherwise(F.lit(0).cast("long")))
    salted_dim = dim.withColumn(
        "__salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0))).cast("array<long>")))
    return salted_facts.join(salted_dim, [key, "__salt"]).drop("__salt")
