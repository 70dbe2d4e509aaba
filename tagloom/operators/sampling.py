"""Repeatable sampling: the same seed and input give the same rows on any partitioning.

Rows are ordered by an MD5 hash of the seed and their keys rather than by
``rand(seed)``, whose values depend on how rows fall into partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stable_hash(seed: int, *cols: Column) -> Column:
    """A non-negative BIGINT from the first 8 hex digits of md5('seed|k1|k2|...')."""
    text = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def sample_list(items: Column, k: int, seed: int, key: Column, order: Column | None = None) -> Column:
    """Pick k items of an array without replacement; a list of k or fewer comes back whole.

    Items are ranked by a hash of (seed, key, item); the chosen items keep the
    order of ``order`` (an array of sort keys parallel to items) or the input order.
    """
    ranks = order if order is not None else F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)))
    tagged = F.arrays_zip(items.alias("item"), ranks.alias("ord"))
    hashed = F.transform(tagged, lambda x: F.struct(
        stable_hash(seed, key, x["item"]).alias("h"), x["ord"].alias("ord"), x["item"].alias("item")))
    chosen = F.slice(F.array_sort(hashed), 1, k)
    in_order = F.array_sort(F.transform(chosen, lambda x: F.struct(x["ord"].alias("ord"),
                                                                      x["item"].alias("item"))))
    picked = F.transform(in_order, lambda x: x["item"])
    return F.when(F.size(items) <= k, items).otherwise(picked)


def group_share_tenths(seed: int, cols, low: int = 5, high: int = 10) -> Column:
    """The share k (in tenths, from low to high) a group keeps, from a seeded hash of its key."""
    return F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(high - low + 1))


def stratified_sample(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      seed: int, low: int = 5, high: int = 10) -> DataFrame:
    """Keep an exact, repeatable share of every group.

    Each group of n rows draws k in [low, high] from a seeded hash of the group
    key and keeps round_half_even(k / 10.0 * n) rows: those first in the order
    of a seeded hash of (group, row columns), ties broken by the row columns.
    Copies of one row are distinct rows; which copy is kept does not matter.
    The hashes are ``xxhash64``, computed in generated code for every row.
    """
    key_cols = [F.col(c) for c in group_cols]
    k = group_share_tenths(seed, key_cols, low, high).cast("double")
    w_all = Window.partitionBy(*group_cols)
    row_hash = F.xxhash64(F.lit(seed), *key_cols, *[F.col(c) for c in order_cols])
    w_ord = Window.partitionBy(*group_cols).orderBy(row_hash, *[F.col(c) for c in order_cols])
    kept = F.bround(k / F.lit(10.0) * F.count(F.lit(1)).over(w_all), 0)
    return (df.withColumn("__keep", kept)
            .withColumn("__pos", F.row_number().over(w_ord))
            .filter(F.col("__pos") <= F.col("__keep"))
            .drop("__keep", "__pos"))
