"""Ranking operators: top-k per group and a global rank that does not use one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "position") -> DataFrame:
    """Number rows within each group by ``order`` and keep positions 1..k.

    A literal k lets Spark plan a group limit below the window, so each task keeps
    at most k rows per group before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every group by ``order``; the ordering must break all ties."""
    return top_k_per_group(df, group_cols, order, 1, "__pos").drop("__pos")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Number all rows 1..N by ``order``, which must break all ties.

    A plain ``row_number()`` over an unpartitioned window sends every row to one task. Instead rows are
    range-partitioned and sorted, so a row's number is its place in its partition plus the rows of all
    earlier partitions. Only one row per partition is summed up in one task, whatever the keys look
    like. With ``total_col`` the number of rows N is attached to every row.
    """
    # Written once: the places hold only for one and the same dealing of rows to partitions.
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__place", F.monotonically_increasing_id()), "ranked")
    placed = (placed.withColumn("__part", F.shiftright("__place", 33))
              .withColumn("__place", F.col("__place").bitwiseAND((1 << 33) - 1)))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
        *([F.sum("__n").over(Window.partitionBy()).alias(total_col)] if total_col else []))
    # One row per partition, so small enough to broadcast at any size.
    return (placed.join(F.broadcast(offsets), "__part")
            .withColumn(rank_col, F.col("__before") + F.col("__place") + 1).drop("__part", "__place", "__before"))


def dense_index(df: DataFrame, key_col: str, index_col: str = "idx", blocks: int = 4096) -> DataFrame:
    """Give every distinct key a unique integer 0..N-1 without sending all keys to one task.

    Keys are spread over ``blocks`` hash blocks; a running total over the small
    table of block sizes gives each block its offset, and keys are numbered
    inside their block. Works for keys of any type.
    """
    keys = df.select(key_col).distinct().withColumn("__b", F.pmod(F.xxhash64(key_col), F.lit(blocks)))
    sizes = keys.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__o", F.coalesce(F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0))).drop("__n")
    inner = Window.partitionBy("__b").orderBy(key_col)
    return (keys.join(offsets, "__b")
            .select(key_col, (F.col("__o") + F.row_number().over(inner) - 1).cast("int").alias(index_col)))
