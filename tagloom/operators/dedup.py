"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies of each other.

    Because copies are equal in every column, this is a plain ``distinct``: a hash
    aggregate on all columns that Spark combines on the map side, which is cheaper
    than keeping the first value of every column per key (a sort aggregate).
    """
    return df.distinct()


def least_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order_cols`` (nulls first), then by the other columns.

    Implemented as a ``min`` over a struct, which Spark aggregates partially on the
    map side, so a key with many rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in list(order_cols) + rest]).alias("__least")
    agg = df.groupBy(*key_cols).agg(F.min(packed).alias("__least"))
    return agg.select(*key_cols, *[F.col("__least")[c].alias(c) for c in list(order_cols) + rest]) \
        .select(*df.columns)
