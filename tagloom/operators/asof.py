"""As-of joins: to every event the latest earlier one of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(time: str) -> Column:
    """A zone-less timestamp as microseconds, whatever the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{time}`)")


def latest_before(events: DataFrame, earlier: DataFrame, keys: Sequence[str], time: str, tie: str | None = None,
                  same_time: bool = False, bucket_hours: int = 24, prefix: str = "last_") -> DataFrame:
    """Add to every row of ``events`` the row of ``earlier`` with equal ``keys`` and the latest smaller ``time``.

    With ``same_time`` an equal time fits too. Among equal times the greatest ``tie`` wins. The other columns of ``earlier`` are added under ``prefix``, null where
    no row fits; ``events`` keeps all its rows. Rows with a null key or time match nothing.

    A key's rows don't meet in one task: they are cut into time buckets, each bucket is searched on its
    own, and only the latest row of every bucket is carried on to later ones. So a key holding a large share of all
    rows is spread over as many tasks as it has buckets.
    """
    keys = list(keys)
    width = bucket_hours * 3_600_000_000
    first = [time, *([tie] if tie else [])]
    carried = first + [c for c in earlier.columns if c not in (*keys, *first)]
    found = F.struct(*[F.col(c) for c in carried])
    usable = F.col(time).isNotNull()
    for key in keys:
        usable &= F.col(key).isNotNull()

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__at", _micros(time)).withColumn("__bucket", F.floor(F.col("__at") / width))

    # The latest row of every bucket, combined before the shuffle, is offered to all later buckets.
    offers = placed(earlier.filter(usable)).withColumn("__found", found)
    asked = placed(events.filter(usable))
    ends = (offers.groupBy(*keys, "__bucket").agg(F.max("__found").alias("__end"))
            .unionByName(asked.select(*keys, "__bucket").distinct(), allowMissingColumns=True)
            .groupBy(*keys, "__bucket").agg(F.max("__end").alias("__end")))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (ends.withColumn("__carried", F.max("__end").over(before)).filter(F.col("__carried").isNotNull())
             .select(*keys, "__bucket", "__carried"))

    event = F.struct(*[F.col(c) for c in events.columns])
    both = (asked.select(*keys, "__bucket", "__at", event.alias("__event"))
            .unionByName(offers.select(*keys, "__bucket", "__at", "__found"), allowMissingColumns=True))
    # A range frame up to one microsecond earlier leaves out rows of the same time.
    inside = (Window.partitionBy(*keys, "__bucket").orderBy("__at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow if same_time else -1))
    searched = (both.withColumn("__inside", F.max("__found").over(inside)).filter(F.col("__event").isNotNull())
                .join(carry, [*keys, "__bucket"], "left")
                .select("__event", F.coalesce("__inside", "__carried").alias("__best")))
    unusable = events.filter(~usable).select(event.alias("__event"))
    return (searched.unionByName(unusable, allowMissingColumns=True)
            .select("__event.*", *[F.col("__best")[c].alias(prefix + c) for c in carried]))
