"""Visit sessions: a user's actions separated by gaps longer than a limit.

Cutting sessions needs each user's actions in time order, and one user can
hold a large share of the log, so ordering all of a user's rows in one task
does not scale. Sessions are first cut inside (user, hour) buckets, which
bounds any one task by an hour of one user's actions; the partial sessions (a
far smaller table) are then ordered per user and merged across bucket edges
wherever the gap between them is within the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MINUTES = 30


def _micros(ts):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def sessions(log_dedup: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, session_start, session_end, actions."""
    gap = gap_minutes * 60 * 1000000
    rows = (log_dedup.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", "ts", _micros("ts").alias("__t"))
            .withColumn("__bucket", F.date_trunc("HOUR", F.col("ts"))))
    in_bucket = Window.partitionBy("user_id", "__bucket").orderBy("__t")
    local = (rows.withColumn("__new", F.coalesce(F.col("__t") - F.lag("__t").over(in_bucket) > gap, F.lit(True)))
             .withColumn("__local", F.sum(F.col("__new").cast("int")).over(in_bucket))
             .groupBy("user_id", "__bucket", "__local")
             .agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.count(F.lit(1)).alias("__n")))
    per_user = Window.partitionBy("user_id").orderBy("__first", "__bucket", "__local")
    merged = (local.withColumn("__prev_end", F.max("__last").over(per_user.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("__new", F.coalesce(F.col("__first") - F.col("__prev_end") > gap, F.lit(True)))
              .withColumn("__session", F.sum(F.col("__new").cast("int")).over(per_user)))
    start = "timestampadd(MICROSECOND, {}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return (merged.groupBy("user_id", "__session")
            .agg(F.min("__first").alias("__s"), F.max("__last").alias("__e"), F.sum("__n").alias("actions"))
            .select("user_id", F.expr(start.format("__s")).alias("session_start"),
                    F.expr(start.format("__e")).alias("session_end"), F.col("actions").cast("long")))


def user_session_stats(log_dedup: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per acting user: sessions, actions, mean and longest session length in minutes."""
    minutes = F.expr("timestampdiff(MICROSECOND, session_start, session_end)") / F.lit(60_000_000.0)
    return (sessions(log_dedup, gap_minutes).withColumn("__m", minutes)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("actions").cast("long").alias("actions"),
                 F.avg("__m").alias("avg_session_minutes"), F.max("__m").alias("max_session_minutes")))
