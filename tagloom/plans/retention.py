"""Retention: how many of the users who came in one month are active again later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

# Months that one whole number holds as bits.
_ERA = 60


def month_index(ts: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_name(index: Column) -> Column:
    """'2024-05' of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def user_retention_cohorts(log: DataFrame) -> DataFrame:
    """Users by the month of their first action, and how many of them act in every later month.

    A cohort has a row for each month up to the last one of the log, also where nobody was active.
    Each user's active months are one bitmap, which tasks combine before the shuffle, so neither copies of
    log rows nor heavy users weigh in. Users with the same months are then counted together.
    """
    month = month_index(F.col("ts"))
    acted = (log.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
             .select("user_id", F.floor(month / _ERA).cast("int").alias("era"), (month % _ERA).alias("bit")))
    bitmaps = (acted.groupBy("user_id", "era").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
               .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("era", "bits"))).alias("bitmap")))
    months = F.flatten(F.transform("bitmap", lambda part: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(_ERA - 1)), lambda bit: F.getbit(part["bits"], bit) == 1),
        lambda bit: part["era"] * _ERA + bit)))
    patterns = stage(bitmaps.groupBy("bitmap").agg(F.count(F.lit(1)).alias("users"))
                     .select(months.alias("months"), "users").withColumn("cohort", F.col("months")[0]), "active-months")

    last = patterns.select(F.max(F.element_at("months", -1))).scalar()
    every = (patterns.groupBy("cohort").agg(F.sum("users").alias("cohort_users"))
             .withColumn("month", F.explode(F.sequence("cohort", last))))
    active = (patterns.select("cohort", "users", F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.sum("users").alias("active")))
    found = F.coalesce("active", F.lit(0))
    return every.join(active, ["cohort", "month"], "left").select(
        month_name(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_later"),
        "cohort_users", found.alias("active_users"), (found / F.col("cohort_users")).alias("retention"))


# Reference SQL (DuckDB) over the raw log.
USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM action_log
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
sizes AS (SELECT c, count(*) AS n FROM c GROUP BY c),
grid AS (SELECT c, n, CAST(unnest(generate_series(c, (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', g.c, g.m) AS INTEGER) AS months_later,
       g.n AS cohort_users, count(a.user_id) AS active_users, count(a.user_id) / g.n AS retention
FROM grid g LEFT JOIN (a JOIN c USING (user_id)) a ON a.c = g.c AND a.m = g.m
GROUP BY g.c, g.m, g.n"""
