"""Tag history: which tags every user had when, one row for each unbroken stretch of time.

The history is a table with a folder for each computation. A computation reads the folder before it,
closes the tags that ended, adds those that are new, and writes its own folder; running it again replaces
that folder only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules as R
from ..session import stage
from . import tags as TG

_KEY = ["user_id", "tag_kind", "tag"]
_SCHEMA = "user_id long, tag_kind string, tag string, valid_from date, valid_to date"


def _folder(target: str, day: dt.date) -> str:
    return f"{target.rstrip('/')}/computed={day.isoformat()}"


def read_history(spark: SparkSession, target: str, day: dt.date | None) -> DataFrame:
    """The history as the computation of ``day`` left it; empty where there was none."""
    if day is not None:
        try:
            return spark.read.schema(_SCHEMA).parquet(_folder(target, day))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.createDataFrame([], _SCHEMA)


def extend_history(target: str, tags: DataFrame, day: dt.date, previous: dt.date | None) -> DataFrame:
    """Add the stacked ``tags`` of ``day`` to the history that the computation of ``previous`` left."""
    spark = tags.sparkSession
    before = read_history(spark, target, previous)
    now = tags.select(*_KEY, F.lit(True).alias("held"))
    open_rows = before.filter(F.col("valid_to").isNull()).join(now, _KEY, "full")
    at = F.lit(day)
    continued = open_rows.select(
        *_KEY, F.coalesce("valid_from", at).alias("valid_from"), F.when(F.col("held").isNull(), at).alias("valid_to"))
    (before.filter(F.col("valid_to").isNotNull()).unionByName(continued)
     .write.mode("overwrite").parquet(_folder(target, day)))
    return read_history(spark, target, day)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first of every month after ``first``, up to the first one after ``last``."""
    found, year, month = [], first.year, first.month
    while not found or found[-1] <= last:
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        found.append(dt.date(year, month, 1))
    return found


def monthly_tag_history(fact: DataFrame, target: str, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """The tags as they stood on the first of every month, from an action fact with its arrival times (``recv_ts``).

    The fact is read once: scores and counts add up, so each month's tags come from the sums per user and
    month of arrival.
    """
    month = F.trunc("recv_ts", "month")
    activity = stage(TG.activity(fact, month.alias("arrived")), "monthly-activity")
    first, last = activity.agg(F.min("arrived"), F.max("arrived")).first()
    days = month_starts(first, last) if first else []
    history, previous = read_history(fact.sparkSession, target, None), None
    for day in days:
        so_far = activity.filter(F.col("arrived") < F.lit(day))
        history = extend_history(target, TG.tags_of(so_far, rules), day, previous)
        previous = day
    return history
