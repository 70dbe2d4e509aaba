"""Calendar operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_back_days(as_of: Column, months: int = 6) -> Column:
    """Array of every date from ``as_of`` minus ``months`` calendar months to ``as_of``.

    A day missing in the earlier month becomes that month's last day, so as of
    2024-08-31 the list starts on 2024-02-29.
    """
    return F.sequence(F.add_months(as_of, -months), as_of)


def day_range(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last``, both included."""
    return F.sequence(first, last)
