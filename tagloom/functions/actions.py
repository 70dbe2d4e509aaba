"""Action fields: score, formatted time, hour bucket, visitor and tier labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules as R


def action_score(action: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Weight of an action; null for any text outside the known actions."""
    mapping = F.create_map(*chain.from_iterable((F.lit(a), F.lit(s)) for a, s in rules.action_scores))
    return F.try_element_at(mapping, action).cast("int")


def known_action(action: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    return F.coalesce(action.isin([a for a, _ in rules.action_scores]), F.lit(False))


def action_time_text(ts: Column) -> Column:
    """Event time as 'yyyy-MM-dd HH:mm', zero padded; null for null.

    Built from the wall-clock fields: ``date_format`` would pass a zone-less
    time through the session zone and shift times inside a daylight-saving gap.
    """
    text = F.format_string("%04d-%02d-%02d %02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
                           F.hour(ts), F.minute(ts))
    return F.when(ts.isNotNull(), text)


def hour_bucket_of_hour(hour: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    expr = None
    for label, first, last in rules.hour_buckets:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def hour_bucket(ts: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Hour-of-day bucket label of a timestamp; null for null."""
    return hour_bucket_of_hour(F.hour(ts), rules)


def visitor_label(action_range: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Visitor label of an hour bucket; anything unknown, null included, is the evening label."""
    expr = None
    for bucket, label in rules.visitor_labels:
        cond = action_range.eqNullSafe(bucket)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.other_visitor_label)


def tier_label(position: Column, total: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Consumption tier of a 1-based position among ``total`` purchasers.

    Position p is in a tier of share s percent when 100 p <= s N, compared as
    exact integers.
    """
    p = position.cast("long") * 100
    n = total.cast("long")
    expr = None
    for label, percent in rules.tiers:
        cond = p <= n * percent
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.other_tier)
