"""User fields: number parsing, age and wage bands, active hours, eligibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules as R

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def strip_edges(c: Column) -> Column:
    """Remove spaces at both ends."""
    return F.trim(c)


def parse_int_truncated(c: Column) -> Column:
    """Decimal text (edge spaces removed) to INT truncated toward zero, else null."""
    text = strip_edges(c)
    # The digits before the point, so that no fraction is ever rounded up; ".5" has none.
    whole = F.regexp_replace(F.regexp_extract(text, r"^[+-]?[0-9]*", 0), r"^[+-]?$", "0")
    return F.when(text.rlike(DECIMAL_PATTERN), whole.try_cast("int"))


def parse_decimal_double(c: Column) -> Column:
    """Decimal text (edge spaces removed) to DOUBLE, else null; '1,299.00' is null."""
    text = strip_edges(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def age_band(age: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Age band label; null for a null age."""
    expr = None
    for label, low, high, _, _ in rules.age_bands:
        cond = age <= high if low is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age.isNotNull(), rules.other_age_band[0])


def active_hours(age: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Struct(start, end) of the hours a user of this age is active; end exclusive."""
    expr = None
    for _, low, high, start, end in rules.age_bands:
        cond = age <= high if low is None else age.between(low, high)
        value = F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    _, start, end = rules.other_age_band
    return expr.when(age.isNotNull(),
                     F.struct(F.lit(start).alias("start"), F.lit(end).alias("end")))


def wage_band(wage: Column, rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Wage band label; null for a null wage."""
    expr = None
    for label, high in rules.wage_bands:
        expr = F.when(wage <= high, label) if expr is None else expr.when(wage <= high, label)
    return expr.when(wage.isNotNull(), rules.high_wage_band)


def category_eligible(product_type: str, age: Column, gender: Column, wage: Column,
                      rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Whether a user qualifies for one category; a null age or wage meets no limit."""
    limits = dict(rules.eligibility).get(product_type)
    if limits is None:
        return F.lit(False)
    fits = F.lit(True) if limits.oldest is None else age <= limits.oldest
    for name, oldest in limits.oldest_by_gender:
        fits = F.when(gender.eqNullSafe(name), F.lit(False) if oldest is None else age <= oldest).otherwise(fits)
    if limits.youngest is not None:
        fits &= age >= limits.youngest
    if limits.least_wage is not None:
        fits &= wage >= limits.least_wage
    return F.coalesce(fits, F.lit(False))


def eligible_categories(age: Column, gender: Column, wage: Column,
                        rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Array of the categories a user qualifies for, in category order."""
    ordered = sorted(rules.categories)
    return F.array_compact(F.array(*[
        F.when(category_eligible(name, age, gender, wage, rules), F.lit(name))
        for _, name, _ in ordered]))


def eligible_for(product_type: Column, age: Column, gender: Column, wage: Column,
                 rules: R.ProfileRules = R.DEFAULT_RULES) -> Column:
    """Whether the category in a column is open to the user in the row."""
    expr = None
    for _, name, _ in rules.categories:
        cond = product_type == name
        value = category_eligible(name, age, gender, wage, rules)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.coalesce(expr, F.lit(False))
