"""Rounding and ratio helpers.

Warehouse figures round half away from zero (Spark's ``round``); funnel
percentages round half to even on the scaled value, as NumPy's ``rint`` does.
Divisions never raise: an empty denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_away(x: Column, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(x, digits)


def round_days(x: Column) -> Column:
    """Fractional days rounded half away from zero, as a whole number."""
    return F.round(x, 0).cast("bigint")


def rint_1dp(x: Column) -> Column:
    """Round to one decimal, half to even on x * 10."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """num / den x 100 as a double, null when den is 0 or null."""
    return ratio(num, den) * F.lit(100.0)


def zero_filled(name: str) -> Column:
    """A count column after a left join: null becomes 0, as bigint."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")
