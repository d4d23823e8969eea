"""Exact decimal arithmetic for reports: means, percentages and compensation.

Money never passes through doubles.  Spark's ``round(avg(x), 2)`` rounds twice (the mean
of a decimal is first rounded to a few places) and a decimal quotient is rounded to the
scale Spark picks for it, so the rounded ratios here are computed in whole cents with an
exact integer quotient, then rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.schemas import MONEY

MEAN = "decimal(16,2)"
PERCENT = "decimal(20,2)"
_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, multiplier: int = 1, out_type: str = PERCENT) -> Column:
    """``round(multiplier * num / den, 2)``, half away from zero, computed exactly.

    ``num`` and ``den`` may be integers or decimals with at most 2 places.  The result is
    NULL when either side is NULL or ``den`` is 0.
    """
    n = (_col(num) * F.lit(100)).cast(_WIDE)
    d = (_col(den) * F.lit(100)).cast(_WIDE)
    top = F.lit(2 * 100 * multiplier).cast(_WIDE) * F.abs(n) + F.abs(d)
    bottom = F.lit(2).cast(_WIDE) * F.abs(d)
    # top and bottom are positive whole numbers, so (top - top mod bottom) / bottom is exact
    whole_hundredths = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -whole_hundredths).otherwise(whole_hundredths)
    value = (signed / F.lit(100)).cast(out_type)
    return F.when(d != 0, value)


def rounded_mean(c, out_type: str = MEAN) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero to 2 places."""
    c = _col(c)
    return rounded_ratio(F.sum(c), F.count(c), 1, out_type)


def safe_percent(part, whole) -> Column:
    """100 * part / whole, rounded half away from zero to 2 places; NULL when whole is 0 or NULL."""
    return rounded_ratio(part, whole, 100, PERCENT)


def total_compensation(
    gross="regular_gross_paid", ot="total_ot_paid", other="total_other_pay"
) -> Column:
    """Gross plus overtime plus other pay, a missing part counting as 0; never NULL.

    Base salary is not part of compensation.
    """
    zero = F.lit(0).cast(MONEY)
    parts = [F.coalesce(_col(x), zero) for x in (gross, ot, other)]
    return (parts[0] + parts[1] + parts[2]).cast(MONEY)
