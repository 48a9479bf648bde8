"""Exact decimal measures: ratios, rates and means rounded once, half away from zero.

Money and rates never pass through floating point. A ratio casts its
numerator to a fixed-point decimal, divides with `try_divide` (a zero or NULL
divisor gives NULL), rounds once to two places and lands in the output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"
RATE = "decimal(10,2)"


def _dec(c: Column, integral: bool) -> Column:
    return c.try_cast("decimal(20,0)") if integral else c.try_cast("decimal(24,2)")


def ratio(num: Column, den: Column, *, scale: int = 1, num_integral: bool = False,
          den_integral: bool = True, out: str = RATE) -> Column:
    """`scale` × num ÷ den, exact, rounded half away from zero to two places.

    NULL when the divisor is zero or NULL or the numerator is NULL. Values that
    do not fit `out` become NULL rather than failing the job.
    """
    n = _dec(num, num_integral)
    if scale != 1:
        n = n * F.lit(scale).cast("decimal(5,0)")
    d = _dec(den, den_integral)
    if not den_integral:
        # In whole cents the quotient keeps enough digits to be rounded only once.
        n, d = (n * 100).try_cast("decimal(22,0)"), (d * 100).try_cast("decimal(20,0)")
    q = F.try_divide(n, d)
    return F.round(q, 2).try_cast(out)


def rate_or_zero(num: Column, den: Column) -> Column:
    """100 × num ÷ den as a rate, 0 when undefined (attach-rate rule)."""
    return F.coalesce(ratio(num, den, scale=100, num_integral=True), F.lit(0).cast(RATE))


def exact_mean(c: Column, out: str = RATE) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded once to two places.

    `F.avg` would round decimals to a fixed scale before the final rounding,
    which can move a result by one cent; sum ÷ count does not.
    """
    return ratio(F.sum(c), F.count(c), out=out)


def count_when(cond: Column) -> Column:
    """Aggregate: number of rows where `cond` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, value: Column) -> Column:
    """Aggregate: sum of `value` where `cond` holds, NULL over no input."""
    return F.sum(F.when(cond, value))


def rounded_fraction(num: Column, den: Column) -> Column:
    """num ÷ den rounded half up to two places, returned as a double."""
    q = F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))
    return F.round(q, 2).cast("double")
