"""Money types and exactly rounded measures.

Money is carried as ``decimal(18,4)`` from load onwards, so sums are exact.
Rounding is half away from zero (``round`` on a decimal).  Ratios and means
are rounded with integer arithmetic: both sides are scaled to integers ``a``
and ``b`` and the rounded quotient is ``(2*|a| + |b|) div (2*|b|)`` with the
sign restored.  This avoids the double rounding that Spark's decimal division
would introduce (it first rounds a quotient to six decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
LINE_PROFIT = DecimalType(18, 2)
_WIDE_INT = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` decimals."""
    return F.round(_col(c), scale)


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def r2_double(c: Column | str, scale: int = 2) -> Column:
    """Rounded decimal, reported as a double."""
    return as_double(r2(c, scale))


def sum_r2(c: Column | str) -> Column:
    """``r2(sum(c))`` of an exact decimal, as a double; NULL when all are NULL."""
    return r2_double(F.sum(_col(c)))


def _wide(c: Column) -> Column:
    return c.cast(_WIDE_INT)


def _scaled_int(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as a wide integer; exact when ``c`` has at most ``scale`` decimals."""
    if scale:
        c = c * F.lit(10**scale)
    return _wide(c)


def integer_quotient(top: Column, bottom: Column) -> Column:
    """``top div bottom`` for non-negative wide integers; NULL for a zero divisor.

    The remainder is removed first, so the decimal division is exact.
    """
    bottom = F.when(bottom != 0, bottom)
    return _wide((top - top % bottom) / bottom)


def exact_ratio(
    num: Column,
    den: Column,
    num_scale: int,
    den_scale: int = 0,
    factor: int = 1,
    digits: int = 2,
) -> Column:
    """``round(factor * num / den, digits)`` half away from zero, as a double.

    ``num`` and ``den`` are exact decimals (or integers) with at most
    ``num_scale`` and ``den_scale`` decimals.  A zero or NULL divisor gives NULL.
    """
    a = _scaled_int(num, num_scale)
    b = _scaled_int(den, den_scale)
    shift = factor * 10**digits
    if den_scale > num_scale:
        shift *= 10 ** (den_scale - num_scale)
    elif num_scale > den_scale:
        b = _wide(b * F.lit(10 ** (num_scale - den_scale)))
    a = _wide(a * F.lit(shift))
    q = integer_quotient(_wide(F.abs(a) * 2 + F.abs(b)), _wide(F.abs(b) * 2))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10**digits))


def mean_r2(total: Column, count: Column, scale: int) -> Column:
    """``r2(total / count)``: a rounded mean from an exact sum and a count."""
    return exact_ratio(total, count, num_scale=scale, den_scale=0)


def avg_r2(c: Column | str, scale: int) -> Column:
    """Rounded mean of the non-NULL values of a decimal column with ``scale`` decimals."""
    c = _col(c)
    return mean_r2(F.sum(c), F.count(c), scale)


def margin_percent(profit_total: Column, sales_total: Column, profit_scale: int, sales_scale: int) -> Column:
    """``r2(100 * profit / sales)``; NULL when sales is zero or NULL."""
    return exact_ratio(profit_total, sales_total, profit_scale, sales_scale, factor=100)
