"""Exact rounding rules used by the stored measures.

Spark's decimal ``avg`` keeps only four extra digits before a later cast
rounds again, which can round twice. These helpers round a ratio of integers
once, in integer arithmetic, so the stored value is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(num: Column, den: Column) -> Column:
    """Exact ``floor(num / den)`` of whole numbers (den > 0), as a long.

    The remainder is taken off first, so the decimal division is exact however
    large the operands; dividing first and flooring could be off by one once
    the quotient's fraction falls below the division's six decimals.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("long")


def div_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (den > 0)."""
    return F.signum(num).cast("long") * floor_div(F.abs(num) * 2 + den, den * 2)


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up (towards +infinity) to a whole number (den > 0)."""
    return floor_div(num * 2 + den, den * 2)


def scaled(units: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of ``10**-scale`` units into ``decimal(precision, scale)``."""
    return (units.cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def mean_half_away(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean of decimal values of ``scale`` digits, rounded once, half away from zero.

    ``total`` is the decimal sum and ``count`` the number of summed values;
    the result is NULL when ``count`` is zero or ``total`` is NULL.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    return F.when(count > 0, scaled(div_half_away(units, count), scale, precision))


def to_decimal_half_up(x: Column, precision: int, scale: int) -> Column:
    """A double as ``decimal(precision, scale)``, rounded half up on its decimal form.

    Spark reads a double through its shortest round-trip text, so 2.675
    becomes 2.68 rather than following the binary value 2.67499...; values
    out of range become NULL.
    """
    return F.round(x.try_cast("decimal(38,18)"), scale).try_cast(f"decimal({precision},{scale})")


def js_round_tenths_pct(max_price: Column, price: Column) -> Column:
    """Percent by which ``price`` undercuts ``max_price``, to one decimal.

    Evaluated in doubles in the order ``floor((m - p) / m * 1000 + 0.5) / 10``,
    so halves round towards +infinity (-6.25 gives -6.2); 0 unless both are
    positive.
    """
    m = max_price.cast("double")
    p = price.cast("double")
    pct = F.floor((m - p) / m * 1000 + 0.5) / 10
    return F.when((m > 0) & (p > 0), pct).otherwise(F.lit(0.0))
