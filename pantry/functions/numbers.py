"""Exact rounding of ratios.

Averages and speeds are reported rounded half away from zero to two decimals.
Doing that on a double would round the binary value, which sits just below or
above a tie such as 12.345. These helpers keep numerator and denominator as
integers and decide the rounding with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_units(x, scale_digits: int) -> Column:
    """A decimal value times 10**scale_digits as a whole number of up to 38 digits (exact for decimal input)."""
    return (x * F.lit(10 ** scale_digits).cast("decimal(18,0)")).cast("decimal(38,0)")


def round_ratio(num, den, digits: int = 2) -> Column:
    """num / den rounded half away from zero to `digits` decimals, as a double.

    num and den are whole numbers of up to 38 digits less those of the scale. The
    rounding is decided on whole numbers at every size. NULL when den is 0 or NULL.
    """
    scale = 10 ** digits
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    bottom = F.nullif(F.abs(d), F.lit(0).cast("decimal(38,0)"))
    whole = F.call_function("div", F.abs(n) * F.lit(2 * scale) + bottom, bottom * F.lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return ((whole * sign).cast("decimal(38,0)") / F.lit(scale)).cast("double")
