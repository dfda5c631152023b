"""Rounding and ratio expressions that give repeatable results.

Money is summed as whole cents in 64-bit integers, so sums do not depend on
the order in which partitions combine.  Rounding follows the half-to-even
rule used by the feature definitions: a mean of exact cents is rounded with
integer arithmetic, and a double is rounded by scaling, ``rint`` and scaling
back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str) -> Column:
    """A two-decimal amount as whole cents (long)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("long")


def rint_round(col: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals by scaling."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to a whole number (long), exactly.

    Both inputs are long expressions; the result is null unless ``den > 0``.
    """
    n = num.cast("long")
    d = den.cast("long")
    rem = F.pmod(n, d)
    quot = F.call_function("div", n - rem, d)  # exact floor division
    twice = rem * F.lit(2)
    up = (twice > d) | ((twice == d) & (F.pmod(quot, F.lit(2)) == 1))
    return F.when(d > 0, quot + F.when(up, F.lit(1)).otherwise(F.lit(0)))


def ratio_half_even(num: Column, den: Column, digits: int) -> Column:
    """``round(num / den, digits)`` half to even, exactly, for long inputs."""
    scaled = num.cast("long") * F.lit(10**digits)
    return div_round_half_even(scaled, den).cast("double") / F.lit(float(10**digits))


def cents_mean(cents_sum: Column, n: Column) -> Column:
    """Mean of two-decimal amounts from their cent sum, rounded to the cent."""
    return div_round_half_even(cents_sum, n).cast("double") / F.lit(100.0)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
