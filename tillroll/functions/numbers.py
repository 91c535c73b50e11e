"""Exact money sums and half-up rounding.

Doubles summed in different orders give different last digits, so money is
summed as decimals with twelve places and rounded once. Ratios are divided as
decimals too, which Spark rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts below 10^16 are summed exactly, 10^10 of them at least; larger ones as doubles.
AMOUNT = "decimal(28,12)"
# Numbers that a ratio is worked out from in exact integers.
EXACT = "decimal(24,6)"


def money_sum(col: Column | str, places: int = 2) -> Column:
    """Sum of a double money column, exact, rounded half up to ``places``, as double."""
    return round_half_up(exact_sum(col), places)


def exact_sum(col: Column | str) -> Column:
    """Unrounded sum of a double money column: the exact part, and that of amounts too large for it (else null)."""
    c = F.col(col) if isinstance(col, str) else col
    fits = c.try_cast(AMOUNT)
    return F.struct(F.sum(fits).alias("exact"), F.sum(F.when(fits.isNull(), c)).alias("large"))


def round_half_up(total: Column, places: int) -> Column:
    """An exact_sum rounded half up, as a double."""
    exact = F.round(total["exact"], places).cast("double")
    return F.when(total["large"].isNull(), exact).otherwise(total["large"] + F.coalesce(exact, F.lit(0.0)))


def average_half_up(total: Column, count: Column, places: int) -> Column:
    """An exact_sum divided by a count, rounded half up, as a double; 0 for no count."""
    large = F.when(count > 0, (total["large"] + F.coalesce(total["exact"].cast("double"), F.lit(0.0))) / count).otherwise(0.0)
    return F.when(total["large"].isNull(), ratio_half_up(_cut(total["exact"]), count, places)).otherwise(large)


def _cut(total: Column) -> Column:
    """A sum without its digits below a millionth, which can't lift a ratio over a half."""
    return total - total % F.lit("0.000001").cast("decimal(7,6)")


def _units(col: Column) -> Column:
    """A money or count value as an exact integer number of millionths; null if it is too large for that."""
    return (col.try_cast(EXACT) * F.lit(10**6)).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1, zero: float | None = 0.0) -> Column:
    """``num / den * scale`` rounded half up (away from zero) to ``places``, as double.

    Worked in exact integers: with n and d the values in millionths,
    q = floor((2 * |n| * scale * 10**places + d) / (2 * d)), and the integer
    division is done as (a - a % b) / b, so no intermediate rounding can move
    a result across a half. When ``den`` is not above 0 the result is
    ``zero`` (a number, or None for null).
    """
    n, d = _units(num), _units(den)
    a = F.abs(n) * F.lit(2 * scale * 10**places).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    q = ((a - a % b) / b).cast("decimal(38,0)")
    magnitude = (q / F.lit(10**places).cast("decimal(38,0)")).cast("double")
    rough = F.round(F.when(den > 0, num.cast("double") / den.cast("double") * scale), places)  # of numbers beyond 10^18
    value = F.coalesce(F.when(n < 0, -magnitude).otherwise(magnitude), rough)
    return F.when(den > 0, value).otherwise(F.lit(zero).cast("double"))
