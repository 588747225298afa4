"""Rounding, percentages and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions.text import _col

# Money and scores are summed as decimals so the result does not depend on how rows are
# split across tasks; 28 integer and 10 fractional digits.
EXACT = "decimal(38,10)"
HUGE = 1e18


def r2(c: Column | str) -> Column:
    """Round to 2 decimals, halves to even on the scaled value (6.125 gives 6.12)."""
    return F.rint(_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def pct(part: Column | str, whole: Column | str) -> Column:
    """part / whole x 100 as a double, null when whole is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def exact_part(c: Column | str) -> Column:
    """The value as a decimal; null from HUGE upwards, where doubles hold no fractions anyway."""
    return F.when(F.abs(_col(c)) < HUGE, _col(c)).cast(EXACT)


def huge_part(c: Column | str) -> Column:
    """The value where exact_part has none."""
    return F.when(F.abs(_col(c)) >= HUGE, _col(c))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, as a double. Values under HUGE are added as decimals, so their order
    does not matter; larger ones are added as doubles, so no readable value is lost or stops a job."""
    exact, huge = F.sum(exact_part(c)).cast("double"), F.sum(huge_part(c))
    return F.when(huge.isNull(), exact).otherwise(huge + F.coalesce(exact, F.lit(0.0)))
