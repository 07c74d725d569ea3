"""Exact arithmetic on 2-place values.

Stored values are decimal(5,2). Means are taken over integer cents, so the
sum is exact and the only rounding is the final division; rounding to two
places is done on the exact ratio with integer arithmetic, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column) -> Column:
    """A decimal(5,2) (or any 2-place value) as whole cents, exactly."""
    return (value * 100).cast("long")


def exact_mean(sum_cents: Column, n: Column) -> Column:
    """Mean in units from a cent sum and a count: one correctly rounded division."""
    return F.when(n > 0, sum_cents.cast("double") / (n.cast("double") * 100.0))


def div_round_half_away(num: Column, den: Column) -> Column:
    """round(num / den) to an integer, ties away from zero, for long num and positive den."""
    twice = num.cast("long") * 2
    den2 = den.cast("long") * 2
    return (
        F.when(twice >= 0, _floordiv(twice + den, den2))
        .otherwise(-_floordiv(-twice + den, den2))
    )


def _floordiv(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def mean_cents_rounded(sum_cents: Column, n: Column) -> Column:
    """The exact mean rounded to 2 places, half away from zero, as decimal(10,2)."""
    return to_decimal_cents(div_round_half_away(sum_cents, n))


def rate_rounded(active: Column, total: Column) -> Column:
    """active / total * 100 rounded to 2 places, half away from zero, as decimal(10,2)."""
    return to_decimal_cents(div_round_half_away(active.cast("long") * 10000, total.cast("long")))


def to_decimal_cents(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(10,2)")


def round2_half_away(x: Column) -> Column:
    """A double rounded to 2 places, half away from zero, as decimal(10,2)."""
    return F.round(x, 2).cast("decimal(10,2)")


def round2_half_even(x: Column) -> Column:
    """Round a double to 2 places the way pandas does: x * 100 to the nearest
    integer, ties to even, then / 100 (so 1.015 gives 1.01)."""
    return F.rint(x * 100.0) / 100.0
