"""Numeric column expressions: ranges, exact shares and decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcolake.rules import Range

# Text that is a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def in_range(col: Column, r: Range) -> Column:
    """True when ``col`` lies within ``r``; NULL when ``col`` is NULL."""
    cond = F.lit(True)
    if r.low is not None:
        cond = cond & ((col >= F.lit(r.low)) if r.low_inclusive else (col > F.lit(r.low)))
    if r.high is not None:
        cond = cond & ((col <= F.lit(r.high)) if r.high_inclusive else (col < F.lit(r.high)))
    return cond


def null_out_of_range(col: Column, r: Range) -> Column:
    """The value when it lies within ``r``, else NULL."""
    return F.when(in_range(col, r), col)


def floor_at_zero(col: Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    return F.when(col < 0, F.lit(0).cast("double")).otherwise(col)


def exact_share(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(100 * n / d, scale)`` in exact decimal arithmetic, halves away from zero.

    Both sides are counts; the result is ``decimal(38, scale)`` and NULL when ``d`` is 0.
    """
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    ratio = F.try_divide(n * F.lit(100).cast("decimal(3,0)"), d)
    return F.round(ratio, scale).cast(f"decimal(38,{scale})")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``round(sum / count, scale)`` of a decimal sum, exact, halves away from zero."""
    ratio = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast(f"decimal(38,{scale})")


def decimal_from_text(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """A plain decimal text rounded half away from zero to ``scale`` places, else NULL."""
    return F.when(col.rlike(PLAIN_DECIMAL_PATTERN), col).try_cast(f"decimal({precision},{scale})")
