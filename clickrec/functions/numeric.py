"""Rounding, guarded ratios and tolerant integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale by 10^digits, round to the nearest integer with halves to even, scale back.

    This is what a pandas ``round`` does on doubles; Spark's ``round`` rounds
    halves up and ``bround`` works on the decimal expansion, so both disagree
    on a few ratios such as 1/32.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def rate(numerator: str | Column, denominator: str | Column, digits: int = 4) -> Column:
    """``numerator / denominator`` with a divisor of 1 when it is not positive, rounded."""
    den = _col(denominator)
    safe = F.when(den > 0, den).otherwise(F.lit(1))
    return round_half_even(_col(numerator).cast("double") / safe.cast("double"), digits)


def parse_integral(text: str | Column) -> Column:
    """Parse integer text, accepting integral decimals such as ``123.0``.

    Returns NULL when the text is not a number, has a fractional part or does
    not fit a signed 64-bit integer.
    """
    t = F.trim(_col(text))
    as_dec = t.try_cast("decimal(38,9)")
    # The decimal keeps nine places; a later digit is a fraction all the same.
    rounded = t.rlike(r"\.\d{9}\d*[1-9]")
    integral = F.when((as_dec == F.floor(as_dec)) & ~rounded, as_dec)
    return integral.try_cast("long")
