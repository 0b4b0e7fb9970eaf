"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int) -> Column:
    """Round to ``places`` decimals as Python's ``round`` does: the value as stored, ties to even.

    Scaling can turn a value just beside a tie into the tie itself (2.675 is stored
    slightly below it). There the exact error of the multiplication, from the value's
    upper and lower half, tells on which side the stored value lies.
    """
    scale = F.lit(float(10 ** places))
    scaled = x * scale
    big = x * F.lit(134217729.0)  # 2**27 + 1 splits a double into two halves
    upper = big - (big - x)
    error = (upper * scale - scaled) + (x - upper) * scale
    tie = scaled - F.floor(scaled) == F.lit(0.5)
    return (F.when(tie & (error > 0), F.ceil(scaled).cast("double"))
            .when(tie & (error < 0), F.floor(scaled).cast("double"))
            .otherwise(F.rint(scaled))) / scale


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
