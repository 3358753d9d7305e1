"""Exact rounding of ratios of amounts.

Dividing decimals rounds the quotient, so rounding it again can be wrong by one
unit when it lies just below a half.  Here whole cents are divided as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(30,0)"


def percent_of(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole``, to one decimal, halves away from zero.

    Both are amounts in euros with at most two decimals; the result is null
    where either is null or ``whole`` is zero.
    """
    n, d = (F.abs(x * 100).cast(CENTS) for x in (part, whole))
    doubled = n * 2000 + d
    tenths = ((doubled - doubled % (2 * d)) / (2 * d)).cast("double")
    return F.when(whole != 0, F.when((part < 0) == (whole < 0), tenths).otherwise(-tenths) / 10)
