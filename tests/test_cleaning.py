"""Cell conversions: strict, decimal, truncating, space-grouped and lenient."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalspark.functions import cleaning as C

NBSP = " "
# (input, integer, decimal, truncated, spaced integer, lenient); "error" marks a
# cell that must be reported as unconvertible.
CASES = [
    (None, None, None, None, None, 0),
    ("06", 6, Decimal("6.00"), 6, Decimal("6.00"), 6),
    ("120.0", "error", Decimal("120.00"), 120, "error", 120),
    ("-3.9", "error", Decimal("-3.90"), -3, "error", -3),
    ("12 345", "error", "error", "error", Decimal("12345.00"), 12345),
    (f"12{NBSP}345", "error", "error", "error", Decimal("12345.00"), 12345),
    ("1 234,56", "error", "error", "error", "error", 1234),
    ("nan", "error", None, None, "error", 0),
    ("n/a", "error", "error", "error", "error", 0),
]


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_converters(spark, case):
    raw, integer, decimal, truncated, spaced, lenient = case
    df = spark.createDataFrame([(raw,)], "v string")
    text = C.clean(F.col("v"))
    cols = []
    for conv in (C.to_integer, C.to_decimal, C.to_truncated_int, C.to_spaced_integer):
        value, bad = conv(text)
        cols += [value, bad]
    cols.append(C.lenient_amount(F.col("v")))
    row = df.select(*cols).first()
    for i, expected in enumerate((integer, decimal, truncated, spaced)):
        value, bad = row[2 * i], row[2 * i + 1]
        if expected == "error":
            assert bad is True and value is None
        else:
            assert not bad and value == expected
    assert row[-1] == lenient


def test_trim_is_unicode_aware(spark):
    # Made-up cell padded with tabs, NBSP and a narrow no-break space.
    df = spark.createDataFrame([("\t  AB  ",), ("   ",)], "v string")
    assert [r[0] for r in df.select(C.clean("v")).collect()] == ["AB", None]
