"""Amounts and percentages are rounded once, halves away from zero."""

from __future__ import annotations

from decimal import Decimal

from fiscalspark.functions.rounding import percent_of
from fiscalspark.operators.rollups import french_amount


def test_amount_just_below_a_half(spark):
    rows = [(Decimal(v), text) for v, text in (
        ("1499999.80", "1 M€"), ("1500000.00", "2 M€"), ("1249999999.60", "1,2 Md€"), ("1250000000.00", "1,3 Md€"),
        ("-1250000000.00", "-1,3 Md€"))]
    df = spark.createDataFrame(rows, "v decimal(38,2), text string")
    for row in df.select("text", french_amount(df.v).alias("got")).collect():
        assert row.got.replace("\u202f", " ").replace("\xa0", " ") == row.text


def test_percentage_just_below_a_half(spark):
    rows = [(Decimal(a), Decimal(b), want) for a, b, want in (
        ("12349999.70", "100000000.00", 12.3), ("12350000.00", "100000000.00", 12.4), ("-12350000.00", "100000000.00", -12.4),
        ("5.00", "-10.00", -50.0), ("1.00", "0.00", None), ("0.00", "3.00", 0.0))]
    df = spark.createDataFrame(rows, "part decimal(38,2), whole decimal(38,2), want double")
    assert all(r.got == r.want for r in df.select("want", percent_of(df.part, df.whole).alias("got")).collect())
