"""Means are rounded exactly once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.numeric import exact_mean, rounded_quotient


def test_quotients(spark):
    cases = [
        ("217078199", 216000000, 2, "1.00"),  # 1.0049916...
        ("1004999999.99", 1000000000, 2, "1.00"),
        ("1.00", 8, 2, "0.13"),
        ("-1.00", 8, 2, "-0.13"),
        ("401999999.99", 400000000, 2, "1.00"),
        ("402000000", 400000000, 2, "1.01"),
        ("0.5", 10, 1, "0.1"),
        ("5", 0, 2, None),
        (None, 3, 2, None),
    ]
    for total, parts, scale, want in cases:
        row = spark.range(1).select(rounded_quotient(F.lit(total).cast("decimal(28,2)"), F.lit(parts), scale, f"decimal(14,{scale})").alias("q"))
        assert row.first()["q"] == (want and Decimal(want)), (total, parts)


def test_mean_of_nothing(spark):
    assert spark.range(0).select(exact_mean("id", 2, "decimal(14,2)").alias("m")).first()["m"] is None
