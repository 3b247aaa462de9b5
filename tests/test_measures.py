"""Exact rounding and ratios against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlens.functions.measures import exact_ratio, r2


def _half_away(x: Decimal, digits: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("-0.1250"),), (Decimal("312.3450"),), (Decimal("0.0050"),), (Decimal("-0.0049"),)],
        "v decimal(18,4)",
    )
    got = [r[0] for r in df.select(r2("v").cast("string")).collect()]
    assert got == ["-0.13", "312.35", "0.01", "0.00"]


def test_exact_ratio_matches_decimal_division(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        a = Decimal(rng.randint(-10**9, 10**9)).scaleb(-4)
        b = Decimal(rng.choice([rng.randint(-10**7, 10**7), rng.randint(1, 9)])).scaleb(-2)
        rows.append((a, b))
    # exact halves and a zero divisor
    rows += [(Decimal("1.0000"), Decimal("8.00")), (Decimal("-1.0000"), Decimal("8.00")), (Decimal("5.0000"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,4), b decimal(18,2)")
    out = df.select("a", "b", exact_ratio(F.col("a"), F.col("b"), 4, 2, factor=100).alias("m")).collect()
    for a, b, m in out:
        if b == 0:
            assert m is None
        else:
            assert m == float(_half_away(a * 100 / b, 2)), (a, b, m)


def test_exact_ratio_one_decimal(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio(F.col("a"), F.col("b"), 0, 0, factor=100, digits=1)).collect()]
    assert got == [33.3, 66.7, 12.5, 0.0]
