import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa

from reelkin.functions.numbers import round_to_hundredths, is_finite, format_double


def evaluate_sql_expr(spark, sql: str, values: list) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    return [row[0] for row in df.selectExpr(sql).collect()]


def test_rounding_uses_binary_value_not_decimal_representation(spark):
    cases = {
        0.004: 0,
        0.005: 1,
        0.015: 1,
        0.025: 3,
        0.125: 12,
        0.375: 38,
        2.675: 267,
        -0.125: -12,
        1234.5: 123450,
    }
    assert evaluate_sql_expr(spark, round_to_hundredths("x"), list(cases)) == list(
        cases.values()
    )


def test_rounding_is_exact_at_and_near_ties(spark):
    rng = random.Random(3)
    ties = [
        (2 * k + 1) / 200
        for k in [*range(-3000, 3000), *(rng.randrange(10**14) for _ in range(3000))]
    ]
    values = [
        math.nextafter(tie, toward)
        for tie in ties
        for toward in (-math.inf, tie, math.inf)
    ]
    values += [
        stars / 4 * n / total
        for stars in range(21)
        for n in range(1, 12)
        for total in range(1, 201, 3)
    ]
    assert evaluate_sql_expr(spark, round_to_hundredths("x"), values) == [
        round(Fraction(value) * 100) for value in values
    ]


def test_format_double_uses_scientific_notation_only_for_small_and_large_magnitudes(
    spark,
):
    cases = {
        0.0: "0.0",
        5.0: "5.0",
        4.25: "4.25",
        0.001: "0.001",
        5e-4: "5.0E-4",
        9999999.0: "9999999.0",
        1e7: "1.0E7",
        -2e23: "-2.0E23",
    }
    assert evaluate_sql_expr(spark, format_double("x"), list(cases)) == list(
        cases.values()
    )


def test_format_double_uses_shortest_round_trip_representation(spark):
    rng = random.Random(5)
    values = [
        float(f"{rng.randrange(1, 10 ** rng.randint(1, 15))}e{rng.randint(-40, 40)}")
        for _ in range(4000)
    ]
    formatted = evaluate_sql_expr(spark, format_double("x"), values)
    assert [Decimal(text) for text in formatted] == [
        Decimal(repr(value)) for value in values
    ]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [1e308, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_sql_expr(spark, is_finite("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
