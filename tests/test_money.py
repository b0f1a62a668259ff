"""Test rouble decimal arithmetic against exact fractions."""

from decimal import Decimal
from fractions import Fraction
from random import Random

from ledgerspark.functions import money
from ledgerspark.schemas import ROUBLE_TYPE
from tests.support.frames import create_df, collect_rows


def round_half_away_from_zero(value: Fraction) -> Fraction:
    return Fraction(int(value * 100 + Fraction(1 if value > 0 else -1, 2)), 100)


def test_try_add_or_subtract_returns_null_only_on_overflow(spark):
    max_amount = 10**28 - 1
    amounts_df = create_df(
        spark,
        {"a": ROUBLE_TYPE, "b": ROUBLE_TYPE},
        [(max_amount, 1), ("0.0000000003", "0.0000000001")],
    )
    result_df = amounts_df.selectExpr(
        money.try_add_or_subtract("a", "+", "b"),
        money.try_add_or_subtract("a", "-", "b"),
    )
    assert collect_rows(result_df) == [
        (None, max_amount - 1),
        (Decimal("4e-10"), Decimal("2e-10")),
    ]


def test_largest_amounts_preserve_ten_decimal_places(spark):
    rows = [
        (2 * 10**27, "0.1234567894"),
        ("-0.0000000001", "-" + "9" * 28),
        (0, 0),
        (None, 1),
    ]
    amounts_df = create_df(spark, {"a": ROUBLE_TYPE, "b": ROUBLE_TYPE}, rows)
    differences = [
        Decimal("1" + "9" * 27 + ".8765432106"),
        Decimal("9" * 27 + "8." + "9" * 10),
    ]
    assert collect_rows(
        amounts_df.selectExpr(money.try_add_or_subtract("a", "-", "b"))
    ) == [*zip([*differences, 0, None])]


def test_arithmetic_preserves_precision(spark):
    rng = Random(2)

    def generate_amount() -> Decimal:
        limit = 10 ** rng.choice([1, 9, 20, 35])
        return Decimal(f"{rng.randint(-limit, limit)}e-10")

    rows = [
        (generate_amount(), generate_amount(), rng.randint(1, 31)) for _ in range(500)
    ]
    rows += [
        ("0.1549999999", 0, 31),
        ("0.155", 0, 31),
        ("-0.155", 0, 31),
        ("-0.1549999999", 0, 31),
    ]
    result_df = create_df(
        spark, {"a": ROUBLE_TYPE, "b": ROUBLE_TYPE, "n": "bigint"}, rows
    ).selectExpr(
        "*",
        money.add_amounts("a", "b"),
        money.subtract_amounts("a", "b"),
        money.multiply_amount("a", "n", at_most=31),
        money.mean_in_kopecks("a", "n"),
    )
    for row in collect_rows(result_df):
        a, b, n, *actual = map(Fraction, row)
        assert actual == [a + b, a - b, a * n, round_half_away_from_zero(a / n)]
