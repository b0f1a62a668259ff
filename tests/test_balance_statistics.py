"""Tests that daily balances are aggregated per account without being buffered in a sort."""

from decimal import Decimal

from ledgerspark.analytics.positions import compute_balance_statistics
from ledgerspark.schemas import BALANCE_INTERVALS
from tests.support.frames import assert_same_rows, create_df, jan


def test_finds_earliest_peak_without_sorting_daily_rows(spark, capsys):
    intervals = [
        (1, jan(9), jan(10), 7, 14),
        (1, jan(1), jan(2), -2, -4),
        (1, jan(3), jan(5), 7, 14),
    ]
    stats_df = compute_balance_statistics(
        create_df(spark, BALANCE_INTERVALS, intervals)
    )
    stats_df.explain()
    plan_after_explode = capsys.readouterr().out.split("Generate")[0]
    assert_same_rows(
        stats_df, [(1, 7, Decimal("4.43"), Decimal("8.86"), -2, 7, jan(3))]
    )
    assert "Sort" not in plan_after_explode
