"""Tests for the query plan and partitioning used to merge intervals with equal balances."""

from ledgerspark.analytics.positions import merge_unchanged_intervals
from ledgerspark.schemas import BALANCE_INTERVALS
from tests.support.frames import assert_same_rows, create_df, jan

INTERVALS = [
    (1, jan(1), jan(2), 5, 5),
    (1, jan(3), jan(4), 5, 5),
    (1, jan(5), jan(5), 5, 6),
]


def test_merges_intervals_without_aggregation(spark, capsys):
    intervals = merge_unchanged_intervals(
        create_df(spark, BALANCE_INTERVALS, INTERVALS)
    )
    intervals.explain()
    assert_same_rows(intervals, [(1, jan(1), jan(4), 5, 5), INTERVALS[-1]])
    assert "Aggregate" not in capsys.readouterr().out


def test_merge_preserves_requested_partition_count(spark):
    intervals = merge_unchanged_intervals(
        create_df(spark, BALANCE_INTERVALS, INTERVALS), tasks=11
    )
    assert intervals.rdd.getNumPartitions() == 11
