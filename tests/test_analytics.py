"""Tests for analytics against hand-calculated results, mostly covering boundary conditions."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerspark.analytics import activity, controls, monitoring, positions
from ledgerspark.periods import Period
from ledgerspark.plans.books import Books
from ledgerspark.schemas import (
    BALANCE_MART,
    POSTINGS,
    ROUBLE_TYPE,
    TIMED_POSTINGS,
    TURNOVER_MART,
)
from tests.support import golden
from tests.support.frames import assert_same_rows, create_df, jan

JANUARY = Period(jan(1), jan(31))
NOON = datetime(2018, 1, 9, 12)


@pytest.fixture(scope="module")
def books(spark):
    return Books(golden.create_golden_ledger(spark), JANUARY)


def runs(spark, rows):
    """Build a DataFrame of runs from (process, start, end, status) tuples.

    Start and end are offsets in seconds from NOON. Run IDs are assigned sequentially from 0.
    """
    time_columns = {"start_ts": "timestamp_ntz", "end_ts": "timestamp_ntz"}
    run_rows = [
        (
            run_id,
            process,
            NOON + timedelta(seconds=start),
            NOON + timedelta(seconds=end),
            status,
        )
        for run_id, (process, start, end, status) in enumerate(rows)
    ]
    return create_df(
        spark,
        {"id": "bigint", "dag_id": "string", **time_columns, "status": "string"},
        run_rows,
    )


def test_statement_skips_gap_and_resets_balance_but_not_line_numbers(spark, books):
    postings_df = create_df(
        spark, TIMED_POSTINGS, [(*row, None) for row in golden.POSTINGS]
    )
    statements_df = activity.build_account_statements(
        postings_df, books.ledger.accounts, books.ledger.snapshots, JANUARY
    )
    assert_same_rows(
        statements_df.filter("account_rk = 4").select(
            "line_no", "oper_date", "balance_after"
        ),
        [(1, jan(10), 314), (2, jan(15), 69)],
    )


def test_exchange_difference_is_null_without_closing_rate(books):
    differences_df = positions.compute_exchange_differences(
        books.ledger.accounts, books.totals, books.rates, jan(31)
    )
    assert_same_rows(
        differences_df.select("account_rk", "closing_rate", "difference_rub"),
        [(3, 57, 13 * 57 - 750), (5, None, None)],
    )


def test_dormancy_threshold_is_inclusive(books):
    ledger = books.ledger
    dormant_df = positions.find_dormant_balances(
        ledger.postings, ledger.accounts, books.totals, jan(31), idle_days=19
    )
    assert_same_rows(
        dormant_df.select("account_rk", "last_posting_date"),
        [(2, jan(12)), (3, jan(10))],
    )


def test_zero_balance_or_missing_day_ends_negative_balance_period(spark):
    balance_by_day = {1: -1, 2: -5, 3: -5, 4: 0, 5: -2, 7: -3}
    balances_df = create_df(
        spark,
        BALANCE_MART,
        [(jan(day), 1, value, 0) for day, value in balance_by_day.items()],
    )
    assert_same_rows(
        positions.find_negative_balance_periods(
            positions.balances_to_spans(balances_df)
        ),
        [
            (1, jan(1), jan(3), 3, -5, jan(2)),
            (1, jan(5), jan(5), 1, -2, jan(5)),
            (1, jan(7), jan(7), 1, -3, jan(7)),
        ],
    )


def test_spike_must_exceed_ten_times_trailing_28_day_average(spark):
    def build_history(account, first_day, peak):
        turnover_by_day = {first_day: 1, 3: 1, 4: 1, 5: 1, 6: 1, 30: peak}
        return [
            (jan(day), account, None, value, None, None)
            for day, value in turnover_by_day.items()
        ]

    rows = (
        build_history(1, 2, "10.0000000001")
        + build_history(2, 2, "10")
        + build_history(3, 1, "1000")
    )
    spikes_df = activity.detect_turnover_spikes(create_df(spark, TURNOVER_MART, rows))
    assert_same_rows(spikes_df, [(jan(30), 1, Decimal("10.0000000001"), 5, 5)])


def test_monetary_unit_sample_selects_leg_reaching_each_interval(spark):
    columns = {"oper_date": "date", "account_rk": "int", "counter_account_rk": "int"}
    rows = [
        (jan(day), 1, 2, amount) for day, amount in enumerate([4, 6, -50, 9, 25, 5])
    ]
    sample_df = activity.monetary_unit_sample(
        create_df(spark, columns | {"amount_rub": ROUBLE_TYPE}, rows), 10
    )
    assert_same_rows(
        sample_df.select("amount_rub", "cumulative_rub", "hits"),
        [(6, 10, 1), (25, 44, 3)],
    )


def test_high_volume_reversals_are_matched_in_date_order(spark):
    originals = [(jan(1), 2, 1, 7, 5)] * 15_000 + [(jan(9), 2, 1, 7, 5)] * 9_000
    reversals = [(jan(4), 1, 2, 5, 7)] * 22_000 + [(jan(4), 1, 2, 7, 5)]
    pairs_df = controls.match_reversals(
        create_df(spark, POSTINGS, originals + reversals)
    )
    assert_same_rows(
        pairs_df.select("pair_no", "days_apart"),
        [(pair_no, 3 if pair_no <= 15_000 else 5) for pair_no in range(1, 22_001)],
    )


def test_adjacent_runs_do_not_overlap(spark):
    load_runs = [
        ("load_a", 0, 10, "Error"),
        ("load_a", 20, 30, "Success"),
        ("load_b", 0, 11, "Error"),
    ]
    fill_runs = [
        ("fill_a", 10, 20, "Success"),
        ("fill_a", 11, 20, "Success"),
        ("fill_b", 5, 25, "Error"),
    ]
    overlapping_df = monitoring.find_runs_overlapping_loads(
        runs(spark, load_runs + fill_runs)
    )
    assert_same_rows(
        overlapping_df.select("id", "loads", "failed_loads"), [(3, 1, 1), (5, 3, 2)]
    )


def test_duration_percentiles_use_only_valid_successful_runs(spark):
    valid_runs = [("a", 0, seconds, "Success") for seconds in range(1, 21)]
    excluded_runs = [
        ("a", 0, 99, "Error"),
        ("a", 5, 0, "Success"),
        ("b", 0, 1, "Error"),
    ]
    assert_same_rows(
        monitoring.compute_daily_run_statistics(
            runs(spark, valid_runs + excluded_runs)
        ),
        [
            ("a", jan(9), 22, 21, 1, 0, 10.0, 19.0, 20.0),
            ("b", jan(9), 1, 0, 1, 0, None, None, None),
        ],
    )
