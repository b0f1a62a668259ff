"""Test the control that reconciles snapshots with stored balances."""

from ledgerspark.plans.controls import _build_control_checks
from ledgerspark.queries.common import JANUARY
from ledgerspark.schemas import BALANCE_MART, SNAPSHOTS
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows
from tests.support.work import count_shuffled_rows


def test_shuffles_balances_only_for_snapshot_dates(spark, warehouse, as_if_large):
    rows = [
        (jan(day), account, day, day) for day in (1, 2, 3) for account in range(100)
    ]
    warehouse.table(BALANCE_MART).replace_partitions(
        create_df(spark, BALANCE_MART, rows), JANUARY.days()
    )
    snapshots_df = create_df(spark, SNAPSHOTS, [(jan(2), 1, 1, 2), (jan(2), 2, 1, 5)])
    ledger = warehouse.ledger.with_tables({SNAPSHOTS: snapshots_df})
    run_check = _build_control_checks(warehouse, ledger, JANUARY)[
        "snapshot_differences"
    ]
    differences = []
    assert (
        count_shuffled_rows(
            spark, lambda: differences.extend(collect_rows(run_check()))
        )
        < 200
    )
    assert_same_rows(differences, [(jan(2), 2, 5, 2, 3, "differs")])
