"""Tests for the shuffle cost of writing the daily marts."""

from ledgerspark.plans.marts import overwrite_dates
from ledgerspark.schemas import BALANCE_MART
from tests.support.frames import assert_same_rows, create_df, jan
from tests.support.work import count_shuffled_rows


def test_overwrite_dates_does_not_shuffle(spark, warehouse):
    table = warehouse.table(BALANCE_MART)
    days = [jan(1), jan(2), jan(3)]
    table.replace(
        create_df(spark, BALANCE_MART, [(jan(3), 1, 1, 1), (jan(4), 1, 1, 1)])
    )
    rows = [(day, account, 5, 6) for day in days[:2] for account in range(10)]
    balances = create_df(spark, BALANCE_MART, rows)
    assert (
        count_shuffled_rows(spark, lambda: overwrite_dates(table, balances, days)) == 0
    )
    assert_same_rows(table.read(), [*rows, (jan(4), 1, 1, 1)])
