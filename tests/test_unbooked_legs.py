"""Test unbooked leg detection on skewed data where one account appears in every posting."""

from ledgerspark.analytics.controls import unbooked_legs
from ledgerspark.sources.ledger import Ledger
from tests.support.frames import assert_same_rows, jan, collect_rows
from tests.support.work import count_shuffled_rows

NUM_LEGS = 200_000


def test_legs_are_aggregated_before_shuffle(spark, data_dir, as_if_large):
    postings_df = spark.range(NUM_LEGS).selectExpr(
        "date_add(date'2018-01-01', int(id % 2)) as oper_date",
        "-777L as credit_account_rk",
        "nullif(id, id) as debet_account_rk",
        *[f"cast(1 as decimal(18,2)) as {side}_amount" for side in ("credit", "debet")],
    )
    unbooked_df = unbooked_legs(
        postings_df, Ledger.from_folder(spark, data_dir).accounts
    )
    actual = []
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(collect_rows(unbooked_df)))
        < NUM_LEGS / 2
    )
    assert_same_rows(actual, [(-777, "unknown", NUM_LEGS, jan(1), jan(2), 0, NUM_LEGS)])
