"""Tests for valuing posting legs when account attributes and exchange rates change daily."""

from datetime import date

import pytest

from ledgerspark.operators.legs import Valuation
from ledgerspark.schemas import ACCOUNTS, POSTINGS, RATES
from ledgerspark.session import settings
from tests.support.fixtures import LARGE_DATA_CONF
from tests.support.frames import assert_same_rows, create_df, jan


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_DATA_CONF], ids=["small", "large"]
)
def test_long_histories_inside_and_outside_indexed_years(spark, session_settings):
    days = range(-12_000, 9_000)
    versions = [
        (jan(n), jan(n), 1, f"{n % 10_000:05}", None, 7, None) for n in days if n % 5
    ]
    accounts = create_df(
        spark, ACCOUNTS, [*versions, (date.min, None, 2, "fixed", None, 7, None)]
    )
    rates = create_df(spark, RATES, [(jan(n), None, 7, n) for n in days])
    postings = create_df(spark, POSTINGS, [(jan(n), 2, 1, 1, 1) for n in days])
    with settings(spark, session_settings):
        valued = Valuation.build(accounts, rates).postings(postings)
        assert_same_rows(
            valued.select(
                "credit_ledger_account",
                "credit_rate",
                "debet_ledger_account",
                "debet_rate",
            ),
            [
                ("fixed", n, f"{n % 10_000:05}", n) if n % 5 else ("fixed", n, None, 1)
                for n in days
            ],
        )
