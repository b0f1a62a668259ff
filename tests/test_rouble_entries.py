"""Test that the balance mart shuffles a rouble amount only if it differs from the currency amount."""

from decimal import Decimal

from ledgerspark.functions.accounting import LIABILITY
from ledgerspark.operators import balances
from ledgerspark.periods import Period
from ledgerspark.schemas import ACCOUNTS, BALANCE_MART, TURNOVER_MART
from tests.support.frames import assert_same_rows, create_df, jan


def test_journal_omits_rouble_amount_equal_to_currency_amount(spark, monkeypatch):
    large_amount = Decimal("999999999999999999.99")
    nearly_equal_amount = Decimal("999999999999999999.9900000001")
    credit_amounts = {
        1: (large_amount, large_amount),
        2: (large_amount, nearly_equal_amount),
        3: (5, 0),
        4: (0, 7),
    }
    captured_turnover = []
    original_account_journal = balances.account_journal

    def spy_account_journal(terms, turnover, *args):
        captured_turnover.append(turnover)
        return original_account_journal(terms, turnover, *args)

    monkeypatch.setattr(balances, "account_journal", spy_account_journal)
    mart_df = balances.build_balance_mart(
        create_df(
            spark,
            ACCOUNTS,
            [(jan(1), None, key, "1", LIABILITY, 1, "643") for key in credit_amounts],
        ),
        create_df(
            spark,
            TURNOVER_MART,
            [(jan(1), key, *x, None, None) for key, x in credit_amounts.items()],
        ),
        create_df(spark, BALANCE_MART, []),
        Period.single(jan(1)),
    )
    assert_same_rows(
        mart_df, [(jan(1), key, *amounts) for key, amounts in credit_amounts.items()]
    )
    assert_same_rows(
        captured_turnover[0].select("account_rk", "credit_amount_rub"),
        [(1, None), (2, nearly_equal_amount), (3, 0), (4, 7)],
    )
