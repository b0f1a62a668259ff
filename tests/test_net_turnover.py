"""Test that the balance mart shuffles one net amount per currency instead of debit and credit."""

import re

from ledgerspark.functions.accounting import ASSET, LIABILITY
from ledgerspark.operators.balances import build_balance_mart
from ledgerspark.periods import Period
from ledgerspark.schemas import ACCOUNTS, BALANCE_MART, TURNOVER_MART
from tests.support.frames import assert_same_rows, create_df, jan


def test_turnover_is_netted_before_shuffle(spark, capsys):
    account_types = {1: ASSET, 2: LIABILITY, 3: None}
    accounts = [
        (jan(1), None, key, "1", account_type, 1, "840")
        for key, account_type in account_types.items()
    ]
    turnover = [(jan(1), key, 3, 30, 5, 50) for key in account_types]
    turnover += [(jan(2), 1, 1, 10, None, None), (jan(2), 2, None, None, 1, 10)]
    balances_df = build_balance_mart(
        create_df(spark, ACCOUNTS, accounts),
        create_df(spark, TURNOVER_MART, turnover),
        create_df(
            spark, BALANCE_MART, [(jan(0), key, 10, 100) for key in account_types]
        ),
        Period(jan(1), jan(2)),
    )
    balances_df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    expected = {1: (12, 11), 2: (8, 7), 3: (10, 10)}
    assert_same_rows(
        balances_df,
        [
            (jan(day), key, x, 10 * x)
            for key in account_types
            for day, x in enumerate(expected[key], start=1)
        ],
    )
    assert "".join(exchange_inputs).count("_amount") == 2
