"""Test how often the turnover mart shuffles daily totals when accounts cannot be broadcast."""

import re

import pytest

from ledgerspark.functions.accounting import ASSET
from ledgerspark.operators.lookups import RateLookup
from ledgerspark.operators.turnover import build_turnover_mart
from ledgerspark.periods import Period
from ledgerspark.schemas import ACCOUNTS, POSTINGS, RATES
from ledgerspark.session import settings
from tests.support.frames import assert_same_rows, create_df, jan

DOLLAR, ROUBLE = 1, 2
PERIOD = Period(jan(1), jan(4))
KEYS = range(1, 41)
# Every account opens in dollars on January 2 and is denominated in roubles on January 3 only.
RATE_BY_DATE = {jan(1): 1, jan(2): 60, jan(3): 1, jan(4): 60}


@pytest.fixture
def turnover_of(spark):
    accounts = [(jan(2), None, key, "1", ASSET, DOLLAR, "840") for key in KEYS]
    accounts += [(jan(3), jan(3), key, "1", ASSET, ROUBLE, "643") for key in KEYS]

    def build_turnover(credit_accounts, rates=((jan(1), None, DOLLAR, 60),)):
        postings = [
            (day, key, None, 2, None) for day in RATE_BY_DATE for key in credit_accounts
        ]
        rate_lookup = RateLookup.build(create_df(spark, RATES, list(rates)), PERIOD)
        return build_turnover_mart(
            create_df(spark, POSTINGS, postings),
            create_df(spark, ACCOUNTS, accounts),
            rate_lookup,
            PERIOD,
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        yield build_turnover


def build_credit_rows(credit_accounts, rate_by_date=RATE_BY_DATE):
    return [
        (day, key, 2, 2 * rate_by_date[day], None, None)
        for day in rate_by_date
        for key in credit_accounts
    ]


def test_daily_totals_are_shuffled_once(turnover_of, capsys):
    turnover_df = turnover_of([*KEYS, 99])
    turnover_df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert_same_rows(
        turnover_df,
        build_credit_rows(KEYS)
        + build_credit_rows([99], dict.fromkeys(RATE_BY_DATE, 1)),
    )
    assert (
        sum("sum#" in columns or "_amount" in columns for columns in exchange_inputs)
        == 1
    )


def test_mostly_inactive_accounts_are_not_exploded_by_day(turnover_of, capsys):
    turnover_df = turnover_of([1])
    turnover_df.explain("formatted")
    assert "datediff" not in capsys.readouterr().out
    assert_same_rows(turnover_df, build_credit_rows([1]))


@pytest.mark.parametrize(
    "rates", [[], [(jan(1), None, 3, 70)], [(jan(9), None, DOLLAR, 60)]]
)
def test_missing_exchange_rate_defaults_to_one(turnover_of, rates):
    assert_same_rows(
        turnover_of(KEYS, rates),
        build_credit_rows(KEYS, dict.fromkeys(RATE_BY_DATE, 1)),
    )
