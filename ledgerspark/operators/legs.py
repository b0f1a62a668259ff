"""Split postings into debit and credit legs and convert their amounts to roubles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerspark.operators.lookups import (
    AccountLookup,
    RateLookup,
    convert_currency,
    detect_lookup_hot_keys,
)
from ledgerspark.session import run_concurrently

CREDIT, DEBIT = "credit", "debet"
SIDES = (CREDIT, DEBIT)
_OTHER_SIDE = {CREDIT: DEBIT, DEBIT: CREDIT}


def explode_posting_legs(
    postings: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Unpivot postings to one row per side with a non-null account, in a single scan.

    ``side``, ``account_rk``, ``counter_account_rk`` and ``amount`` replace the per-side columns.
    """
    values = ", ".join(
        f"'{side}', {side}_account_rk, {_OTHER_SIDE[side]}_account_rk, {side}_amount"
        for side in sides
    )
    shared_cols = [name for name in postings.columns if not name.startswith(SIDES)]
    unpivot_sql = f"stack({len(sides)}, {values}) as (side, account_rk, counter_account_rk, amount)"
    return postings.selectExpr(*shared_cols, unpivot_sql).filter(
        "account_rk is not null"
    )


@dataclass(frozen=True)
class Valuation:
    """Lookups that enrich individual postings with ledger accounts and rouble amounts."""

    accounts: AccountLookup
    rates: RateLookup

    @classmethod
    def build(cls, accounts: DataFrame, rates: DataFrame) -> "Valuation":
        builders = [
            lambda: AccountLookup.build(accounts, ["ledger_account", "currency_rk"]),
            lambda: RateLookup.build(rates),
        ]
        return cls(*run_concurrently(accounts.sparkSession, builders))

    def legs(self, postings: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
        """Return dated postings' legs with as-of ledger account, currency, rate and value."""
        legs = explode_posting_legs(postings.filter("oper_date is not null"), sides)
        hot_keys = detect_lookup_hot_keys(legs, "oper_date", [""])
        legs = self.accounts.attach(legs, hot=hot_keys)
        return convert_currency(
            legs, self.rates, "oper_date", ["amount"], hot=hot_keys
        ).select(
            "oper_date",
            "side",
            "account_rk",
            "counter_account_rk",
            "ledger_account",
            "currency_rk",
            "amount",
            "rate",
            "amount_rub",
        )

    def postings(self, postings: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
        """Add ``<side>_ledger_account`` and ``<side>_amount_rub``, keeping one row per posting."""
        prefixes = [f"{side}_" for side in sides]
        hot_keys = detect_lookup_hot_keys(postings, "oper_date", prefixes)
        enriched = self.accounts.attach(postings, prefixes=prefixes, hot=hot_keys)
        for prefix in prefixes:
            amount_cols = [f"{prefix}amount"]
            enriched = convert_currency(
                enriched, self.rates, "oper_date", amount_cols, prefix, hot_keys
            )
        return enriched
