"""A period's marts and report as lazy DataFrames, for analysis without a warehouse."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerspark.operators import balances, form101
from ledgerspark.operators.lookups import RateLookup, convert_currency
from ledgerspark.operators.turnover import build_turnover_mart, compute_daily_totals
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import RATES
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.tables import empty_table


@dataclass(frozen=True)
class Books:
    """A period's accounting books, with opening balances from the prior day's ledger snapshot."""

    ledger: Ledger
    period: Period

    def in_account_currency(self) -> "Books":
        """Return a copy without exchange rates, for analyses that ignore the rouble columns."""
        empty_rates = empty_table(self.ledger.accounts.sparkSession, RATES)
        return Books(self.ledger.with_tables({RATES: empty_rates}), self.period)

    @cached_property
    def rates(self) -> RateLookup:
        return RateLookup.build(
            self.ledger.rates, Period(self.period.opening_day, self.period.end)
        )

    @cached_property
    def opening(self) -> DataFrame:
        return balances.build_opening_balance(
            self.ledger.snapshots, self.rates, self.period.opening_day
        )

    @cached_property
    def turnover(self) -> DataFrame:
        return build_turnover_mart(
            self.ledger.postings, self.ledger.accounts, self.rates, self.period
        )

    def tasks(self) -> int:
        """Estimate the number of partitions to use when sorting account histories."""
        postings = filter_by_period(self.ledger.postings, "oper_date", self.period)
        return balances.estimate_journal_partitions(self.ledger.accounts, postings)

    def terms(self, *attributes: str, tasks: int | None = None) -> DataFrame:
        columns = list(dict.fromkeys(["currency_rk", *attributes]))
        return balances.build_signed_account_intervals(
            self.ledger.accounts, self.period, columns, tasks
        )

    def journal(
        self,
        account_intervals: DataFrame,
        postings: DataFrame,
        opening: DataFrame,
        tasks: int | None = None,
    ) -> DataFrame:
        """Build the account journal from the given postings and opening balances.

        The journal already has each day's currency, so currency conversion avoids the account join
        that the turnover mart needs.
        """
        daily_totals = compute_daily_totals(postings, self.period)
        journal = balances.account_journal(
            account_intervals, daily_totals, opening, self.period, tasks
        )
        return convert_currency(
            journal, self.rates, "on_date", ["credit_amount", "debet_amount"]
        )

    def spans(self, *attributes: str) -> DataFrame:
        """Return the balances as date intervals, with the given account attributes."""
        num_partitions = self.tasks()
        account_intervals = self.terms(*attributes, tasks=num_partitions)
        journal = self.journal(
            account_intervals, self.ledger.postings, self.opening, num_partitions
        )
        return balances.compute_running_balance(journal, attributes)

    @cached_property
    def totals(self) -> DataFrame:
        """Each account's opening balance, turnover and closing balance."""
        return balances.compute_period_totals(
            self.journal(self.terms(), self.ledger.postings, self.opening)
        )

    @cached_property
    def sheet(self) -> DataFrame:
        reported_accounts = form101.get_reported_accounts(
            self.ledger.accounts, self.period
        )
        return form101.build_period_sheet(reported_accounts, self.totals)

    @cached_property
    def report(self) -> DataFrame:
        return form101.build_trial_balance(self.sheet, self.ledger.chart, self.period)
