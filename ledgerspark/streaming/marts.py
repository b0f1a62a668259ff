"""Turnover, balance and Form 101 marts, updated incrementally from a posting feed.

All three are sums over postings. Each micro-batch reuses the batch jobs' operators, and its results
are added to the stored totals. The dimensions must not change while a table accumulates totals.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.operators.balances import compute_period_totals
from ledgerspark.operators.form101 import (
    build_period_sheet,
    get_reported_accounts,
    build_trial_balance,
)
from ledgerspark.operators.legs import Valuation
from ledgerspark.operators.lookups import AccountLookup
from ledgerspark.operators.turnover import compute_daily_totals, convert_turnover
from ledgerspark.periods import Period, report_period
from ledgerspark.plans.books import Books
from ledgerspark.schemas import (
    BALANCE_MART,
    FORM_101,
    POSTINGS,
    REPORT_AMOUNTS,
    ROUBLE_TYPE,
    TOTAL_TYPE,
    TURNOVER_MART,
)
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.tables import empty_table
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.accounts import prune_account_lookup
from ledgerspark.streaming.sinks import (
    LIVE,
    LiveSpec,
    LiveTable,
    build_foreach_batch_writer,
)

LIVE_TURNOVER = LiveSpec(
    LIVE, TURNOVER_MART.name, TURNOVER_MART.columns, TURNOVER_MART.key
)

LIVE_BALANCES = LiveSpec(
    LIVE,
    "closing_balances",
    {
        "account_rk": "bigint",
        "balance_out": TOTAL_TYPE,
        "balance_out_rub": ROUBLE_TYPE,
        "last_posting_date": "date",
    },
    key=("account_rk",),
    aggregates=(("last_posting_date", "max"),),
)

LIVE_FORM_101 = LiveSpec(
    LIVE,
    FORM_101.name,
    FORM_101.columns,
    key=tuple(name for name in FORM_101.columns if name not in REPORT_AMOUNTS),
)


def spec_for_period(spec: LiveSpec, period: Period) -> LiveSpec:
    """Return a period-specific table spec, so jobs for different months can run concurrently."""
    return spec.stored_as(
        LIVE, f"{spec.name}_{period.start:%Y%m%d}_{period.end:%Y%m%d}"
    )


def stream_turnover(
    feed: DataFrame, warehouse: Warehouse, ledger: Ledger
) -> DataStreamWriter:
    """Maintain ``LIVE_TURNOVER``. Back-dated postings require no extra processing."""
    table = LiveTable(warehouse, LIVE_TURNOVER)
    valuation = Valuation.build(ledger.accounts, ledger.rates)

    def process_batch(postings: DataFrame, batch_id: int) -> None:
        daily_totals = prune_account_lookup(postings, valuation.accounts).attach(
            compute_daily_totals(postings), "on_date"
        )
        table.add(convert_turnover(daily_totals, valuation.rates), batch_id)

    return build_foreach_batch_writer(feed, warehouse, table.spec.name, process_batch)


def _stream_totals(
    feed: DataFrame,
    warehouse: Warehouse,
    books: Books,
    spec: LiveSpec,
    summarize: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Initialize a table with the opening balances and add the deltas from each micro-batch.

    ``summarize`` converts reported accounts and their period totals into output rows.
    """
    table = LiveTable(warehouse, spec_for_period(spec, books.period))
    terms = books.terms()
    reported_accounts = get_reported_accounts(books.ledger.accounts, books.period)
    lookup = AccountLookup.of(terms.join(reported_accounts, "account_rk"))

    def compute_totals(
        intervals: DataFrame, postings: DataFrame, opening: DataFrame
    ) -> DataFrame:
        return compute_period_totals(
            books.journal(intervals.select(*terms.columns), postings, opening)
        )

    def process_batch(postings: DataFrame, batch_id: int) -> None:
        intervals = prune_account_lookup(postings, lookup).intervals
        deltas = compute_totals(
            intervals, postings, empty_table(warehouse.spark, BALANCE_MART)
        )
        deltas = deltas.filter("last_posting_date is not null")
        table.add(
            summarize(intervals.select(*reported_accounts.columns).distinct(), deltas),
            batch_id,
        )

    opening_totals = compute_totals(
        lookup.intervals, empty_table(warehouse.spark, POSTINGS), books.opening
    )
    table.start_with(
        summarize(
            lookup.intervals.select(*reported_accounts.columns).distinct(),
            opening_totals,
        )
    )
    return build_foreach_batch_writer(feed, warehouse, table.spec.name, process_batch)


def stream_balances(
    feed: DataFrame, warehouse: Warehouse, ledger: Ledger, report_date: date
) -> DataStreamWriter:
    """Maintain the month's ``LIVE_BALANCES``: each account's month-end closing balance."""

    def get_closing_balances(_: DataFrame, totals: DataFrame) -> DataFrame:
        return totals.filter("balance_out is not null")

    books = Books(ledger, report_period(report_date))
    return _stream_totals(feed, warehouse, books, LIVE_BALANCES, get_closing_balances)


def live_form_101(
    feed: DataFrame, warehouse: Warehouse, ledger: Ledger, report_date: date
) -> DataStreamWriter:
    """Maintain the month's ``LIVE_FORM_101`` report from the postings received so far."""
    period = report_period(report_date)

    def build_report(accounts: DataFrame, totals: DataFrame) -> DataFrame:
        return build_trial_balance(
            build_period_sheet(accounts, totals), ledger.chart, period
        )

    return _stream_totals(
        feed, warehouse, Books(ledger, period), LIVE_FORM_101, build_report
    )
