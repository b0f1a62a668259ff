"""Analytical queries over January's balances."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import positions
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import JANUARY, build_january_books
from ledgerspark.schemas import BALANCE_INTERVALS
from ledgerspark.sources.warehouse import Warehouse


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's open position per currency and day."""
    books = build_january_books(spark, data_dir)
    return positions.compute_open_positions(books.spans("currency_rk"), books.rates)


OPEN_POSITIONS_SQL = f"""{sql.WITH_BALANCES},
    held as (
        select on_date, currency_rk,
               cast(sum(if(char_type = 'А', balance_out, 0)) as decimal(23,2)) as assets,
               cast(sum(if(char_type = 'П', balance_out, 0)) as decimal(23,2)) as liabilities,
               cast(assets - liabilities as decimal(23,2)) as net_position,
               sum(if(char_type = 'А', balance_out_rub, -balance_out_rub)) as book_rub
        from rolled join account_days using (account_rk, on_date)
        where char_type in ('А', 'П') group by 1, 2
    )
    select *, cast(net_position * rate as decimal(38,10)) - book_rub as revaluation_rub
    from (
        select *, cast(coalesce({sql.rate_as_of_sql("h.currency_rk", "h.on_date")}, 1) as decimal(14,8))
               as rate
        from held h
    )
"""


def revaluation_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end exchange difference for each foreign-currency account."""
    books = build_january_books(spark, data_dir)
    return positions.compute_exchange_differences(
        books.ledger.accounts, books.totals, books.rates, JANUARY.end
    )


EXCHANGE_DIFFERENCES_SQL = f"""{sql.WITH_BALANCES}
    select *, cast(balance_out * closing_rate as decimal(38,10)) - balance_out_rub as difference_rub
    from (
        select account_rk, currency_rk, char_type, balance_out, balance_out_rub,
               {sql.rate_as_of_sql("d.currency_rk", sql.MONTH_END)} as closing_rate
        from rolled join account_days d using (account_rk, on_date)
        where on_date = {sql.MONTH_END} and (currency_code in ('810', '643')) is not true
    )
"""


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per account."""
    return positions.compute_balance_statistics(
        build_january_books(spark, data_dir).spans()
    )


def _mean_sql(amount_col: str) -> str:
    """Build SQL for a group mean rounded to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as floats.
    """
    sum_text = f"cast(cast(sum({amount_col}) as decimal(38,10)) as text)"
    unscaled_sum = f"cast(replace({sum_text}, '.', '') as hugeint)"
    mean_kopecks = f"sign({unscaled_sum}) * ((abs({unscaled_sum}) + count(*) * 50000000) // (count(*) * 100000000))"
    return f"cast({mean_kopecks} as decimal(32,0)) * 0.01"


BALANCE_STATISTICS_SQL = f"""{sql.WITH_BALANCES}
    select account_rk, count(*) as days_in_force,
           cast({_mean_sql("balance_out")} as decimal(23,2)) as average_balance,
           cast({_mean_sql("balance_out_rub")} as decimal(30,2)) as average_balance_rub,
           min(balance_out) as min_balance, max(balance_out) as max_balance,
           first(on_date order by balance_out desc, on_date) as max_date
    from rolled group by account_rk
"""


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance."""
    return positions.find_negative_balance_periods(
        build_january_books(spark, data_dir).in_account_currency().spans()
    )


NEGATIVE_SPELLS_SQL = f"""{sql.WITH_BALANCES}
    select account_rk, min(on_date) as from_date, max(on_date) as to_date, count(*) as days,
           min(balance_out) as lowest_balance,
           first(on_date order by balance_out, on_date) as lowest_date
    from (
        select *, on_date - cast(row_number() over (
            partition by account_rk order by on_date) as int) as spell
        from rolled where balance_out < 0
    )
    group by account_rk, spell
"""


def balance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the balance mart compactly as intervals of unchanged balance and read it back."""
    books = build_january_books(spark, data_dir)
    spans_df = books.spans().unionByName(
        positions.balances_to_spans(books.opening), allowMissingColumns=True
    )
    table = Warehouse.temporary(spark).table(BALANCE_INTERVALS)
    table.replace(positions.merge_unchanged_intervals(spans_df, books.tasks()))
    return table.read()


BALANCE_INTERVALS_SQL = f"""{sql.WITH_BALANCES}
    select account_rk, min(on_date) as valid_from, max(on_date) as valid_to,
           balance_out, balance_out_rub
    from (
        select *, on_date - cast(row_number() over (
            partition by account_rk, balance_out, balance_out_rub order by on_date) as int) as run
        from balances
    )
    group by account_rk, run, balance_out, balance_out_rub
"""


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a non-zero month-end balance and no postings in the last 30 days."""
    books = build_january_books(spark, data_dir)
    ledger = books.ledger
    return positions.find_dormant_balances(
        ledger.postings, ledger.accounts, books.totals, JANUARY.end
    )


DORMANT_BALANCES_SQL = f"""{sql.WITH_BALANCES}
    select account_rk, ledger_account, balance_out, balance_out_rub, last_posting_date
    from rolled
    join account_days using (account_rk, on_date)
    left join (
        select account_rk, max(oper_date) as last_posting_date
        from raw_legs where oper_date <= {sql.MONTH_END} group by all
    ) using (account_rk)
    where on_date = {sql.MONTH_END} and balance_out != 0
        and (last_posting_date > {sql.MONTH_END} - 30) is not true
"""
