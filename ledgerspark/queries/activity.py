"""Queries that analyse postings and turnover."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import activity
from ledgerspark.operators.form101 import get_reported_accounts
from ledgerspark.operators.legs import DEBIT
from ledgerspark.operators.lookups import RateLookup
from ledgerspark.operators.turnover import build_turnover_mart
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import JANUARY, build_january_books, build_valued_legs
from ledgerspark.sources.ledger import Ledger


def posting_legs_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both legs of every posting, with that day's account version, rate and rouble value."""
    return build_valued_legs(spark, data_dir)


ROUBLE_LEGS_SQL = f"""{sql.WITH_LEGS}
    select oper_date, side, account_rk, counter_account_rk, ledger_account, currency_rk,
           amount, rate, amount_rub
    from legs
"""


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every account's January statement, with a running balance."""
    ledger = Ledger.from_folder(spark, data_dir)
    return activity.build_account_statements(
        ledger.postings, ledger.accounts, ledger.snapshots, JANUARY
    )


STATEMENTS_SQL = f"""{sql.WITH_BALANCES},
    lines as (
        select *, row_number() over (
            partition by account_rk
            order by oper_date, entered_at, side, counter_account_rk, amount) as line_no,
            if(side = 'debet', coalesce(amount, 0), 0) as debited,
            if(side = 'credit', coalesce(amount, 0), 0) as credited
        from legs where is_open and oper_date {sql.IN_JANUARY}
    )
    select l.account_rk, line_no, oper_date, entered_at, side, counter_account_rk, amount,
           cast(coalesce(p.balance_out, 0) + sum({sql.signed_movement_sql("char_type", "debited", "credited")})
               over (partition by l.account_rk, oper_date order by line_no)
               as decimal(23,2)) as balance_after
    from lines l left join balances p on p.account_rk = l.account_rk and p.on_date = l.oper_date - 1
"""


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover by debit and credit ledger account pair."""
    ledger = Ledger.from_folder(spark, data_dir)
    return activity.compute_correspondence_turnover(
        ledger.postings, ledger.accounts, ledger.rates
    )


CORRESPONDENCE_SQL = f"""{sql.WITH_LEGS}
    select cast(date_trunc('month', p.oper_date) as date) as month_start,
           d.ledger_account as debet_ledger_account, c.ledger_account as credit_ledger_account,
           count(*) as postings, count(distinct [d.account_rk, c.account_rk]) as account_pairs,
           coalesce(sum(cast(p.debet_amount as decimal(24,2)) * d.rate), 0) as debet_rub,
           coalesce(sum(cast(p.credit_amount as decimal(24,2)) * c.rate), 0) as credit_rub
    from ft_posting_f p
    join pricing d on d.account_rk = p.debet_account_rk and d.oper_date = p.oper_date
    join pricing c on c.account_rk = p.credit_account_rk and c.oper_date = p.oper_date
    group by all
"""


def top_accounts_per_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by January turnover within each ledger account."""
    books = build_january_books(spark, data_dir)
    return activity.get_top_accounts(
        get_reported_accounts(books.ledger.accounts, JANUARY), books.turnover
    )


TOP_ACCOUNTS_SQL = f"""{sql.WITH_REPORT}
    select ledger_account,
           cast(row_number() over (
               partition by ledger_account order by turnover_rub desc, account_rk) as int) as place,
           account_rk, turnover_rub,
           cast(turnover_rub as double)
               / cast(sum(turnover_rub) over (partition by ledger_account) as double) as share
    from (select *, turn_deb_rub + turn_cre_rub as turnover_rub from sheet)
    where turnover_rub > 0 qualify place <= 10
"""


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's turnover exceeded ten times its trailing average."""
    ledger = Ledger.from_folder(spark, data_dir)
    rates = RateLookup.build(ledger.rates)
    return activity.detect_turnover_spikes(
        build_turnover_mart(ledger.postings, ledger.accounts, rates)
    )


TURNOVER_SPIKES_SQL = f"""{sql.WITH_LEGS},
    daily as (
        select on_date, account_rk,
               coalesce(debet_amount_rub, 0) + coalesce(credit_amount_rub, 0) as turnover_rub
        from turnover
    )
    select d.*, count(*) as prior_days, sum(p.turnover_rub) as prior_rub
    from daily d
    join daily p on p.account_rk = d.account_rk
        and p.on_date between d.on_date - 28 and d.on_date - 1
    group by d.on_date, d.account_rk, d.turnover_rub
    having prior_days >= 5 and prior_rub > 0 and sum(d.turnover_rub) > 10 * prior_rub
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary unit sample of debits at an interval of ten million roubles."""
    return activity.monetary_unit_sample(build_valued_legs(spark, data_dir, [DEBIT]))


MONETARY_UNIT_SAMPLE_SQL = f"""{sql.WITH_LEGS}
    select *, cast(
        cast(floor(cumulative_rub) as hugeint) // {activity.SAMPLING_INTERVAL}
        - cast(floor(cumulative_rub - amount_rub) as hugeint) // {activity.SAMPLING_INTERVAL}
        as bigint) as hits
    from (
        select oper_date, account_rk, counter_account_rk, amount_rub,
               sum(amount_rub) over (
                   order by oper_date, account_rk, counter_account_rk, amount_rub
                   rows unbounded preceding) as cumulative_rub
        from legs where side = 'debet' and amount_rub > 0
    )
    where hits > 0
"""
