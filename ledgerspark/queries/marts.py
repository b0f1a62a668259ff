"""Queries that populate, incrementally update and restate the daily marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import subtract_amounts
from ledgerspark.operators.balances import diff_balances, build_day_sheet
from ledgerspark.periods import Period
from ledgerspark.plans.marts import Marts
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import FEBRUARY, JANUARY
from ledgerspark.queries.loads import load_corrected_ledger
from ledgerspark.schemas import POSTINGS, RATES
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.warehouse import Warehouse


def _create_empty_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts(Warehouse.temporary(spark), Ledger.from_folder(spark, data_dir))


def account_turnover_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's daily credit and debit per account, in account currency and roubles."""
    marts = _create_empty_marts(spark, data_dir)
    marts.fill_turnover(JANUARY.days())
    return marts.turnover.read()


ACCOUNT_TURNOVER_SQL = (
    sql.WITH_LEGS + f"select * from turnover where on_date {sql.IN_JANUARY}"
)


def opening_balance_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the balance mart from the year-end snapshot and return it."""
    marts = _create_empty_marts(spark, data_dir)
    marts.seed_balances(JANUARY.opening_day)
    return marts.balances.read()


OPENING_BALANCE_SQL = sql.WITH_BALANCES + "select * from seed"


def account_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance at year end and on each January day it is effective."""
    marts = _create_empty_marts(spark, data_dir)
    marts.refresh(JANUARY, seed=True)
    return marts.balances.read()


ACCOUNT_BALANCE_SQL = sql.WITH_BALANCES + "select * from balances"


def refresh_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both marts for January twice and return the control totals per date."""
    marts = _create_empty_marts(spark, data_dir)
    marts.refresh(JANUARY, seed=True)
    marts.refresh(JANUARY, seed=True)
    return marts.control_totals()


CONTROL_TOTALS_SQL = f"""{sql.WITH_BALANCES}
    select 'fill_account_turnover_f' as dag_id, on_date, 'Success' as status,
           count(account_rk) as row_count, coalesce(sum(debet_amount_rub), 0) as total_rub
    from {sql.date_spine_sql(JANUARY)} left join turnover using (on_date) group by on_date
    union all
    select 'fill_account_balance_f', on_date, 'Success',
           count(account_rk), coalesce(sum(balance_out_rub), 0)
    from {sql.date_spine_sql(Period(JANUARY.opening_day, JANUARY.end))} left join balances using (on_date)
    group by on_date
"""


def close_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 1 February to January's marts and return that day's account balances and turnover."""
    business_date = FEBRUARY.start
    marts = _create_empty_marts(spark, data_dir)
    marts.refresh(JANUARY, seed=True)
    marts.close_day(business_date)
    return build_day_sheet(
        marts.balances.read([JANUARY.end, business_date]),
        marts.turnover.read([business_date]),
        business_date,
    )


DAY_SHEET_SQL = f"""
    {sql.with_tables(sql.LEGS_CTES, sql.build_balance_ctes(Period(JANUARY.start, FEBRUARY.start)))}
    select b.on_date, b.account_rk, coalesce(p.balance_out, 0) as balance_in,
           coalesce(p.balance_out_rub, 0) as balance_in_rub,
           coalesce(t.debet_amount, 0) as debet_amount,
           coalesce(t.credit_amount, 0) as credit_amount,
           b.balance_out, b.balance_out_rub
    from balances b
    left join balances p on p.account_rk = b.account_rk and p.on_date = b.on_date - 1
    left join turnover t on t.account_rk = b.account_rk and t.on_date = b.on_date
    where b.on_date = date '{FEBRUARY.start}'
"""


def restate_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate January with the postings entered after month end and return the changed balances."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    is_late = F.expr(f"coalesce(entered_at >= timestamp_ntz'{FEBRUARY.start}', false)")
    month_end_marts = Marts(
        warehouse, ledger.with_tables({POSTINGS: ledger.postings.filter(~is_late)})
    )
    month_end_marts.refresh(JANUARY, seed=True)
    original_balances_df = month_end_marts.balances.read()

    marts = Marts(warehouse, ledger)
    marts.restate(ledger.postings.filter(is_late), JANUARY)
    return diff_balances(original_balances_df, marts.balances.read())


LATE_POSTING_CHANGES_SQL = f"""
    select on_date, account_rk, o.balance_out as old_balance_out,
           o.balance_out_rub as old_balance_out_rub, n.balance_out, n.balance_out_rub
    from (
        {sql.with_tables(sql.build_legs_ctes(sql.KNOWN_AT_MONTH_END), sql.build_balance_ctes(JANUARY))}
        select * from balances
    ) o
    join ({ACCOUNT_BALANCE_SQL}) n using (on_date, account_rk)
    where o.balance_out != n.balance_out or o.balance_out_rub != n.balance_out_rub
"""


def restate_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rate extracts, recompute January and return the changed rouble balances."""
    warehouse = Warehouse.temporary(spark)
    marts = Marts(warehouse, Ledger.from_folder(spark, data_dir))
    marts.refresh(JANUARY, seed=True)
    original_balances_df = marts.balances.read()

    Marts(warehouse, load_corrected_ledger(warehouse, data_dir, RATES)).refresh(
        JANUARY, seed=True
    )
    return diff_balances(original_balances_df, marts.balances.read()).selectExpr(
        "on_date",
        "account_rk",
        "balance_out",
        "old_balance_out_rub",
        "balance_out_rub",
        f"{subtract_amounts('balance_out_rub', 'old_balance_out_rub')} as difference_rub",
    )
