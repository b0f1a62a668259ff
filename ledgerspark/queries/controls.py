"""Data quality controls for postings and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import controls
from ledgerspark.plans.controls import CONTROL_PREFIX, run_controls
from ledgerspark.plans.marts import Marts
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import JANUARY, JANUARY_REPORT, build_january_books
from ledgerspark.queries.dimensions import ACCOUNT_FAULTS_SQL, INTERVAL_FAULTS_SQL
from ledgerspark.queries.reports import ROLL_FORWARD_BREAKS_SQL
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.warehouse import Warehouse

_SIDE_TOTALS = """
    cast(coalesce(sum(amount) filter (side = 'debet'), 0) as decimal(23,2)) as debet_amount,
    cast(coalesce(sum(amount) filter (side = 'credit'), 0) as decimal(23,2)) as credit_amount
"""


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings and the amounts that deduplication would remove."""
    return controls.find_duplicate_postings(
        Ledger.from_folder(spark, data_dir).postings
    )


REPEATED_POSTINGS_SQL = """
    select oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
           count(*) as copies, min(entered_at) as first_entered_at,
           max(entered_at) as last_entered_at,
           cast(sum(credit_amount) - credit_amount as decimal(23,2)) as excess_credit_amount,
           cast(sum(debet_amount) - debet_amount as decimal(23,2)) as excess_debet_amount
    from ft_posting_f group by 1, 2, 3, 4, 5 having copies > 1
"""


def postings_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the legs excluded from balances because their account was unknown or not in effect."""
    ledger = Ledger.from_folder(spark, data_dir)
    return controls.unbooked_legs(ledger.postings, ledger.accounts)


UNBOOKED_LEGS_SQL = f"""{sql.WITH_LEGS},
    lives as (
        select account_rk, min(data_actual_date) as opened,
               max(coalesce(data_actual_end_date, date 'infinity')) as closed
        from md_account_d where (data_actual_end_date < data_actual_date) is not true group by all
    )
    select account_rk,
           case when opened is null then 'unknown' when opened > oper_date then 'not_yet_open'
                when closed < oper_date then 'closed' else 'gap' end as reason,
           count(*) as legs, min(oper_date) as first_date, max(oper_date) as last_date,
           {_SIDE_TOTALS}
    from legs left join lives using (account_rk) where not is_open group by 1, 2
"""


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign-currency turnover whose missing exchange rate defaulted to 1."""
    ledger = Ledger.from_folder(spark, data_dir)
    return controls.unconverted_turnover(ledger.postings, ledger.accounts, ledger.rates)


UNCONVERTED_TURNOVER_SQL = f"""{sql.WITH_LEGS}
    select *, (
        select r.reduced_cource from md_exchange_rate_d r
        where r.currency_rk = e.currency_rk and r.data_actual_date <= e.oper_date
            and r.reduced_cource is not null
        order by r.data_actual_date desc limit 1
    ) as last_known_rate
    from (
        select oper_date, currency_rk, count(*) as legs, count(distinct account_rk) as accounts,
               {_SIDE_TOTALS}
        from legs where is_open and (currency_code in ('810', '643')) is not true and quote is null
        group by 1, 2
    ) e
"""


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's debits equal its credits in roubles."""
    ledger = Ledger.from_folder(spark, data_dir)
    return controls.compute_daily_trial_balance(
        ledger.postings, ledger.accounts, ledger.rates
    )


DAILY_PROOF_SQL = f"""{sql.WITH_LEGS},
    valued as (
        select p.oper_date, cast(p.debet_amount as decimal(24,2)) * d.rate as debited,
               cast(p.credit_amount as decimal(24,2)) * c.rate as credited,
               debited - credited as gap
        from ft_posting_f p
        left join pricing d on d.account_rk = p.debet_account_rk and d.oper_date = p.oper_date
        left join pricing c on c.account_rk = p.credit_account_rk and c.oper_date = p.oper_date
        where p.oper_date is not null
    )
    select oper_date, count(*) as postings, count(*) - count(gap) as incomplete,
           count(*) filter (abs(gap) > 1) as unbalanced,
           coalesce(sum(debited) filter (gap is not null), 0) as debet_rub,
           coalesce(sum(credited) filter (gap is not null), 0) as credit_rub,
           coalesce(sum(gap), 0) as difference_rub
    from valued group by all
"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile January's snapshots against the balances computed from the postings."""
    books = build_january_books(spark, data_dir).in_account_currency()
    return controls.reconcile_snapshots(books.ledger.snapshots, books.spans(), JANUARY)


SNAPSHOT_RECONCILIATION_SQL = f"""{sql.WITH_BALANCES}
    select s.on_date, s.account_rk, s.balance_out as snapshot_balance,
           b.balance_out as computed_balance,
           cast(s.balance_out - b.balance_out as decimal(23,2)) as difference,
           case when b.account_rk is null then 'not_in_force'
                when s.balance_out is null then 'no_amount'
                when difference = 0 then 'equal' else 'differs' end as outcome
    from ft_balance_f s left join rolled b on b.account_rk = s.account_rk and b.on_date = s.on_date
    where s.on_date {sql.IN_JANUARY}
"""


def late_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the entry lag of postings for each business day."""
    return controls.profile_late_postings(Ledger.from_folder(spark, data_dir).postings)


LATENESS_PROFILE_SQL = """
    select oper_date, count(*) as postings, count(*) - count(lag) as untimed,
           count(*) filter (lag > 0) as late,
           count(*) filter (date_trunc('month', entered_at) > oper_date) as after_month_end,
           list(lag order by lag)[(99 * count(lag) + 99) // 100] as p99_lag_days,
           max(lag) as max_lag_days
    from (select *, cast(entered_at as date) - oper_date as lag from ft_posting_f)
    where oper_date is not null group by oper_date
"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return controls.match_reversals(Ledger.from_folder(spark, data_dir).postings)


REVERSAL_PAIRS_SQL = """
    with numbered as (
        select *, row_number() over (
            partition by debet_account_rk, credit_account_rk, debet_amount, credit_amount
            order by oper_date) as pair_no
        from ft_posting_f where oper_date is not null
    )
    select d.debet_account_rk as low_account_rk, d.credit_account_rk as high_account_rk,
           d.debet_amount as low_amount, d.credit_amount as high_amount, d.pair_no,
           d.oper_date as low_debited_on, c.oper_date as low_credited_on,
           abs(d.oper_date - c.oper_date) as days_apart
    from numbered d join numbered c
        on c.credit_account_rk = d.debet_account_rk and c.debet_account_rk = d.credit_account_rk
        and c.credit_amount = d.debet_amount and c.debet_amount = d.credit_amount
        and c.pair_no = d.pair_no
    where d.debet_account_rk < d.credit_account_rk
"""


def month_end_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate January's marts, run the pre-filing controls and count their findings."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    Marts(warehouse, ledger).refresh(JANUARY, seed=True)
    finding_counts = run_controls(warehouse, JANUARY_REPORT, ledger)
    runs = warehouse.log.runs(*[CONTROL_PREFIX + name for name in finding_counts])
    return runs.selectExpr("dag_id", "status", "row_count as findings")


_IN_JANUARY_ONLY = f"""
    with ft_posting_f as (select * from all_postings where oper_date {sql.IN_JANUARY})
"""
CONTROL_FINDINGS_SQL = "with all_postings as (select * from ft_posting_f)" + " union all ".join(
    f"select 'control_{name}' as dag_id, 'Success' as status, count(*) as findings from {findings_sql}"
    for name, findings_sql in {
        "unproven_days": f"({DAILY_PROOF_SQL})"
        f" where oper_date {sql.IN_JANUARY} and (incomplete > 0 or unbalanced > 0)",
        "unbooked_legs": f"({_IN_JANUARY_ONLY} select * from ({UNBOOKED_LEGS_SQL}))",
        "unconverted_turnover": f"({UNCONVERTED_TURNOVER_SQL}) where oper_date {sql.IN_JANUARY}",
        "snapshot_differences": f"({SNAPSHOT_RECONCILIATION_SQL}) where outcome != 'equal'",
        "report_breaks": f"({ROLL_FORWARD_BREAKS_SQL})",
        "interval_faults": f"({INTERVAL_FAULTS_SQL})",
        "account_faults": f"({ACCOUNT_FAULTS_SQL})",
    }.items()
)
