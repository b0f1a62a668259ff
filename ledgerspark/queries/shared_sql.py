"""Common table expressions (CTEs) shared by the DuckDB queries."""

from ledgerspark.periods import Period
from ledgerspark.queries.common import FEBRUARY, JANUARY
from ledgerspark.schemas import MEASURES


def with_tables(*ctes: str) -> str:
    return "with recursive " + ",".join(ctes)


def effective_on_sql(
    alias: str,
    as_of: str,
    start_col: str = "data_actual_date",
    end_col: str = "data_actual_end_date",
) -> str:
    return f"{as_of} between {alias}.{start_col} and coalesce({alias}.{end_col}, date 'infinity')"


def date_spine_sql(period: Period) -> str:
    return (
        "(select cast(day as date) as on_date"
        f" from generate_series(date '{period.start}', date '{period.end}', interval 1 day) t(day))"
    )


def signed_movement_sql(account_type: str, debit: str, credit: str) -> str:
    asset = f"{debit} - {credit}"
    liability = f"{credit} - {debit}"
    return f"case {account_type} when 'А' then {asset} when 'П' then {liability} else 0 end"


def build_legs_ctes(postings: str) -> str:
    """Build CTEs for ``pricing`` by account and day, rouble-valued ``legs`` and daily ``turnover``."""
    return f"""
    raw_legs as (
        select * from (
            select oper_date, entered_at, 'credit' as side, credit_account_rk as account_rk,
                   debet_account_rk as counter_account_rk, credit_amount as amount
            from {postings}
            union all
            select oper_date, entered_at, 'debet', debet_account_rk, credit_account_rk, debet_amount
            from {postings}
        ) where oper_date is not null and account_rk is not null
    ),
    pricing as (
        select d.account_rk, d.oper_date, a.account_rk is not null as is_open, a.char_type,
               a.currency_rk, a.currency_code, substr(a.account_number, 1, 5) as ledger_account,
               r.reduced_cource as quote,
               cast(coalesce(r.reduced_cource, 1) as decimal(14,8)) as rate
        from (select distinct account_rk, oper_date from raw_legs) d
        left join md_account_d a on a.account_rk = d.account_rk and {effective_on_sql("a", "d.oper_date")}
        left join md_exchange_rate_d r
            on r.currency_rk = a.currency_rk and {effective_on_sql("r", "d.oper_date")}
        qualify 1 = row_number() over (
            partition by d.account_rk, d.oper_date
            order by a.data_actual_date desc, r.data_actual_date desc)
    ),
    legs as (
        select *, cast(amount as decimal(24,2)) * rate as amount_rub
        from raw_legs join pricing using (account_rk, oper_date)
    ),
    turnover as (
        select oper_date as on_date, account_rk,
               cast(sum(amount) filter (side = 'credit') as decimal(23,2)) as credit_amount,
               sum(amount_rub) filter (side = 'credit') as credit_amount_rub,
               cast(sum(amount) filter (side = 'debet') as decimal(23,2)) as debet_amount,
               sum(amount_rub) filter (side = 'debet') as debet_amount_rub
        from legs group by all
    )
    """


def build_balance_ctes(period: Period) -> str:
    """Build the daily balance CTEs.

    ``balances`` is the union of the opening balances (``seed``) and the running balances
    (``rolled``) computed over ``account_days``.
    """
    movement = signed_movement_sql(
        "char_type", "coalesce(debet_amount, 0)", "coalesce(credit_amount, 0)"
    )
    movement_rub = signed_movement_sql(
        "char_type", "coalesce(debet_amount_rub, 0)", "coalesce(credit_amount_rub, 0)"
    )
    return f"""
    seed as (
        select b.on_date, b.account_rk, cast(b.balance_out as decimal(23,2)) as balance_out,
               cast(b.balance_out as decimal(24,2))
                   * cast(coalesce(r.reduced_cource, 1) as decimal(14,8)) as balance_out_rub
        from ft_balance_f b
        left join md_exchange_rate_d r
            on r.currency_rk = b.currency_rk and {effective_on_sql("r", "b.on_date")}
        where b.on_date = date '{period.opening_day}'
        qualify 1 = row_number() over (partition by b.account_rk order by r.data_actual_date desc)
    ),
    account_days as (
        select c.on_date, a.*, substr(a.account_number, 1, 5) as ledger_account,
               {movement} as moved, {movement_rub} as moved_rub
        from {date_spine_sql(period)} c
        join md_account_d a on {effective_on_sql("a", "c.on_date")}
        left join turnover t on t.account_rk = a.account_rk and t.on_date = c.on_date
        qualify 1 = row_number() over (
            partition by a.account_rk, c.on_date order by a.data_actual_date desc)
    ),
    rolled as (
        select d.on_date, d.account_rk,
               cast(coalesce(s.balance_out, 0) + d.moved as decimal(23,2)) as balance_out,
               coalesce(s.balance_out_rub, 0) + d.moved_rub as balance_out_rub
        from account_days d
        left join seed s on s.account_rk = d.account_rk and s.on_date = d.on_date - 1
        anti join account_days p on p.account_rk = d.account_rk and p.on_date = d.on_date - 1
        union all
        select d.on_date, d.account_rk, cast(p.balance_out + d.moved as decimal(23,2)),
               p.balance_out_rub + d.moved_rub
        from rolled p
        join account_days d on d.account_rk = p.account_rk and d.on_date = p.on_date + 1
    ),
    balances as (select * from seed union all select * from rolled)
    """


def build_report_ctes(period: Period) -> str:
    """Build CTEs for the per-account ``sheet``, the ``chart`` at period end and the ``report``."""
    start = f"date '{period.start}'"
    end = f"date '{period.end}'"
    amount_exprs = ", ".join(
        f"coalesce(sum({measure}_rub) filter (is_rouble), 0) as {measure}_rub,"
        f" coalesce(sum({measure}_rub) filter (not is_rouble), 0) as {measure}_val,"
        f" sum({measure}_rub) as {measure}_total"
        for measure in MEASURES
    )
    return f"""
    sheet as (
        select a.account_rk, a.account_number, substr(a.account_number, 1, 5) as ledger_account,
               a.char_type as characteristic,
               coalesce(a.currency_code in ('810', '643'), false) as is_rouble,
               coalesce(o.balance_out_rub, 0) as balance_in_rub,
               coalesce(t.debited, 0) as turn_deb_rub,
               coalesce(t.credited, 0) as turn_cre_rub,
               coalesce(c.balance_out_rub, 0) as balance_out_rub
        from md_account_d a
        left join balances o on o.account_rk = a.account_rk and o.on_date = {start} - 1
        left join balances c on c.account_rk = a.account_rk and c.on_date = {end}
        left join (
            select account_rk, sum(debet_amount_rub) as debited, sum(credit_amount_rub) as credited
            from turnover where on_date between {start} and {end} group by all
        ) t on t.account_rk = a.account_rk
        where greatest(a.data_actual_date, {start})
            <= least(coalesce(a.data_actual_end_date, {end}), {end})
        qualify 1 = row_number() over (partition by a.account_rk order by a.data_actual_date desc)
    ),
    chart as (
        select * from md_ledger_account_s l where {effective_on_sql("l", end, "start_date", "end_date")}
        qualify 1 = row_number() over (partition by ledger_account order by start_date desc)
    ),
    report as (
        select {start} as from_date, {end} as to_date, chart.chapter, sheet.ledger_account,
               sheet.characteristic, {amount_exprs}
        from sheet left join chart on chart.ledger_account = sheet.ledger_account
        group by chart.chapter, sheet.ledger_account, sheet.characteristic
    )
    """


def rate_as_of_sql(currency: str, as_of: str) -> str:
    """Build a scalar subquery for the exchange rate effective on ``as_of``, or null if none is."""
    return f"""(
        select r.reduced_cource from md_exchange_rate_d r
        where r.currency_rk = {currency} and {effective_on_sql("r", as_of)}
        order by r.data_actual_date desc limit 1
    )"""


LEGS_CTES = build_legs_ctes("ft_posting_f")
WITH_LEGS = with_tables(LEGS_CTES)
WITH_BALANCES = with_tables(LEGS_CTES, build_balance_ctes(JANUARY))
WITH_REPORT = with_tables(
    LEGS_CTES, build_balance_ctes(JANUARY), build_report_ctes(JANUARY)
)
IN_JANUARY = f"between date '{JANUARY.start}' and date '{JANUARY.end}'"
MONTH_END = f"date '{JANUARY.end}'"

KNOWN_AT_MONTH_END = f"(select * from ft_posting_f where entered_at is null or entered_at < '{FEBRUARY.start}')"
