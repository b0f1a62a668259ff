"""Analyses of postings and turnover: statements, rankings, spikes and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import (
    subtract_amounts,
    add_amounts,
    multiply_amount,
    total,
)
from ledgerspark.operators.balances import build_signed_account_intervals
from ledgerspark.operators.legs import DEBIT, Valuation, explode_posting_legs
from ledgerspark.operators.lookups import AccountLookup
from ledgerspark.operators.running import RunningTotal, running_totals
from ledgerspark.operators.skew import HotKeys, join_on
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import TOTAL_TYPE
from ledgerspark.sources.scratch import checkpoint

SAMPLING_INTERVAL = 10_000_000


def build_account_statements(
    postings: DataFrame, accounts: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Return each account's legs in the period with line numbers and a running balance.

    ``balances`` holds the ``balance_out`` of the day before the period. As in the balance mart,
    legs outside the account's effective intervals are excluded and a gap resets the balance.
    """
    lookup = AccountLookup.of(
        build_signed_account_intervals(accounts, period).drop("reaches_close")
    )
    signed_amount = f"case if(side = '{DEBIT}', sign, -sign) when 1 then amount when -1 then -amount end"
    period_legs = explode_posting_legs(filter_by_period(postings, "oper_date", period))
    hot_keys = HotKeys(period_legs, "account_rk")
    legs = (
        lookup.attach(period_legs, hot=hot_keys)
        .filter("run_start is not null")
        .selectExpr("* except (sign)", "1 as lines", f"{signed_amount} as moved")
    )
    opening_balances = filter_by_period(
        balances, "on_date", Period.single(period.opening_day)
    ).selectExpr(
        "account_rk",
        "date_add(on_date, 1) as run_start",
        "on_date as oper_date",
        "0 as lines",
        "balance_out as moved",
    )
    detail_cols = ("oper_date", "entered_at", "side", "counter_account_rk", "amount")
    statement_lines = running_totals(
        legs.unionByName(opening_balances, allowMissingColumns=True),
        order=("account_rk", "run_start", *detail_cols),
        totals={
            "line_no": RunningTotal("lines", within=("account_rk",)),
            "balance_after": RunningTotal("moved", within=("account_rk", "run_start")),
        },
        is_large=hot_keys.salting("account_rk").is_hot,
    )
    return statement_lines.filter("lines = 1").selectExpr(
        "account_rk",
        "line_no",
        *detail_cols,
        f"cast(balance_after as {TOTAL_TYPE}) as balance_after",
    )


def compute_correspondence_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute monthly turnover for each pair of debit and credit ledger accounts."""
    account_key_cols = ("debet_account_rk", "credit_account_rk")
    valid_postings = postings.dropna(subset=["oper_date", *account_key_cols])
    return (
        Valuation.build(accounts, rates)
        .postings(valid_postings)
        .groupBy(
            F.trunc("oper_date", "month").alias("month_start"),
            "debet_ledger_account",
            "credit_ledger_account",
        )
        .agg(
            F.expr("count(1) as postings"),
            F.count_distinct(*account_key_cols).alias("account_pairs"),
            F.expr(f"{total('debet_amount_rub')} as debet_rub"),
            F.expr(f"{total('credit_amount_rub')} as credit_rub"),
        )
    )


def _total_turnover(turnover: DataFrame) -> DataFrame:
    total_rub = add_amounts("nvl(debet_amount_rub, 0)", "nvl(credit_amount_rub, 0)")
    return turnover.selectExpr("on_date", "account_rk", f"{total_rub} as turnover_rub")


def get_top_accounts(
    reported_accounts: DataFrame, turnover: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top reported accounts by turnover in each ledger account, with their share.

    Spark also applies the row number limit before the shuffle, so only each task's top rows
    reach a ledger account's window partition.
    """
    active_accounts = checkpoint(
        _total_turnover(turnover)
        .groupBy("account_rk")
        .agg(F.expr("sum(turnover_rub) as turnover_rub"))
        .filter("turnover_rub > 0")
        .join(reported_accounts.select("account_rk", "ledger_account"), "account_rk")
    )
    rank_window = Window.partitionBy("ledger_account").orderBy(
        F.desc("turnover_rub"), "account_rk"
    )
    top_accounts = active_accounts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(f"place <= {top_n}")
    ledger_totals = active_accounts.groupBy("ledger_account").agg(
        F.sum("turnover_rub").alias("ledger_rub")
    )
    return join_on(
        top_accounts, ledger_totals, ["ledger_account"], "inner", null_safe=True
    ).selectExpr(
        "ledger_account",
        "place",
        "account_rk",
        "turnover_rub",
        "cast(turnover_rub as double) / cast(ledger_rub as double) as share",
    )


def detect_turnover_spikes(
    turnover: DataFrame,
    lookback_days: int = 28,
    min_prior_days: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Return the days when an account's turnover exceeds ``factor`` times its trailing average."""
    # Subtracting two expanding frames costs two additions per row; a sliding frame, one per day.
    expanding_window = (
        "partition by account_rk order by on_date range between unbounded preceding and"
    )
    before_today, before_lookback = (
        f"over ({expanding_window} {days} preceding)" for days in (1, lookback_days + 1)
    )
    prior_rub = subtract_amounts(
        f"sum(turnover_rub) {before_today}",
        f"nvl(sum(turnover_rub) {before_lookback}, 0)",
    )
    scaled_turnover = multiply_amount(
        "turnover_rub", "prior_days", at_most=lookback_days
    )
    return (
        _total_turnover(turnover)
        .selectExpr(
            "*",
            f"count(1) {before_today} - count(1) {before_lookback} as prior_days",
            f"{prior_rub} as prior_rub",
        )
        .filter(f"prior_days >= {min_prior_days} and prior_rub > 0")
        .filter(
            f"{scaled_turnover} > {multiply_amount('prior_rub', factor, at_most=factor)}"
        )
    )


def monetary_unit_sample(
    legs: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample the positive legs at which the running total reaches each multiple of ``interval``."""
    order_cols = ("oper_date", "account_rk", "counter_account_rk", "amount_rub")
    positive_legs = legs.filter("amount_rub > 0").select(*order_cols)
    with_totals = running_totals(
        positive_legs, order_cols, {"cumulative_rub": RunningTotal("amount_rub")}
    )

    def count_intervals(amount_expr: str) -> str:
        # Integer division is much cheaper than decimal division, which only very large sums need.
        integer_div = f"bigint({amount_expr}) div {interval}"
        decimal_div = f"{amount_expr} div {interval}"
        return f"if({amount_expr} < {2**62}, {integer_div}, {decimal_div})"

    previous_total = subtract_amounts("cumulative_rub", "amount_rub")
    hits = f"{count_intervals('cumulative_rub')} - {count_intervals(previous_total)}"
    return with_totals.withColumn("hits", F.expr(hits)).filter("hits > 0")
