"""Balance analytics. ``spans`` are the balance intervals from ``compute_running_balance``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import (
    to_roubles,
    mean_in_kopecks,
    subtract_amounts,
    total,
)
from ledgerspark.operators.balances import aggregate_spans
from ledgerspark.operators.legs import explode_posting_legs
from ledgerspark.operators.lookups import RateLookup, classify_accounts
from ledgerspark.operators.temporal import (
    expand_days,
    mark_runs,
    merge_runs,
    get_versions_as_of,
)
from ledgerspark.schemas import ACCOUNTS, BALANCE_INTERVALS, BALANCE_MART, TOTAL_TYPE


def compute_open_positions(spans: DataFrame, rates: RateLookup) -> DataFrame:
    """Compute assets minus liabilities and the rouble revaluation difference per day and currency.

    ``spans`` must include a ``currency_rk`` column.
    """
    agg_exprs = (
        f"cast({total('balance_out', 'sign = 1')} as {TOTAL_TYPE}) as assets",
        f"cast({total('balance_out', 'sign = -1')} as {TOTAL_TYPE}) as liabilities",
        f"{total('balance_out_rub', 'sign = 1')} as assets_rub",
        f"{total('balance_out_rub', 'sign = -1')} as liabilities_rub",
    )
    positions = (
        expand_days(aggregate_spans(spans.filter("sign != 0"), ["currency_rk", "sign"]))
        .groupBy("on_date", "currency_rk")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "* except (assets_rub, liabilities_rub)",
            f"cast(assets - liabilities as {TOTAL_TYPE}) as net_position",
            f"{subtract_amounts('assets_rub', 'liabilities_rub')} as book_rub",
        )
    )
    revaluation = subtract_amounts(to_roubles("net_position", "rate"), "book_rub")
    return rates.attach(positions, "on_date").selectExpr(
        "* except (quote)", f"{revaluation} as revaluation_rub"
    )


def compute_exchange_differences(
    accounts: DataFrame,
    closing_balances: DataFrame,
    rates: RateLookup,
    as_of_date: date,
) -> DataFrame:
    """Compare each foreign-currency balance at the closing rate with its booked rouble value.

    ``closing_balances`` must be for ``as_of_date``. The difference is null if there is no rate.
    """
    fx_accounts = classify_accounts(
        get_versions_as_of(accounts, ACCOUNTS, as_of_date)
    ).filter("not is_rouble")
    accounts_with_rates = rates.attach(
        fx_accounts.withColumn("on_date", F.lit(as_of_date)), "on_date"
    )
    return accounts_with_rates.join(closing_balances, "account_rk").selectExpr(
        "account_rk",
        "currency_rk",
        "char_type",
        *BALANCE_MART.payload,
        "quote as closing_rate",
        f"{subtract_amounts(to_roubles('balance_out', 'quote'), 'balance_out_rub')} as difference_rub",
    )


def compute_balance_statistics(spans: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and maximum balance over its effective days."""
    # Find the peak before expanding spans to days, so Spark does not have to sort the daily rows.
    peak_expr = "min(struct(-balance_out as negated, valid_from)) over (partition by account_rk)"
    account_stats = (
        expand_days(spans.withColumn("peak", F.expr(peak_expr)))
        .groupBy("account_rk")
        .agg(
            F.expr("count(1) as days_in_force"),
            F.sum("balance_out").alias("summed"),
            F.sum("balance_out_rub").alias("summed_rub"),
            F.min("balance_out").alias("min_balance"),
            F.expr(
                "max(balance_out) filter (where on_date = peak.valid_from) as max_balance"
            ),
            F.min("peak.valid_from").alias("max_date"),
        )
    )
    average = mean_in_kopecks("summed", "days_in_force")
    average_rub = mean_in_kopecks("summed_rub", "days_in_force")
    return account_stats.selectExpr(
        "account_rk",
        "days_in_force",
        f"cast({average} as {TOTAL_TYPE}) as average_balance",
        f"cast({average_rub} as decimal(30,2)) as average_balance_rub",
        "min_balance",
        "max_balance",
        "max_date",
    )


def find_negative_balance_periods(spans: DataFrame) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance."""
    return (
        mark_runs(spans.filter("balance_out < 0"), "account_rk")
        .groupBy("account_rk", "run_start")
        .agg(
            F.max("valid_to").alias("to_date"),
            F.expr("min(struct(balance_out, valid_from)) as lowest"),
        )
        .selectExpr(
            "account_rk",
            "run_start as from_date",
            "to_date",
            "datediff(to_date, run_start) + 1L as days",
            "lowest.balance_out as lowest_balance",
            "lowest.valid_from as lowest_date",
        )
    )


def balances_to_spans(balances: DataFrame) -> DataFrame:
    """Convert balance mart rows to single-day spans."""
    return balances.selectExpr(
        "account_rk",
        "on_date as valid_from",
        "on_date as valid_to",
        *BALANCE_MART.payload,
    )


def merge_unchanged_intervals(spans: DataFrame, tasks: int | None = None) -> DataFrame:
    """Merge each account's adjacent spans that have the same currency and rouble balances.

    ``tasks`` is the number of partitions for the sort; use the same number as the source journal.
    """
    balances = spans.select(*BALANCE_INTERVALS.columns)
    if tasks:
        balances = balances.repartition(tasks, "account_rk")
    return merge_runs(balances, "account_rk", BALANCE_MART.payload)


def find_dormant_balances(
    postings: DataFrame,
    accounts: DataFrame,
    closing_balances: DataFrame,
    as_of_date: date,
    idle_days: int = 30,
) -> DataFrame:
    """Find non-zero balances with no postings in the ``idle_days`` ending on ``as_of_date``."""
    last_activity = (
        explode_posting_legs(postings.filter(F.col("oper_date") <= as_of_date))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    nonzero_balances = closing_balances.filter("balance_out != 0").select(
        "account_rk", *BALANCE_MART.payload
    )
    last_posting = F.col("last_posting_date")
    return (
        classify_accounts(get_versions_as_of(accounts, ACCOUNTS, as_of_date))
        .select("account_rk", "ledger_account")
        .join(nonzero_balances, "account_rk")
        .join(last_activity, "account_rk", "left")
        .filter(
            last_posting.isNull()
            | (last_posting <= as_of_date - timedelta(days=idle_days))
        )
    )
