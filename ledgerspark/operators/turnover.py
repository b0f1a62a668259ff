"""Daily credit and debit turnover of each account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.legs import CREDIT, DEBIT, explode_posting_legs
from ledgerspark.operators.lookups import RateLookup, attach_account, convert_currency
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import TOTAL_TYPE, TURNOVER_MART


def sum_side_turnover(side: str) -> Column:
    """Aggregate legs to ``<side>_amount``, which is null if that side has no amount."""
    return F.expr(
        f"cast(sum(amount) filter (where side = '{side}') as {TOTAL_TYPE}) as {side}_amount"
    )


def compute_daily_totals(
    postings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Compute ``legs``, ``credit_amount`` and ``debet_amount`` per account and posting date.

    This is the only step that processes every posting. Partial aggregation runs before the shuffle,
    so each task emits only one row per day even for the busiest account.
    """
    legs = explode_posting_legs(filter_by_period(postings, "oper_date", period))
    # A join on both keys sorts by them in this order, so put the higher-cardinality account first.
    totals = legs.groupBy("account_rk", F.col("oper_date").alias("on_date")).agg(
        F.expr("count(1) as legs"), sum_side_turnover(CREDIT), sum_side_turnover(DEBIT)
    )
    return totals.selectExpr("on_date", "* except (on_date)")


def convert_turnover(daily_totals: DataFrame, rates: RateLookup) -> DataFrame:
    """Add rouble amounts to daily totals with ``currency_rk`` and cast to the mart schema."""
    converted = convert_currency(
        daily_totals, rates, "on_date", ["credit_amount", "debet_amount"]
    )
    return converted.selectExpr(*TURNOVER_MART.casts)


def build_turnover_mart(
    postings: DataFrame,
    accounts: DataFrame,
    rates: RateLookup,
    period: Period | None = None,
) -> DataFrame:
    """Build the turnover mart of daily totals in account currency and in roubles.

    Uses the exchange rate of the account's currency on that day, or 1 if the currency or rate is
    unknown.
    """
    daily_totals = attach_account(
        compute_daily_totals(postings, period),
        accounts,
        ["currency_rk"],
        period,
        only=rates.quoted,
        most_rows=lambda: 2 * filter_by_period(postings, "oper_date", period).count(),
    )
    return convert_turnover(daily_totals, rates)
