"""Approximate aggregations of posting legs, using fixed-size sketches built per partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.legs import SIDES, explode_posting_legs
from ledgerspark.operators.lookups import AccountLookup

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def active_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count legs and estimate distinct accounts per ledger account by day, week and month.

    Weekly and monthly estimates merge the daily sketches, so the postings are scanned only once.
    """
    lookup = AccountLookup.build(accounts, ["ledger_account"])
    daily_sketches = (
        lookup.attach(explode_posting_legs(postings.filter("oper_date is not null")))
        .groupBy("oper_date", "ledger_account")
        .agg(
            F.expr("count(1) as legs"),
            F.hll_sketch_agg("account_rk", SKETCH_BITS).alias("sketch"),
        )
    )
    periods_expr = """stack(3,
        'day', oper_date, 'week', trunc(oper_date, 'week'), 'month', trunc(oper_date, 'month')
    ) as (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start", "ledger_account")
        .agg(
            F.sum("legs").alias("legs"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
        )
    )


def estimate_amount_quantiles(
    legs: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of leg amounts in roubles, per ledger account and side."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("amount_rub").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        legs.filter("amount is not null")
        .groupBy("ledger_account", "side")
        .agg(F.expr("count(1) as legs"), estimates.alias("estimates"))
        .selectExpr(
            "ledger_account",
            "side",
            "legs",
            *[
                f"estimates[{index}] as p{percentile}_rub"
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_accounts(
    postings: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find accounts that appear in at least ``1 / inverse_support`` of the postings on a side.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second pass
    counts only those candidates, which avoids a full shuffle by account.
    """
    frequent_items = postings.freqItems(
        [f"{side}_account_rk" for side in SIDES], 1 / (2 * inverse_support)
    )
    candidates = {
        account for side_accounts in frequent_items.first() for account in side_accounts
    } - {None}
    candidate_key = F.when(F.col("account_rk").isin(candidates), F.col("account_rk"))
    return (
        explode_posting_legs(postings)
        .groupBy("side", candidate_key.alias("account_rk"))
        .agg(F.expr("count(1) as postings"))
        .withColumn(
            "total_postings", F.sum("postings").over(Window.partitionBy("side"))
        )
        .filter(
            f"account_rk is not null and postings * {inverse_support} >= total_postings"
        )
    )
