"""Controls that find postings and balances which would distort the marts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import subtract_amounts, total
from ledgerspark.operators.legs import Valuation
from ledgerspark.operators.lookups import build_account_intervals, attach_account
from ledgerspark.operators.skew import expand_ranges, join_on
from ledgerspark.operators.temporal import covers, resolve_effective_intervals
from ledgerspark.operators.turnover import compute_daily_totals
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import POSTINGS, RATES, TOTAL_TYPE


def _side_totals() -> list[Column]:
    amount_cols = ("debet_amount", "credit_amount")
    return [
        F.expr(f"cast({total(name)} as {TOTAL_TYPE}) as {name}") for name in amount_cols
    ]


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return duplicate postings and the excess amounts that deduplication would remove."""
    posting_counts = postings.groupBy(*POSTINGS.columns).agg(
        F.expr("count(1) as copies"),
        F.min("entered_at").alias("first_entered_at"),
        F.max("entered_at").alias("last_entered_at"),
    )
    excess_exprs = [
        f"cast({amount} * cast(copies - 1 as decimal(19,0)) as {TOTAL_TYPE}) as excess_{amount}"
        for amount in ("credit_amount", "debet_amount")
    ]
    return posting_counts.filter("copies > 1").selectExpr("*", *excess_exprs)


def unbooked_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum the amounts posted outside an account's effective intervals, by account and reason."""
    intervals = build_account_intervals(accounts, [])
    lifetimes = intervals.groupBy("account_rk").agg(
        F.min("valid_from").alias("opened"),
        F.max_by("valid_to", "valid_from").alias("closed"),
    )
    reason = """case
        when opened is null then 'unknown'
        when on_date < opened then 'not_yet_open'
        when on_date > closed then 'closed'
        else 'gap'
    end as reason"""
    # Spark would push an anti join below the aggregation, putting all an account's legs in one task.
    return (
        join_on(
            compute_daily_totals(postings),
            intervals,
            ["account_rk"],
            "left",
            covers("on_date"),
        )
        .filter("valid_from is null")
        .join(lifetimes, "account_rk", "left")
        .groupBy("account_rk", F.expr(reason))
        .agg(
            F.sum("legs").alias("legs"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            *_side_totals(),
        )
    )


def unconverted_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the turnover converted at the fallback rate of 1, by day and foreign currency."""
    foreign_turnover = (
        attach_account(
            compute_daily_totals(postings), accounts, ["currency_rk", "is_rouble"]
        )
        .filter("not is_rouble")
        .groupBy(F.col("on_date").alias("oper_date"), "currency_rk")
        .agg(
            F.sum("legs").alias("legs"), F.expr("count(1) as accounts"), *_side_totals()
        )
    )
    rate_intervals = resolve_effective_intervals(
        rates, RATES, ["reduced_cource"]
    ).filter("reduced_cource is not null")
    next_rate_start = F.lead(RATES.start).over(
        Window.partitionBy("currency_rk").orderBy(RATES.start)
    )
    last_known_rates = rates.filter("reduced_cource is not null").select(
        "currency_rk",
        F.col(RATES.start).alias("valid_from"),
        F.date_sub(next_rate_start, 1).alias("valid_to"),
        F.col("reduced_cource").alias("last_known_rate"),
    )
    unmatched = join_on(
        foreign_turnover, rate_intervals, ["currency_rk"], "anti", covers("oper_date")
    )
    with_rate = join_on(
        unmatched, last_known_rates, ["currency_rk"], "left", covers("oper_date")
    )
    return with_rate.drop("valid_from", "valid_to")


def compute_daily_trial_balance(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    tolerance: Decimal = Decimal(1),
) -> DataFrame:
    """Compare daily debits and credits in roubles, and count incomplete and unbalanced postings.

    A posting is unbalanced if its sides differ by more than ``tolerance`` roubles.
    """
    valued_postings = Valuation.build(accounts, rates).postings(
        postings.filter("oper_date is not null")
    )
    is_complete = " and ".join(f"{name} is not null" for name in POSTINGS.columns)
    difference = subtract_amounts("debet_amount_rub", "credit_amount_rub")
    agg_exprs = (
        "count(1) as postings",
        "count_if(not complete) as incomplete",
        f"count_if(complete and abs(gap) > {tolerance:f}) as unbalanced",
        f"{total('debet_amount_rub', 'complete')} as debet_rub",
        f"{total('credit_amount_rub', 'complete')} as credit_rub",
    )
    return (
        valued_postings.selectExpr(
            "*", f"{is_complete} as complete", f"{difference} as gap"
        )
        .groupBy("oper_date")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*", f"{subtract_amounts('debet_rub', 'credit_rub')} as difference_rub"
        )
    )


def reconcile_snapshots(
    snapshots: DataFrame, balance_intervals: DataFrame, period: Period
) -> DataFrame:
    """Compare each snapshot in the period with the computed balance for that account and day."""
    snapshot_balances = filter_by_period(snapshots, "on_date", period).selectExpr(
        "on_date", "account_rk", "balance_out as snapshot_balance"
    )
    computed_balances = balance_intervals.selectExpr(
        "account_rk", "valid_from", "valid_to", "balance_out as computed_balance"
    )
    outcome = """case
        when valid_from is null then 'not_in_force'
        when snapshot_balance is null then 'no_amount'
        when snapshot_balance = computed_balance then 'equal'
        else 'differs'
    end as outcome"""
    return join_on(
        snapshot_balances,
        computed_balances,
        ["account_rk"],
        condition=covers("on_date"),
    ).selectExpr(
        *snapshot_balances.columns,
        "computed_balance",
        f"cast(snapshot_balance - computed_balance as {TOTAL_TYPE}) as difference",
        outcome,
    )


def profile_late_postings(postings: DataFrame) -> DataFrame:
    """Return late posting counts and entry lag in days for each business day.

    The exact percentile is computed from a histogram with one row per day and lag.
    """
    histogram = (
        postings.filter("oper_date is not null")
        .groupBy(
            "oper_date", F.expr("datediff(cast(entered_at as date), oper_date) as lag")
        )
        .agg(F.expr("count(1) as postings"), F.count("entered_at").alias("timed"))
    )
    day_window = Window.partitionBy("oper_date")
    past_p99 = (
        F.sum("timed").over(day_window.orderBy("lag")) * 100
        >= F.sum("timed").over(day_window) * 99
    )
    days_to_month_end = "datediff(last_day(oper_date), oper_date)"
    return (
        histogram.withColumn("past_p99", past_p99)
        .groupBy("oper_date")
        .agg(
            F.expr("sum(postings) as postings"),
            F.expr("sum(postings - timed) as untimed"),
            F.expr("sum(if(lag > 0, timed, 0)) as late"),
            F.expr(f"sum(if(lag > {days_to_month_end}, timed, 0)) as after_month_end"),
            F.expr("cast(min(if(past_p99, lag, null)) as bigint) as p99_lag_days"),
            F.expr("cast(max(lag) as bigint) as max_lag_days"),
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match the n-th posting between two accounts with the n-th reversal of the same amounts.

    Postings are first counted per day, giving each day a range of sequence numbers per direction.
    Intersecting the ranges of the two directions yields the pairs without numbering or joining
    individual postings, regardless of how many duplicates there are.
    """
    match_keys = ("low_account_rk", "high_account_rk", "low_amount", "high_amount")
    is_low_debited = "debet_account_rk < credit_account_rk"
    daily_counts = (
        postings.dropna(subset=list(POSTINGS.columns))
        .filter("debet_account_rk != credit_account_rk")
        .selectExpr(
            "least(debet_account_rk, credit_account_rk) as low_account_rk",
            "greatest(debet_account_rk, credit_account_rk) as high_account_rk",
            f"if({is_low_debited}, debet_amount, credit_amount) as low_amount",
            f"if({is_low_debited}, credit_amount, debet_amount) as high_amount",
            f"{is_low_debited} as low_debited",
            "oper_date",
        )
        .groupBy(*match_keys, "low_debited", "oper_date")
        .count()
    )
    date_window = Window.partitionBy(*match_keys).orderBy("oper_date")
    cumulative_debits, cumulative_credits = (
        F.sum(F.expr(f"if(low_debited = {debited}, count, 0)")).over(date_window)
        for debited in ("true", "false")
    )
    numbered = daily_counts.withColumn(
        "last_no",
        F.when(F.col("low_debited"), cumulative_debits).otherwise(cumulative_credits),
    )

    desc_window = Window.partitionBy(*match_keys).orderBy(F.desc("last_no"))
    ranges = numbered.select(
        *match_keys,
        (F.lead("last_no", 1, 0).over(desc_window) + 1).alias("first_no"),
        "last_no",
        F.expr("min(if(low_debited, oper_date, null))")
        .over(desc_window)
        .alias("low_debited_on"),
        F.expr("min(if(low_debited, null, oper_date))")
        .over(desc_window)
        .alias("low_credited_on"),
    ).filter(
        "first_no <= last_no and low_debited_on is not null and low_credited_on is not null"
    )

    return expand_ranges(ranges, "first_no", "last_no", "pair_no").selectExpr(
        *match_keys,
        "pair_no",
        "low_debited_on",
        "low_credited_on",
        "cast(abs(datediff(low_debited_on, low_credited_on)) as bigint) as days_apart",
    )
