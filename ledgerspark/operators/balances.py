"""Compute end-of-day balances for a whole period at once.

A day's balance is the previous day's balance plus the day's signed turnover. Only accounts in
effect have a balance, and a missing balance counts as 0, so a balance is a running sum that resets
after every gap in the account's validity. Rouble balances roll forward in the same way and are
never revalued.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.accounting import signed_movement
from ledgerspark.functions.money import cast_with_headroom, subtract_amounts
from ledgerspark.operators.lookups import (
    RateLookup,
    build_account_intervals,
    convert_currency,
)
from ledgerspark.operators.temporal import expand_days, mark_runs
from ledgerspark.periods import ONE_DAY, Period, filter_by_period
from ledgerspark.schemas import BALANCE_MART, TOTAL_TYPE, TURNOVER_MART

# Bounds on the number of journal entries per task.
MIN_TASK_ENTRIES = 50_000
MAX_TASK_ENTRIES = 500_000


def build_opening_balance(
    snapshots: DataFrame, rates: RateLookup, day: date
) -> DataFrame:
    """Convert a day's snapshot to balance mart rows, at the rate of the snapshot's own currency."""
    snapshot = filter_by_period(snapshots, "on_date", Period.single(day))
    converted = convert_currency(snapshot, rates, "on_date", ["balance_out"])
    return converted.selectExpr(*BALANCE_MART.casts)


def get_previous_balance(balances: DataFrame, day: date) -> DataFrame:
    """Carry the previous calendar day's closing balances forward to ``day`` as ``balance_in``."""
    return filter_by_period(
        balances, "on_date", Period.single(day - ONE_DAY)
    ).selectExpr(
        "date_add(on_date, 1) as on_date",
        "account_rk",
        "balance_out as balance_in",
        "balance_out_rub as balance_in_rub",
    )


def build_signed_account_intervals(
    accounts: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return each account's validity intervals in the period, with ``sign`` and ``attributes``.

    Intervals with the same ``run_start`` are contiguous and so share one running balance.
    ``reaches_close`` flags the intervals of the run that extends to the end of the period.
    """
    if tasks:
        accounts = accounts.repartition(tasks, "account_rk")
    intervals = build_account_intervals(accounts, ["sign", *attributes], period)
    account_window = (
        "over (partition by account_rk order by valid_from"
        " rows between unbounded preceding and unbounded following)"
    )
    return mark_runs(intervals, "account_rk").selectExpr(
        "*",
        f"max(run_start) {account_window} = run_start"
        f" and max(valid_to) {account_window} = date'{period.end}' as reaches_close",
    )


def estimate_journal_partitions(accounts: DataFrame, movements: DataFrame) -> int:
    """Estimate the journal's partition count from the account and posting or turnover row counts.

    A task sorts its entries several times and holds all the sort buffers at once, so compressed
    size, which Spark would use to size the partitions, is a poor estimate of memory usage.
    """
    num_entries = 2 * accounts.count() + movements.count()
    cores = accounts.sparkSession.sparkContext.defaultParallelism
    return ceil(
        max(
            num_entries / MAX_TASK_ENTRIES,
            min(num_entries / MIN_TASK_ENTRIES, cores),
            2,
        )
    )


def account_journal(
    terms: DataFrame,
    turnover: DataFrame,
    opening: DataFrame,
    period: Period,
    tasks: int | None = None,
) -> DataFrame:
    """Union each account's term changes, opening balance and daily turnover into one journal.

    Every entry gets the terms in effect as of its ``on_date``, or nulls. Entries are shuffled once,
    by account, and skew is bounded because an account has at most three entries per day.
    """
    term_cols = ", ".join(
        name for name in terms.columns if name not in ("account_rk", "valid_from")
    )
    entry_dfs = [
        terms.selectExpr(
            "account_rk", "valid_from as on_date", f"struct({term_cols}) as term"
        ),
        get_previous_balance(opening, period.start).selectExpr(
            "*", "false as has_postings"
        ),
        filter_by_period(turnover, "on_date", period).selectExpr(
            "*", "true as has_postings"
        ),
    ]
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
    )
    if tasks:
        entries = entries.repartition(tasks, "account_rk")
    # Within a day the terms sort first, then the opening balance, then the turnover.
    fill_window = "partition by account_rk order by on_date, has_postings rows unbounded preceding"
    return (
        entries.withColumn("term", F.expr(f"last(term, true) over ({fill_window})"))
        .withColumn("term", F.expr("if(on_date <= term.valid_to, term, null)"))
        .selectExpr("* except (term)", "term.*")
    )


def _with_movements(journal: DataFrame) -> DataFrame:
    """Add each entry's signed balance movement, in the account currency and in roubles."""
    movement = signed_movement("sign", "nvl(debet_amount, 0)", "nvl(credit_amount, 0)")
    movement_rub = signed_movement(
        "sign",
        cast_with_headroom("nvl(debet_amount_rub, 0)"),
        cast_with_headroom("nvl(credit_amount_rub, 0)"),
    )
    return journal.selectExpr(
        "*",
        f"nvl(balance_in, {movement}) as moved",
        f"nvl(balance_in_rub, {movement_rub}) as moved_rub",
    )


def compute_running_balance(
    journal: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute running balances as non-overlapping spans from ``valid_from`` to ``valid_to``.

    A span begins wherever an account has turnover or a new version. It keeps the turnover of its
    first day, the ``sign`` and the given attributes.
    """
    run_window = "partition by account_rk, run_start order by on_date, has_postings"
    spans = _with_movements(journal.filter("run_start is not null")).selectExpr(
        "account_rk",
        "on_date as valid_from",
        f"least(valid_to, date_sub(lead(on_date) over ({run_window}), 1)) as valid_to",
        f"cast(sum(moved) over ({run_window} rows unbounded preceding) as {TOTAL_TYPE}) as balance_out",
        f"sum(moved_rub) over ({run_window} rows unbounded preceding) as balance_out_rub",
        *TURNOVER_MART.payload,
        "sign",
        *attributes,
    )
    return spans.filter("valid_from <= valid_to")


def aggregate_spans(spans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Sum the spans by date range and attributes, and count their ``accounts``.

    Pre-aggregating leaves far fewer spans to expand when computing daily totals of account groups.
    """
    amount_cols = [*BALANCE_MART.payload, *TURNOVER_MART.payload]
    return spans.groupBy("valid_from", "valid_to", *attributes).agg(
        F.expr("count(1) as accounts"),
        *[F.expr(f"sum({name}) as {name}") for name in amount_cols],
    )


def expand_spans_to_days(spans: DataFrame) -> DataFrame:
    """Expand balance spans to one row per ``on_date``; turnover is null after the first day."""
    turnover_exprs = {
        name: F.expr(f"if(on_date = valid_from, {name}, null)")
        for name in TURNOVER_MART.payload
    }
    return expand_days(spans).withColumns(turnover_exprs).drop("valid_from", "valid_to")


def _to_net_credits(turnover: DataFrame) -> DataFrame:
    """Net each day's turnover into a single credit with the same effect on the balances.

    The rouble amount is null where it equals the account-currency amount, as on rouble accounts.
    """
    netted = turnover.selectExpr(
        *TURNOVER_MART.key,
        "nvl(credit_amount, 0) - nvl(debet_amount, 0) as credit_amount",
        f"{subtract_amounts('nvl(credit_amount_rub, 0)', 'nvl(debet_amount_rub, 0)')} as credit_amount_rub",
    )
    return netted.withColumn(
        "credit_amount_rub", F.nullif("credit_amount_rub", "credit_amount")
    )


def build_balance_mart(
    accounts: DataFrame, turnover: DataFrame, opening: DataFrame, period: Period
) -> DataFrame:
    """Build the balance mart: one row per account for each day of the period it is in effect."""
    tasks = estimate_journal_partitions(
        accounts, filter_by_period(turnover, "on_date", period)
    )
    terms = build_signed_account_intervals(accounts, period, tasks=tasks)
    # Netting halves the number of amount columns carried through the journal's shuffle and sorts.
    journal = account_journal(
        terms, _to_net_credits(turnover), opening, period, tasks
    ).selectExpr(
        "* except (credit_amount_rub)",
        "nvl(credit_amount_rub, credit_amount) as credit_amount_rub",
        "0 as debet_amount",
        "0 as debet_amount_rub",
    )
    return expand_days(compute_running_balance(journal)).selectExpr(
        *BALANCE_MART.columns
    )


def compute_period_totals(journal: DataFrame) -> DataFrame:
    """Compute each account's opening balance, turnover and closing balance, without daily rows.

    Closing balances are null unless the account is in effect on the last day. All amounts are
    additive, so the totals of separate batches of postings can be summed.
    """
    agg_exprs = (
        "sum(balance_in_rub) as balance_in_rub",
        "sum(debet_amount_rub) as turn_deb_rub",
        "sum(credit_amount_rub) as turn_cre_rub",
        f"cast(sum(moved) filter (where reaches_close) as {TOTAL_TYPE}) as balance_out",
        "sum(moved_rub) filter (where reaches_close) as balance_out_rub",
        "max(on_date) filter (where has_postings) as last_posting_date",
    )
    return _with_movements(journal).groupBy("account_rk").agg(*map(F.expr, agg_exprs))


def build_day_sheet(balances: DataFrame, turnover: DataFrame, day: date) -> DataFrame:
    """Return the opening balance, turnover and closing balance of accounts in effect on ``day``."""
    period = Period.single(day)
    join_keys = list(BALANCE_MART.key)
    amount_cols = ("balance_in", "balance_in_rub", "debet_amount", "credit_amount")
    return (
        filter_by_period(balances, "on_date", period)
        .join(get_previous_balance(balances, day), join_keys, "left")
        .join(filter_by_period(turnover, "on_date", period), join_keys, "left")
        .selectExpr(
            *join_keys,
            *[f"nvl({name}, 0) as {name}" for name in amount_cols],
            *BALANCE_MART.payload,
        )
    )


def diff_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the balance mart rows changed by a restatement, with their old values."""
    old = old.withColumnsRenamed({name: f"old_{name}" for name in BALANCE_MART.payload})
    return old.join(new, list(BALANCE_MART.key), "full").filter(
        "not (old_balance_out <=> balance_out and old_balance_out_rub <=> balance_out_rub)"
    )
