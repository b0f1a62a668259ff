"""Views and checks of the effective-dated dimensions."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.lookups import classify_accounts
from ledgerspark.operators.skew import join_on, skew_join
from ledgerspark.operators.temporal import (
    covers,
    resolve_effective_intervals,
    merge_runs,
    get_versions_as_of,
)
from ledgerspark.periods import Period
from ledgerspark.schemas import ACCOUNTS, CHART, CURRENCIES, RATE_TYPE, RATES, Dimension


def build_account_directory(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the accounts effective on a date, with chart of accounts names and currency codes."""
    chart_cols = ("chapter", "section_name", "ledger_account_name")
    account_cols = ("account_rk", "account_number", "char_type", "ledger_account")
    directory = classify_accounts(
        get_versions_as_of(accounts, ACCOUNTS, as_of_date)
    ).select(*account_cols, "currency_rk")
    chart_entries = get_versions_as_of(chart, CHART, as_of_date).select(
        "ledger_account", *chart_cols
    )
    currency_codes = get_versions_as_of(currencies, CURRENCIES, as_of_date).select(
        "currency_rk", "currency_code"
    )
    directory = skew_join(directory, chart_entries, ["ledger_account"], chart.count())
    directory = skew_join(
        directory, currency_codes, ["currency_rk"], currencies.count()
    )
    return directory.select(*account_cols, *chart_cols, "currency_code")


def build_rate_calendar(
    currencies: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Return the exchange rate the marts use per currency and day, and whether it was quoted."""
    currency_keys = (
        currencies.select("currency_rk").union(rates.select("currency_rk")).distinct()
    )
    calendar = currency_keys.withColumn("on_date", period.each_day())
    for intervals in (
        resolve_effective_intervals(currencies, CURRENCIES, ["currency_code"], period),
        resolve_effective_intervals(
            rates, RATES, [RATES.start, "reduced_cource"], period
        ),
    ):
        calendar = join_on(
            calendar, intervals, ["currency_rk"], condition=covers("on_date")
        )
        calendar = calendar.drop("valid_from", "valid_to")
    return calendar.selectExpr(
        "currency_rk",
        "on_date",
        "currency_code",
        f"{RATES.start} as rate_start",
        "reduced_cource is not null as quoted",
        f"coalesce(reduced_cource, cast(1 as {RATE_TYPE})) as rate",
    )


def build_version_timeline(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each entity's history as maximal disjoint intervals with unchanged attributes."""
    attributes = [name for name in dimension.payload if name != dimension.end]
    intervals = resolve_effective_intervals(versions, dimension, attributes)
    return merge_runs(intervals, dimension.entity, attributes)


def interval_faults(tables: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Find versions that have reversed dates, overlap an earlier version or follow a gap."""
    versions = reduce(
        DataFrame.union,
        (
            df.selectExpr(
                f"'{dimension.name}' as table_name",
                f"cast({dimension.entity} as string) as entity",
                f"{dimension.start} as valid_from",
                f"{dimension.end} as valid_to",
                f"coalesce({dimension.end} < {dimension.start}, false) as reversed",
            )
            for dimension, df in tables.items()
        ),
    )
    preceding_window = (
        Window.partitionBy("table_name", "entity", "reversed")
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    problem = """case
        when reversed then 'reversed'
        when after_open_end or uncovered < 0 then 'overlap'
        when uncovered > 0 then 'gap'
    end"""
    with_gaps = versions.withColumns(
        {
            "after_open_end": F.bool_or(F.isnull("valid_to")).over(preceding_window),
            "uncovered": F.datediff(
                "valid_from", F.max("valid_to").over(preceding_window)
            )
            - 1,
        }
    )
    return (
        with_gaps.withColumn("problem", F.expr(problem))
        .filter("problem is not null")
        .selectExpr(
            "table_name",
            "entity",
            "valid_from",
            "valid_to",
            "problem",
            "if(problem = 'gap', cast(uncovered as bigint), null) as gap_days",
        )
    )


def account_faults(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return one row for each format, chart or currency check that an account version fails."""
    ledger_sides = chart.groupBy("ledger_account").agg(
        F.collect_set("characteristic").alias("sides")
    )
    currency_codes = currencies.groupBy("currency_rk").agg(
        F.collect_set("currency_code").alias("codes")
    )
    versions = skew_join(
        classify_accounts(accounts), ledger_sides, ["ledger_account"], chart.count()
    )
    versions = skew_join(versions, currency_codes, ["currency_rk"], currencies.count())
    checks = {
        "bad_number": r"(account_number rlike r'\A\d{20}\z') is not true",
        "bad_side": "sign = 0",
        "no_ledger": "sides is null",
        "side_differs": "sides is not null and array_contains(sides, char_type) is not true",
        "no_currency": "codes is null",
        "code_differs": "codes is not null and array_contains(codes, currency_code) is not true",
    }
    stack_args = ", ".join(
        f"'{problem}', {condition}" for problem, condition in checks.items()
    )
    return (
        versions.selectExpr(
            "account_rk",
            ACCOUNTS.start,
            f"stack({len(checks)}, {stack_args}) as (problem, found)",
        )
        .filter("found")
        .drop("found")
    )
