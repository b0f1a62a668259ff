"""Form 101, the monthly trial balance by ledger account. All amounts are in roubles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.accounting import side_sign, signed_movement
from ledgerspark.functions.money import (
    cast_with_headroom,
    subtract_amounts,
    add_amounts,
    total,
)
from ledgerspark.operators.balances import (
    expand_spans_to_days,
    aggregate_spans,
    get_previous_balance,
)
from ledgerspark.operators.lookups import build_account_intervals, classify_accounts
from ledgerspark.operators.temporal import (
    get_latest_versions_in_period,
    get_versions_as_of,
)
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import ACCOUNTS, CHART, FORM_101, MEASURES

REPORT_LINE_KEY = ("ledger_account", "characteristic")
ACCOUNT_MEASURES = tuple(f"{measure}_rub" for measure in MEASURES)

_MEASURE_PART_FILTERS = {"rub": "is_rouble", "val": "not is_rouble", "total": None}


def get_period_turnover(turnover: DataFrame, period: Period) -> DataFrame:
    """Return the period's rouble turnover using the report's column names."""
    return filter_by_period(turnover, "on_date", period).selectExpr(
        "account_rk",
        "debet_amount_rub as turn_deb_rub",
        "credit_amount_rub as turn_cre_rub",
    )


def get_boundary_balances(balances: DataFrame, period: Period) -> DataFrame:
    """Return the period's opening (prior day) and closing rouble balances as separate rows."""
    opening = get_previous_balance(balances, period.start).select(
        "account_rk", "balance_in_rub"
    )
    closing = filter_by_period(balances, "on_date", Period.single(period.end))
    return opening.unionByName(
        closing.select("account_rk", "balance_out_rub"), allowMissingColumns=True
    )


def compute_mart_totals(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the four measures per account from the daily marts in a single shuffle."""
    return (
        get_boundary_balances(balances, period)
        .unionByName(get_period_turnover(turnover, period), allowMissingColumns=True)
        .groupBy("account_rk")
        .agg(*[F.expr(f"sum({name}) as {name}") for name in ACCOUNT_MEASURES])
    )


def get_reported_accounts(accounts: DataFrame, period: Period) -> DataFrame:
    """Return each account's latest version among those effective at any time in the period."""
    return classify_accounts(
        get_latest_versions_in_period(accounts, ACCOUNTS, period)
    ).selectExpr(
        "account_rk",
        "account_number",
        "ledger_account",
        "char_type as characteristic",
        "is_rouble",
    )


def build_period_sheet(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each reported account to its four measures, defaulting missing values to 0."""
    sheet = accounts.join(
        totals.select("account_rk", *ACCOUNT_MEASURES), "account_rk", "left"
    )
    return sheet.withColumns(
        {name: F.expr(f"nvl({name}, 0)") for name in ACCOUNT_MEASURES}
    )


def compute_ledger_totals(sheet: DataFrame) -> DataFrame:
    """Sum each measure per ledger account and side, over rouble, foreign and all accounts."""
    aggregations = [
        F.expr(f"{total(f'{measure}_rub', account_filter)} as {measure}_{suffix}")
        for measure in MEASURES
        for suffix, account_filter in _MEASURE_PART_FILTERS.items()
    ]
    return sheet.groupBy(*REPORT_LINE_KEY).agg(*aggregations)


def attach_chapter(
    report_lines: DataFrame, chart: DataFrame, day: date, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``chapter`` and ``extra_cols`` from the chart of accounts as of ``day``."""
    entries = get_versions_as_of(chart, CHART, day).select(
        "ledger_account", "chapter", *extra_cols
    )
    return report_lines.join(entries, "ledger_account", "left")


def build_trial_balance(
    sheet: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Build Form 101 from the account-level period sheet."""
    lines = attach_chapter(compute_ledger_totals(sheet), chart, period.end)
    report = lines.withColumns(
        {"from_date": F.lit(period.start), "to_date": F.lit(period.end)}
    )
    return report.selectExpr(*FORM_101.casts)


def _signed_turnover_sql(side: str) -> str:
    return signed_movement(
        side_sign(side),
        cast_with_headroom("turn_deb_rub"),
        cast_with_headroom("turn_cre_rub"),
    )


def build_daily_trial_balance(spans: DataFrame) -> DataFrame:
    """Build the daily trial balance from spans with ``ledger_account`` and ``char_type``."""
    daily_balances = expand_spans_to_days(
        aggregate_spans(spans, ["ledger_account", "char_type"])
    )
    lines = daily_balances.groupBy("on_date", "ledger_account", "char_type").agg(
        F.expr("sum(accounts) as accounts"),
        F.expr(f"{total('debet_amount_rub')} as turn_deb_rub"),
        F.expr(f"{total('credit_amount_rub')} as turn_cre_rub"),
        F.expr(f"{total('balance_out_rub')} as balance_out_rub"),
    )
    opening_balance = F.expr(
        subtract_amounts("balance_out_rub", _signed_turnover_sql("char_type"))
    )
    return lines.withColumn("balance_in_rub", opening_balance).selectExpr(
        "on_date",
        "ledger_account",
        "char_type as characteristic",
        "accounts",
        *ACCOUNT_MEASURES,
    )


def compute_chart_subtotals(
    report: DataFrame, chart: DataFrame, day: date
) -> DataFrame:
    """Compute subtotals per side at four levels: three-digit account, section, chapter and bank."""
    hierarchy = ("chapter", "section_number", "ledger1_account")
    total_cols = [f"{measure}_total" for measure in MEASURES]
    level = (
        F.when(F.grouping("ledger1_account") == 0, "ledger1")
        .when(F.grouping("section_number") == 0, "section")
        .when(F.grouping("chapter") == 0, "chapter")
        .otherwise("bank")
    )
    grouping_sets = [
        ["characteristic", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return (
        attach_chapter(
            report.select(*REPORT_LINE_KEY, *total_cols), chart, day, hierarchy[1:]
        )
        .groupingSets(grouping_sets, "characteristic", *hierarchy)
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in total_cols])
        .select("level", *hierarchy, "characteristic", *total_cols)
    )


def find_roll_forward_breaks(
    sheet: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Find accounts whose closing balance differs from opening balance plus signed turnover.

    These accounts opened, closed, lapsed or changed side during the period.
    """
    expected_closing = F.expr(
        add_amounts("balance_in_rub", _signed_turnover_sql("characteristic"))
    )
    breaks = (
        sheet.withColumn("expected_rub", expected_closing)
        .filter("expected_rub != balance_out_rub")
        .withColumn(
            "difference_rub",
            F.expr(subtract_amounts("balance_out_rub", "expected_rub")),
        )
        .select(
            "account_rk",
            *REPORT_LINE_KEY,
            "expected_rub",
            "balance_out_rub",
            "difference_rub",
        )
    )
    effective_days = (
        build_account_intervals(accounts, [], period)
        .groupBy("account_rk")
        .agg(F.expr("sum(datediff(valid_to, valid_from) + 1) as days_in_force"))
    )
    return breaks.join(effective_days, "account_rk")
