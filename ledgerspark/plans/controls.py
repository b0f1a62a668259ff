"""Data quality controls to run on a month's ledger and stored marts before filing its report."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.analytics import controls, dimensions
from ledgerspark.analytics.positions import balances_to_spans
from ledgerspark.operators.form101 import find_roll_forward_breaks
from ledgerspark.periods import Period, filter_by_period, report_period
from ledgerspark.plans.marts import read_dates
from ledgerspark.plans.report import build_sheet_from_marts
from ledgerspark.schemas import BALANCE_MART, DIMENSIONS, TableSpec
from ledgerspark.session import run_concurrently
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.warehouse import Warehouse

CONTROLS = "controls"
CONTROL_PREFIX = "control_"


def _build_control_checks(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> dict[str, Callable[[], DataFrame]]:
    """Map each control name to a function that returns its failing rows."""
    postings = filter_by_period(ledger.postings, "oper_date", period)
    accounts, rates = ledger.accounts, ledger.rates

    def find_trial_balance_failures() -> DataFrame:
        return controls.compute_daily_trial_balance(postings, accounts, rates).filter(
            "incomplete + unbalanced > 0"
        )

    def find_snapshot_differences() -> DataFrame:
        dates = (
            filter_by_period(ledger.snapshots, "on_date", period)
            .select("on_date")
            .distinct()
        )
        has_snapshot = F.col("on_date").isin([day for (day,) in dates.collect()])
        stored_balances = read_dates(warehouse.table(BALANCE_MART), period.days())
        balance_spans = balances_to_spans(stored_balances.filter(has_snapshot))
        reconciliation = controls.reconcile_snapshots(
            ledger.snapshots, balance_spans, period
        )
        return reconciliation.filter("outcome != 'equal'")

    def find_report_breaks() -> DataFrame:
        return find_roll_forward_breaks(
            build_sheet_from_marts(warehouse, ledger, period), accounts, period
        )

    def find_invalid_intervals() -> DataFrame:
        return dimensions.interval_faults(
            {spec: ledger.read(spec) for spec in DIMENSIONS}
        )

    return {
        "unproven_days": find_trial_balance_failures,
        "unbooked_legs": partial(controls.unbooked_legs, postings, accounts),
        "unconverted_turnover": partial(
            controls.unconverted_turnover, postings, accounts, rates
        ),
        "snapshot_differences": find_snapshot_differences,
        "report_breaks": find_report_breaks,
        "interval_faults": find_invalid_intervals,
        "account_faults": partial(
            dimensions.account_faults, accounts, ledger.chart, ledger.currencies
        ),
    }


def run_controls(
    warehouse: Warehouse, report_date: date, ledger: Ledger | None = None
) -> dict[str, int]:
    """Run all controls for the month before ``report_date`` and return their finding counts.

    Each control's findings overwrite that report date's partition of ``controls/<name>``.
    """

    def run_control(name: str, check: Callable[[], DataFrame]) -> tuple[str, int]:
        with warehouse.log.step(
            CONTROL_PREFIX + name, "report date", [report_date]
        ) as step:
            findings = check()
            columns = dict(findings.dtypes, report_date="date")
            table = warehouse.table(
                TableSpec(CONTROLS, name, columns, partition="report_date")
            )
            return name, step.stored(table.write_partition(findings, report_date))

    checks = _build_control_checks(
        warehouse, ledger or warehouse.ledger, report_period(report_date)
    )
    return dict(
        run_concurrently(
            warehouse.spark,
            [partial(run_control, *control) for control in checks.items()],
        )
    )


def read_findings(warehouse: Warehouse, control: str) -> DataFrame:
    """Read the rows that failed a control, with their ``report_date``."""
    return warehouse.table(TableSpec(CONTROLS, control, {})).read()
