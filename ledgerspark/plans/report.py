"""Build Form 101 from the stored marts, and export or import it as CSV."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.operators import form101
from ledgerspark.operators.revisions import apply_edits
from ledgerspark.operators.runs import EXPORT_FORM_101, FILL_FORM_101, IMPORT_FORM_101
from ledgerspark.periods import Period, report_period
from ledgerspark.plans.marts import Marts, read_dates
from ledgerspark.schemas import BALANCE_MART, FORM_101, FORM_101_COPY, TURNOVER_MART
from ledgerspark.sources.exchange import export_csv_file, import_csv, read_raw_csv
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.warehouse import Warehouse


def build_sheet_from_marts(
    warehouse: Warehouse, ledger: Ledger, period: Period
) -> DataFrame:
    """Build the period sheet from stored turnover and only the opening and closing balances."""
    balances = read_dates(
        warehouse.table(BALANCE_MART), [period.opening_day, period.end]
    )
    turnover = read_dates(warehouse.table(TURNOVER_MART), period.days())
    reported_accounts = form101.get_reported_accounts(ledger.accounts, period)
    return form101.build_period_sheet(
        reported_accounts, form101.compute_mart_totals(balances, turnover, period)
    )


def fill_report(
    warehouse: Warehouse, report_date: date, ledger: Ledger | None = None
) -> int:
    """Overwrite the report for the month before ``report_date`` and return its row count.

    Raises if the marts are incomplete, failed or stale, leaving the stored report unchanged.
    """
    ledger = ledger or warehouse.ledger
    with warehouse.log.step(FILL_FORM_101, "report date", [report_date]) as step:
        period = report_period(report_date)
        sheet = build_sheet_from_marts(warehouse, ledger, period)
        Marts(warehouse, ledger).require_current(period)
        report = form101.build_trial_balance(sheet, ledger.chart, period)
        return step.stored(
            warehouse.table(FORM_101).write_partition(report, period.start)
        )


def export_report(
    warehouse: Warehouse, path: str, report_date: date | None = None
) -> None:
    """Write one report, or the whole report table, to a CSV file."""
    with warehouse.log.step(EXPORT_FORM_101, f"writing {path}"):
        table = warehouse.table(FORM_101)
        if report_date is None:
            df = table.read()
        else:
            df = read_dates(table, [report_period(report_date).start])
        export_csv_file(df, path)


def build_and_export_report(
    warehouse: Warehouse, report_date: date, path: str, ledger: Ledger | None = None
) -> None:
    """Build and export a report from the stored marts. A failed build keeps the existing export."""
    fill_report(warehouse, report_date, ledger)
    export_report(warehouse, path, report_date)


def edit_export(edits: DataFrame, input_path: str, output_path: str) -> None:
    """Apply manual edits to an exported report and write the result to a separate file."""
    export_csv_file(
        apply_edits(read_raw_csv(edits.sparkSession, input_path), edits), output_path
    )


def import_report_copy(warehouse: Warehouse, path: str) -> int:
    """Overwrite the report copy table with an exported, possibly edited, CSV file."""
    with warehouse.log.step(IMPORT_FORM_101, f"reading {path}") as step:
        df = import_csv(warehouse.spark, path, FORM_101_COPY.columns)
        return step.stored(warehouse.table(FORM_101_COPY).replace(df))
