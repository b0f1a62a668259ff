"""The end-to-end month-end pipeline, from a folder of extracts to the exported Form 101."""

from datetime import date

from ledgerspark.operators.runs import CHECK_DELIVERY
from ledgerspark.periods import report_period
from ledgerspark.plans.load import LoadResult, load_extracts
from ledgerspark.plans.marts import Marts
from ledgerspark.plans.report import build_and_export_report
from ledgerspark.schemas import ACCOUNTS, POSTINGS
from ledgerspark.sources.inbox import Inbox
from ledgerspark.sources.warehouse import Warehouse


class IncompleteDeliveryError(ValueError):
    """The extracts lack data required for the report. ``loads`` holds the load results."""

    def __init__(self, message: str, loads: list[LoadResult]):
        super().__init__(message)
        self.loads = loads


def close_month(
    warehouse: Warehouse,
    inbox: Inbox,
    report_date: date,
    export_path: str,
    seed: bool = False,
) -> list[LoadResult]:
    """Load the extracts, populate both marts, then build and export the report.

    Rejected files and missing dimensions are logged and returned in the load results without
    stopping the pipeline. It aborts before the marts if there is no valid posting file (the table
    would still hold an earlier delivery) or there are no accounts. A failure in any other stage
    stops the downstream stages. ``seed`` takes the opening balances from the loaded snapshot, which
    is required for a warehouse's first month.
    """
    period = report_period(report_date)
    loads = load_extracts(warehouse, inbox)
    with warehouse.log.step(CHECK_DELIVERY, "report date", [report_date]):
        results_by_table = {result.table: result for result in loads}
        if results_by_table[POSTINGS.name].failed:
            raise IncompleteDeliveryError(
                f"no sound {POSTINGS.name} file was delivered", loads
            )
        if not results_by_table[ACCOUNTS.name].table_rows:
            raise IncompleteDeliveryError(f"{ACCOUNTS.name} is empty", loads)
    Marts(warehouse).refresh(period, seed)
    build_and_export_report(warehouse, report_date, export_path)
    return loads
