"""Load extract files into the detail tables.

The posting table is overwritten with the union of the posting files. Files for the other tables are
upserted in arrival order. An invalid file is rejected in full and blocks no other file or table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.extracts import read_extracts
from ledgerspark.operators.runs import ERROR, LOAD_PREFIX, SUCCESS
from ledgerspark.operators.screening import find_invalid_key_rows, validate_extracts
from ledgerspark.operators.upsert import upsert_delivered_keys, with_arrival_columns
from ledgerspark.schemas import (
    DETAIL_TABLES,
    KEY_QUARANTINE,
    KEYED_TABLES,
    CLEANING_METRICS,
    TableSpec,
)
from ledgerspark.session import run_concurrently
from ledgerspark.sources.inbox import ExtractBatch, Inbox
from ledgerspark.sources.scratch import checkpoint_with_count
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse

_FILE_LOG_COLUMNS = ("file_id", "source", "received_at")
_TABLE_NAME = f"substr(dag_id, {len(LOAD_PREFIX) + 1}) as table_name"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one table. Rejection reasons are recorded in the run log."""

    table: str
    accepted_files: int
    rejected_files: int
    table_rows: int

    @property
    def failed(self) -> bool:
        """Whether no file arrived or all were rejected, leaving the table unchanged."""
        return self.accepted_files == 0

    @property
    def needs_attention(self) -> bool:
        return self.failed or self.rejected_files > 0


def load_process(spec: TableSpec) -> str:
    """Return the process name under which a table's loads are logged."""
    return LOAD_PREFIX + spec.name


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    get_batch: Callable[[], ExtractBatch],
    delivery_date: date | None = None,
) -> LoadResult:
    """Load files into one table, logging a run for the table and one for each file.

    A keyed table tracks the source file of each value, so loading an older file later does not
    overwrite it. If no file is accepted, the table is unchanged and its run is logged as an error.
    The table's run is logged under ``delivery_date``, if given.
    """
    table = warehouse.table(with_arrival_columns(spec) if spec.key else spec)
    process = load_process(spec)
    days = [delivery_date] if delivery_date else []
    with warehouse.log.step(process, f"loading {spec.name}", days) as step:
        batch = get_batch()
        message_expr = "concat('reading ', file_name) as message"
        step.start_files(batch.files.selectExpr(*_FILE_LOG_COLUMNS, message_expr))
        validation = validate_extracts(read_extracts(batch), spec)
        if validation.accepted:
            table_rows = step.stored(_write_rows(table, spec, validation.rows))
        else:
            table_rows = step.stored(table.read().count())
            step.fail(
                "every file was rejected" if validation.rejected else "no file came"
            )
        step.finish_files(_build_file_outcomes(validation.verdicts))
    return LoadResult(spec.name, validation.accepted, validation.rejected, table_rows)


def _build_file_outcomes(validation_results: DataFrame) -> DataFrame:
    summary_expr = """format_string(
        'loaded %d rows of %d records; %d repeated, %d merged, %d cells lost',
        row_count, records, repeated_rows, merged_rows, lost_dates + lost_numbers
    )"""
    return validation_results.selectExpr(
        *_FILE_LOG_COLUMNS,
        "row_count",
        *CLEANING_METRICS,
        "fault is not null as rejected",
        f"if(fault is null, '{SUCCESS}', '{ERROR}') as status",
        f"coalesce(fault, {summary_expr}) as message",
    )


def _write_rows(table: Table, spec: TableSpec, df: DataFrame) -> int:
    """Upsert into a keyed table or overwrite a keyless one, and return its new row count."""
    if not spec.key:
        return table.replace(df)
    table.merge(df, partial(upsert_delivered_keys, spec=spec))
    return table.read().count()


def _for_each_table[T](
    warehouse: Warehouse, specs: Sequence[TableSpec], job: Callable[[TableSpec], T]
) -> list[T]:
    return run_concurrently(warehouse.spark, [partial(job, spec) for spec in specs])


def load_extracts(
    warehouse: Warehouse, inbox: Inbox, specs: Sequence[TableSpec] = DETAIL_TABLES
) -> list[LoadResult]:
    """Load a folder of extracts into all tables concurrently. The load is idempotent."""
    return _for_each_table(
        warehouse,
        specs,
        lambda spec: load_table(warehouse, spec, partial(inbox.delivery, spec)),
    )


def read_finished_file_events(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> DataFrame:
    """Read the log events for loaded or rejected files, excluding interrupted loads."""
    return warehouse.log.events(*map(load_process, specs)).filter(
        "rejected is not null"
    )


def load_new_extracts(
    warehouse: Warehouse,
    inbox: Inbox,
    specs: Sequence[TableSpec] = DETAIL_TABLES,
    received_before: datetime | None = None,
) -> list[LoadResult]:
    """Incrementally load files not yet logged as finished, skipping tables that have none.

    Use this to resume an interrupted load. A file is logged as finished only after its rows are
    written. If the job fails in between, the file is reloaded, which is idempotent.
    """

    def load_pending_files(spec: TableSpec) -> LoadResult | None:
        files = inbox.files_for(spec)
        if received_before:
            files = files.filter(
                f"received_at < timestamp_ntz'{received_before.isoformat()}'"
            )
        file_key = F.struct("source", "received_at")
        finished = read_finished_file_events(warehouse, [spec]).select(
            file_key.alias("done")
        )
        pending, count = checkpoint_with_count(
            files.join(finished, file_key == F.col("done"), "anti")
        )
        if not count:
            return None
        # A keyless table is fully overwritten, so its earlier files must be reloaded too.
        files_to_load = pending if spec.key else files if received_before else None
        return load_table(
            warehouse, spec, partial(inbox.delivery, spec, only=files_to_load)
        )

    return [
        result
        for result in _for_each_table(warehouse, specs, load_pending_files)
        if result
    ]


def backfill_daily_deliveries(
    warehouse: Warehouse, inbox: Inbox
) -> dict[date, list[LoadResult]]:
    """Backfill all detail tables, loading one batch per arrival date.

    Each day's postings overwrite the previous ones. If a table has no valid file for a day, that
    load fails without blocking other tables or later days.
    """
    arrival_date = F.col("received_at").cast("date")
    detail_files = inbox.files.filter(
        F.col("table_name").isin([spec.name for spec in DETAIL_TABLES])
    )
    dates = detail_files.select(arrival_date.alias("day")).distinct().orderBy("day")
    days = [day for (day,) in dates.collect()]

    def load_day(spec: TableSpec, day: date | None) -> LoadResult:
        files = inbox.files_for(spec).filter(arrival_date.eqNullSafe(day))
        return load_table(
            warehouse, spec, partial(inbox.delivery, spec, only=files), day
        )

    results_by_table = _for_each_table(
        warehouse, DETAIL_TABLES, lambda spec: [load_day(spec, day) for day in days]
    )
    return {day: results for day, *results in zip(days, *results_by_table, strict=True)}


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Summarise load outcomes per delivery date and table from the run log."""
    runs = warehouse.log.runs(*map(load_process, DETAIL_TABLES))
    file_counts = runs.groupBy("step_id").agg(
        F.count("file_id").alias("files"),
        F.count_if("rejected").alias("rejected_files"),
    )
    return (
        runs.filter("on_date is not null")
        .join(file_counts, "step_id")
        .selectExpr(
            "on_date as delivery_date",
            _TABLE_NAME,
            "files",
            "rejected_files",
            "status",
            "row_count as table_rows",
            "message",
        )
    )


def read_cleaning_losses(warehouse: Warehouse) -> DataFrame:
    """Read each loaded file's data cleaning metrics from the run log."""
    loaded_files = read_finished_file_events(warehouse, DETAIL_TABLES).filter(
        "not rejected"
    )
    records_col, *loss_cols = CLEANING_METRICS
    return loaded_files.selectExpr(
        "file_id", _TABLE_NAME, records_col, "row_count as rows_loaded", *loss_cols
    )


def build_load_report(
    warehouse: Warehouse, specs: Sequence[TableSpec] = DETAIL_TABLES
) -> DataFrame:
    """Summarise the current job's load outcomes per file from the run log."""
    runs = warehouse.log.runs(*map(load_process, specs))
    runs = runs.filter(F.col("job_id") == warehouse.log.job_id)
    table_row_counts = runs.filter("file_id is null").selectExpr(
        "step_id", "row_count as table_rows"
    )
    return (
        runs.filter("file_id is not null")
        .join(table_row_counts, "step_id")
        .selectExpr(
            "file_id",
            "dag_id",
            "status",
            "row_count as rows_loaded",
            "table_rows",
            "message",
        )
    )


def quarantine_key_violations(
    warehouse: Warehouse, inbox: Inbox, specs: Sequence[TableSpec] = KEYED_TABLES
) -> int:
    """Quarantine rows whose invalid keys block a file's upsert, and return their count."""

    def quarantine(spec: TableSpec) -> int:
        with warehouse.log.step(
            f"check_{spec.name}", f"checking keys in {inbox.folder}"
        ) as step:
            invalid_rows = find_invalid_key_rows(
                read_extracts(inbox.delivery(spec)), spec
            )
            return step.stored(
                warehouse.table(KEY_QUARANTINE).write_partition(invalid_rows, spec.name)
            )

    return sum(_for_each_table(warehouse, specs, quarantine))
