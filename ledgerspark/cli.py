"""Command-line interface: ``python -m ledgerspark <command>``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from pyspark.sql.streaming import DataStreamWriter

from ledgerspark import schemas
from ledgerspark.operators.runs import RUN_COLUMNS
from ledgerspark.periods import Period
from ledgerspark.plans import load, report
from ledgerspark.plans.controls import CONTROLS, run_controls
from ledgerspark.plans.marts import Marts, MissingDatesError
from ledgerspark.plans.month_end import IncompleteDeliveryError, close_month
from ledgerspark.queries.catalog import discover_queries
from ledgerspark.session import build_session
from ledgerspark.sources import files
from ledgerspark.sources.database import MODES, RELOAD, Database, write_jdbc
from ledgerspark.sources.inbox import DEFAULT_DIALECT, Inbox
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import extracts, marts, postings, runs
from ledgerspark.streaming.feeds import run_available_now, read_feed
from ledgerspark.streaming.sinks import LIVE, LiveSpec, LiveTable

# Exit code for a job that completed but found data quality issues.
EXIT_VALIDATION_FAILED = 3

_DETAIL_TABLES = {spec.name: spec for spec in schemas.DETAIL_TABLES}
_PUBLISHED_TABLES = _DETAIL_TABLES | {
    spec.name: spec
    for spec in (schemas.TURNOVER_MART, schemas.BALANCE_MART, schemas.FORM_101)
}

# Input schema for each streaming job.
_STREAM_SOURCES = dict.fromkeys(
    ("turnover", "balances", "form-101", "distinct", "validation", "volume"),
    schemas.TIMED_POSTINGS,
) | {"snapshots": schemas.EXTRACT_ARCHIVE, "runs": schemas.LOG_EVENTS}


def _build_inbox(warehouse: Warehouse, args: Namespace) -> Inbox:
    overrides = {
        name: value
        for name in asdict(DEFAULT_DIALECT)
        if (value := getattr(args, name))
    }
    return Inbox(warehouse.spark, args.inbox, replace(DEFAULT_DIALECT, **overrides))


def _report_load_results(inbox: Inbox, results: Sequence[load.LoadResult]) -> int:
    for name in inbox.ignored():
        print(f"{name}: ignored, as it is for no known table")
    for result in results:
        print(
            f"{result.table}: {result.accepted_files} files loaded,"
            f" {result.rejected_files} rejected, {result.table_rows} rows in the table"
        )
    return (
        EXIT_VALIDATION_FAILED
        if any(result.needs_attention for result in results)
        else 0
    )


def _load(warehouse: Warehouse, args: Namespace) -> int:
    """Load a folder of extracts into the detail tables."""
    inbox = _build_inbox(warehouse, args)
    if args.day_by_day:
        return _report_load_results(
            inbox, sum(load.backfill_daily_deliveries(warehouse, inbox).values(), [])
        )
    specs = (
        [_DETAIL_TABLES[name] for name in args.table] if args.table else inbox.tables()
    )
    job = load.load_new_extracts if args.resume else load.load_extracts
    return _report_load_results(inbox, job(warehouse, inbox, specs))


def _check_keys(warehouse: Warehouse, args: Namespace) -> int:
    """Quarantine the extract rows with null or conflicting keys."""
    quarantined_count = load.quarantine_key_violations(
        warehouse, _build_inbox(warehouse, args)
    )
    print(f"{quarantined_count} rows in {warehouse.table(schemas.KEY_QUARANTINE).path}")
    return EXIT_VALIDATION_FAILED if quarantined_count else 0


def _marts(warehouse: Warehouse, args: Namespace) -> None:
    """Fill the turnover and balance marts for a range of dates."""
    batch_marts = Marts(warehouse, allow_empty_seed=args.allow_empty_seed)
    job = batch_marts.resume if args.resume else batch_marts.refresh
    job(Period(args.start, args.end), args.seed, args.days_per_step)


def _close_day(warehouse: Warehouse, args: Namespace) -> None:
    """Add one business day to both marts."""
    Marts(warehouse).close_day(args.date)


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Produce Form 101 for the month before a report date."""
    print(f"{report.fill_report(warehouse, args.report_date)} report lines")


def _controls(warehouse: Warehouse, args: Namespace) -> int:
    """Check a month's postings, dimensions and marts, and store the findings."""
    findings = run_controls(warehouse, args.report_date)
    for name, count in findings.items():
        print(f"{name}: {count} findings")
    return EXIT_VALIDATION_FAILED if any(findings.values()) else 0


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Write Form 101 to a CSV file."""
    report.export_report(warehouse, args.file, args.report_date)


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Load an exported Form 101 into the copy of the report table."""
    print(f"{report.import_report_copy(warehouse, args.file)} report lines")


def _month_end(warehouse: Warehouse, args: Namespace) -> int:
    """Run the whole chain from the extracts to the exported Form 101."""
    inbox = _build_inbox(warehouse, args)
    try:
        load_results = close_month(
            warehouse, inbox, args.report_date, args.file, args.seed
        )
    except IncompleteDeliveryError as error:
        _report_load_results(inbox, error.loads)
        raise
    return _report_load_results(inbox, load_results)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Deliver a table to a relational database."""
    lines = args.properties.read_text().splitlines() if args.properties else []
    database = Database(
        args.url, dict(line.split("=", 1) for line in lines if "=" in line)
    )
    spec = _PUBLISHED_TABLES[args.table]
    target = args.target or args.table
    with warehouse.log.step(f"publish_{args.table}", f"{args.mode} of {target}"):
        write_jdbc(warehouse.table(spec).read(), database, target, args.mode, spec.key)


def _build_stream_writer(warehouse: Warehouse, args: Namespace) -> DataStreamWriter:
    if args.job in ("balances", "form-101") and args.report_date is None:
        raise ValueError(f"the {args.job} stream needs --report-date")
    feed = read_feed(
        warehouse.spark, args.feed, _STREAM_SOURCES[args.job].ddl, args.files_per_batch
    )
    ledger = warehouse.ledger
    report_date = args.report_date
    jobs = {
        "turnover": lambda: marts.stream_turnover(feed, warehouse, ledger),
        "balances": lambda: marts.stream_balances(feed, warehouse, ledger, report_date),
        "form-101": lambda: marts.live_form_101(feed, warehouse, ledger, report_date),
        "distinct": lambda: postings.distinct_postings(feed, warehouse),
        "validation": lambda: postings.validate_postings(feed, warehouse, ledger),
        "volume": lambda: postings.monitor_volume(feed, warehouse, ledger),
        "snapshots": lambda: extracts.stream_upserts(
            feed, warehouse, schemas.SNAPSHOTS
        ),
        "runs": lambda: runs.live_run_history(feed, warehouse),
    }
    return jobs[args.job]()


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a table current from a folder into which Parquet files are delivered."""
    writer = _build_stream_writer(warehouse, args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _runs(warehouse: Warehouse, args: Namespace) -> None:
    """Show the latest runs in the log."""
    latest_runs = (
        warehouse.log.runs().select(*RUN_COLUMNS).orderBy("start_ts", ascending=False)
    )
    latest_runs.show(args.rows, truncate=80)


def _superseded(warehouse: Warehouse, _: Namespace) -> None:
    """List the folders that no table reads any more. Delete them while no job is running."""
    specs = [*_PUBLISHED_TABLES.values(), schemas.FORM_101_COPY, schemas.KEY_QUARANTINE]
    tables = [warehouse.table(spec) for spec in specs]
    for name in files.list_directory(warehouse.spark, f"{warehouse.root}/{CONTROLS}"):
        tables.append(warehouse.table(schemas.TableSpec(CONTROLS, name, {})))
    for name in files.list_directory(warehouse.spark, f"{warehouse.root}/{LIVE}"):
        tables.append(LiveTable(warehouse, LiveSpec(LIVE, name, {})))
    for table in tables:
        for folder in table.superseded():
            print(folder)


def _list_queries(_: Namespace) -> None:
    """List the ready-made queries and what they return."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {query.__doc__}")


def _query(args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = discover_queries()[args.name](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _add_inbox_options(add_argument: Callable) -> None:
    add_argument("--inbox", required=True, help="a folder of <table>*.csv files")
    add_argument("--separator", help="the character between cells, if not ;")
    add_argument(
        "--null-words", nargs="+", help="the texts that stand for a missing value"
    )
    add_argument("--date-formats", nargs="+", help="such as d.M.yyyy or M/d/yy")
    add_argument(
        "--time-formats", nargs="+", help="what may follow a date, such as TH:mm:ss.S"
    )
    add_argument(
        "--keep-repeats",
        action="store_true",
        help="load equal postings as separate ones",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerspark", description="Bank ledger warehouse jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_warehouse_command(
        name: str, job: Callable[[Warehouse, Namespace], int | None]
    ) -> Callable:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(
            run=lambda args: job(
                Warehouse(build_session(args.master), args.warehouse), args
            )
        )
        command.add_argument(
            "--warehouse", required=True, help="where the tables are kept"
        )
        return command.add_argument

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    report_date_kwargs = date_kwargs | {
        "help": "the first day of the month after the reported one"
    }
    seed_kwargs = {
        "action": "store_true",
        "help": "open from the snapshot of the day before",
    }
    resume_kwargs = {
        "action": "store_true",
        "help": "skip what the log shows as finished",
    }
    rows_kwargs = {"type": int, "default": 20, "help": "how many rows to show"}

    add_argument = add_warehouse_command("load", _load)
    _add_inbox_options(add_argument)
    add_argument(
        "--table",
        action="append",
        choices=_DETAIL_TABLES,
        help="default: all that have files",
    )
    add_argument("--resume", **resume_kwargs)
    add_argument(
        "--day-by-day",
        action="store_true",
        help="load each day's files as a delivery of all",
    )

    _add_inbox_options(add_warehouse_command("check-keys", _check_keys))

    add_argument = add_warehouse_command("marts", _marts)
    add_argument("--start", required=True, **date_kwargs)
    add_argument("--end", required=True, **date_kwargs)
    add_argument("--seed", **seed_kwargs)
    add_argument("--resume", **resume_kwargs)
    add_argument(
        "--allow-empty-seed",
        action="store_true",
        help="let no snapshot replace stored balances",
    )
    add_argument(
        "--days-per-step",
        type=int,
        help="store the balances in parts of this many days",
    )

    add_warehouse_command("close-day", _close_day)(
        "--date", required=True, **date_kwargs
    )
    add_warehouse_command("controls", _controls)(
        "--report-date", required=True, **report_date_kwargs
    )
    add_warehouse_command("report", _report)(
        "--report-date", required=True, **report_date_kwargs
    )

    add_argument = add_warehouse_command("export", _export)
    add_argument("--file", required=True)
    add_argument("--report-date", **report_date_kwargs)

    add_warehouse_command("import", _import)("--file", required=True)

    add_argument = add_warehouse_command("month-end", _month_end)
    _add_inbox_options(add_argument)
    add_argument("--report-date", required=True, **report_date_kwargs)
    add_argument("--file", required=True, help="the CSV file to export to")
    add_argument("--seed", **seed_kwargs)

    add_argument = add_warehouse_command("publish", _publish)
    add_argument("--table", required=True, choices=_PUBLISHED_TABLES)
    add_argument("--url", required=True, help="a JDBC URL")
    add_argument(
        "--properties",
        type=Path,
        help="a file of name=value lines, such as user and password",
    )
    add_argument("--target", help="the database table, if it has another name")
    add_argument("--mode", choices=MODES, default=RELOAD)

    add_argument = add_warehouse_command("stream", _stream)
    add_argument("job", choices=_STREAM_SOURCES)
    add_argument("--feed", required=True, help="the folder to watch")
    add_argument("--report-date", **report_date_kwargs)
    add_argument("--files-per-batch", type=int)
    add_argument(
        "--every",
        help="such as '1 minute'; default: work off what has arrived and stop",
    )

    add_warehouse_command("runs", _runs)("--rows", **rows_kwargs)
    add_warehouse_command("superseded", _superseded)

    commands.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )

    query_parser = commands.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.set_defaults(run=_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see: queries"
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    query_parser.add_argument("--rows", **rows_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except (MissingDatesError, ValueError) as error:
        print(f"ledgerspark: {error}", file=sys.stderr)
        return 1
