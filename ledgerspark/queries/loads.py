"""Queries that profile and load the archived extract files."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import inference, profiling
from ledgerspark.operators.changes import count_changes, build_audit_trail
from ledgerspark.operators.extracts import read_extracts
from ledgerspark.operators.runs import LOAD_PREFIX
from ledgerspark.operators.screening import summarize_key_violations, validate_extracts
from ledgerspark.operators.upsert import upsert
from ledgerspark.plans import load
from ledgerspark.queries.common import read_archived_files, unpack_inbox
from ledgerspark.schemas import DETAIL_TABLES, KEY_QUARANTINE, KEYED_TABLES, TableSpec
from ledgerspark.session import run_concurrently
from ledgerspark.sources.inbox import Inbox, read_archive_batch
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.warehouse import Warehouse

LOAD_CUTOFF = datetime(2018, 3, 5)


def prepare_load(warehouse: Warehouse, data_dir: str, *specs: TableSpec) -> Inbox:
    """Unpack the given tables' extracts and seed the warehouse with those that are upserted."""
    spark = warehouse.spark
    keyed_specs = [spec for spec in specs if spec.key]
    inbox, _ = run_concurrently(
        spark,
        [
            lambda: unpack_inbox(spark, data_dir, *specs),
            lambda: warehouse.copy_from(
                Ledger.from_folder(spark, data_dir), *keyed_specs
            ),
        ],
    )
    return inbox


def load_corrected_ledger(
    warehouse: Warehouse, data_dir: str, *specs: TableSpec
) -> Ledger:
    """Load the given tables' extracts and return the source ledger with those tables updated."""
    load.load_extracts(warehouse, prepare_load(warehouse, data_dir, *specs), specs)
    loaded_tables = {spec: warehouse.table(spec).read() for spec in specs}
    return Ledger.from_folder(warehouse.spark, data_dir).with_tables(loaded_tables)


def _load_and_read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return load_corrected_ledger(Warehouse.temporary(spark), data_dir, spec).read(spec)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the balance snapshot extracts and return the updated table."""
    return _load_and_read_table(spark, data_dir, schemas.SNAPSHOTS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account extracts and return all account versions."""
    return _load_and_read_table(spark, data_dir, schemas.ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the currency extracts and return all currency versions."""
    return _load_and_read_table(spark, data_dir, schemas.CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exchange rate extracts and return all rate versions."""
    return _load_and_read_table(spark, data_dir, schemas.RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the chart of accounts extracts and return the updated table."""
    return _load_and_read_table(spark, data_dir, schemas.CHART)


def load_all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables and return the logged result for each file."""
    warehouse = Warehouse.temporary(spark)
    load.load_extracts(warehouse, prepare_load(warehouse, data_dir, *DETAIL_TABLES))
    return load.build_load_report(warehouse)


def cleaning_loss_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables and count the values and rows discarded by cleaning, per file."""
    warehouse = Warehouse.temporary(spark)
    load.load_extracts(warehouse, unpack_inbox(spark, data_dir, *DETAIL_TABLES))
    return load.read_cleaning_losses(warehouse)


def load_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the extracts by received date and return the load results per table and day."""
    warehouse = Warehouse.temporary(spark)
    warehouse.copy_from(Ledger.from_folder(spark, data_dir), *DETAIL_TABLES)
    load.backfill_daily_deliveries(warehouse, unpack_inbox(spark, data_dir))
    return load.build_delivery_report(warehouse)


def resume_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed tables up to a cutoff, then resume the incremental load twice.

    Return each table's file counts before and after the stop, and its row change counts.
    """
    warehouse = Warehouse.temporary(spark)
    inbox = prepare_load(warehouse, data_dir, *KEYED_TABLES)
    load.load_new_extracts(warehouse, inbox, KEYED_TABLES, received_before=LOAD_CUTOFF)
    for _ in range(2):
        load.load_new_extracts(
            Warehouse(spark, warehouse.root), Inbox(spark, inbox.folder), KEYED_TABLES
        )

    is_initial_job = F.col("job_id") == warehouse.log.job_id
    file_counts_df = (
        load.read_finished_file_events(warehouse, KEYED_TABLES)
        .groupBy(F.substr("dag_id", F.lit(len(LOAD_PREFIX) + 1)).alias("table_name"))
        .agg(
            F.count_if(is_initial_job).alias("files_before"),
            F.count_if(~is_initial_job).alias("files_after"),
        )
    )
    source_ledger = Ledger.from_folder(spark, data_dir)
    change_count_dfs = [
        count_changes(source_ledger.read(spec), warehouse.table(spec).read(), spec)
        for spec in KEYED_TABLES
    ]
    return file_counts_df.join(
        reduce(DataFrame.union, change_count_dfs), "table_name", "right"
    ).fillna(0)


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's encoding, header and record count, or flag it as unreadable."""
    return profiling.describe_files(
        read_extracts(unpack_inbox(spark, data_dir).delivery())
    )


def clean_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, null and distinct value counts for each declared column after cleaning."""
    extracts = read_extracts(
        read_archive_batch(read_archived_files(spark, data_dir, *DETAIL_TABLES))
    )
    return profiling.compute_column_statistics(extracts, DETAIL_TABLES)


def infer_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and value range of each column in each file, ignoring declared schemas."""
    extracts = read_extracts(read_archive_batch(read_archived_files(spark, data_dir)))
    return inference.infer_columns(extracts)


def clean_undeclared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each file using an inferred schema and return its distinct records as JSON."""
    extracts = read_extracts(read_archive_batch(read_archived_files(spark, data_dir)))
    return inference.clean_with_inferred_schema(extracts).withColumn(
        "record", F.to_json("record")
    )


def extract_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows with null or conflicting keys and list those keys."""
    warehouse = Warehouse.temporary(spark)
    load.quarantine_key_violations(
        warehouse, unpack_inbox(spark, data_dir, *KEYED_TABLES)
    )
    return summarize_key_violations(warehouse.table(KEY_QUARANTINE).read())


def account_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the values inserted or updated by the account upsert."""
    spec = schemas.ACCOUNTS
    existing_df = Ledger.from_folder(spark, data_dir).accounts
    extracts = read_extracts(
        read_archive_batch(read_archived_files(spark, data_dir, spec))
    )
    return build_audit_trail(
        existing_df,
        upsert(existing_df, validate_extracts(extracts, spec).rows, spec),
        spec,
    )
