"""Shared dates and input helpers for the queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.legs import SIDES, Valuation
from ledgerspark.periods import Period, report_period
from ledgerspark.plans.books import Books
from ledgerspark.schemas import EXTRACT_ARCHIVE, TableSpec
from ledgerspark.sources.inbox import Inbox, unpack_archive
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.scratch import scratch_path
from ledgerspark.sources.tables import read_flat

JANUARY_REPORT = date(2018, 2, 1)
FEBRUARY_REPORT = date(2018, 3, 1)
JANUARY = report_period(JANUARY_REPORT)
FEBRUARY = report_period(FEBRUARY_REPORT)
BOTH_MONTHS = Period(JANUARY.start, FEBRUARY.end)


def build_january_books(spark: SparkSession, data_dir: str) -> Books:
    return Books(Ledger.from_folder(spark, data_dir), JANUARY)


def build_valued_legs(
    spark: SparkSession, data_dir: str, sides: Sequence[str] = SIDES
) -> DataFrame:
    ledger = Ledger.from_folder(spark, data_dir)
    return Valuation.build(ledger.accounts, ledger.rates).legs(ledger.postings, sides)


def read_archived_files(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> DataFrame:
    """Read the archived extract files for the given tables, or for all tables by default."""
    archive = read_flat(spark, data_dir, EXTRACT_ARCHIVE)
    if not specs:
        return archive
    return archive.filter(F.col("table_name").isin([spec.name for spec in specs]))


def unpack_inbox(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Inbox:
    """Unpack the archived extract files, byte for byte, into a temporary inbox."""
    return unpack_archive(
        read_archived_files(spark, data_dir, *specs), scratch_path(spark, "inbox")
    )
