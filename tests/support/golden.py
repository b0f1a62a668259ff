"""Golden dataset: a synthetic ledger small enough to verify by hand."""

from datetime import date

from pyspark.sql import SparkSession

from ledgerspark import schemas
from ledgerspark.functions.accounting import ASSET, LIABILITY
from ledgerspark.sources.ledger import Ledger
from tests.support.frames import create_df, jan

ROUBLE, DOLLAR, EURO = 1, 2, 3

# Account 4 has a four-day gap between versions. Account 5 has adjacent versions and no exchange
# rate. Account 6 closes on January 20 and is missing from the chart of accounts.
ACCOUNTS = [
    (jan(1), jan(31), 1, "30102810000000000001", ASSET, ROUBLE, "643"),
    (jan(1), None, 2, "30111810000000000002", LIABILITY, ROUBLE, "810"),
    (jan(1), jan(31), 3, "30110840000000000003", ASSET, DOLLAR, "840"),
    (jan(1), jan(10), 4, "30110810000000000004", ASSET, ROUBLE, "643"),
    (jan(15), jan(31), 4, "30110810000000000004", ASSET, ROUBLE, "643"),
    (jan(1), jan(15), 5, "30220978000000000005", LIABILITY, EURO, "978"),
    (jan(16), jan(31), 5, "30220978000000000005", LIABILITY, EURO, "978"),
    (jan(1), jan(20), 6, "99999810000000000006", ASSET, ROUBLE, "810"),
]

# Account 9 is missing from the account dimension.
SNAPSHOTS = [
    (jan(0), 1, ROUBLE, 1000),
    (jan(0), 2, ROUBLE, 500),
    (jan(0), 3, DOLLAR, 10),
    (jan(0), 4, ROUBLE, 200),
    (jan(0), 6, ROUBLE, 70),
    (jan(0), 9, ROUBLE, 5),
]

RATES = [(jan(0), jan(9), DOLLAR, "57.6"), (jan(10), jan(31), DOLLAR, "57")]

CHART_OF_ACCOUNTS = [
    (
        "А",
        None,
        3,
        None,
        None,
        number[:3],
        None,
        number,
        None,
        None,
        date(2008, 1, 1),
        None,
    )
    for number in ("30102", "30110", "30111", "30220")
]

# Columns: date, credit account, debit account, credit amount, debit amount.
POSTINGS = [
    (jan(9), 2, 1, 100, 100),
    (jan(9), 1, 3, 288, 5),
    (jan(10), 3, 4, 2, 114),
    (jan(12), 2, 4, 30, 30),
    (jan(15), 5, 4, 1, 69),
    (jan(31), 1, 1, 7, 7),
    (jan(32), 2, 1, 999, 999),
]

TABLES = {
    schemas.POSTINGS: POSTINGS,
    schemas.SNAPSHOTS: SNAPSHOTS,
    schemas.ACCOUNTS: ACCOUNTS,
    schemas.RATES: RATES,
    schemas.CHART: CHART_OF_ACCOUNTS,
}

# Each line holds the chapter, ledger account and side, then the opening balance, debit turnover,
# credit turnover and closing balance, each split into rouble, foreign currency and total.
EXPECTED_REPORT = [
    (jan(1), jan(31), *line)
    for line in [
        ("А", "30102", ASSET, 1000, 0, 1000, 107, 0, 107, 295, 0, 295, 812, 0, 812),
        ("А", "30110", ASSET, 200, 576, 776, 213, 288, 501, 0, 114, 114, 69, 750, 819),
        ("А", "30111", LIABILITY, 500, 0, 500, 0, 0, 0, 130, 0, 130, 630, 0, 630),
        ("А", "30220", LIABILITY, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 1, 1),
        (None, "99999", ASSET, 70, 0, 70, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
]


def create_golden_ledger(
    spark: SparkSession, postings: list[tuple] = POSTINGS
) -> Ledger:
    tables = TABLES | {schemas.POSTINGS: postings}
    dfs = {
        spec.name: create_df(spark, spec, rows).coalesce(2)
        for spec, rows in tables.items()
    }
    return Ledger(lambda spec: dfs[spec.name])
