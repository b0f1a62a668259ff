"""Schemas, keys and partitioning for all tables.

The spellings ``debet`` and ``cource`` come from the upstream source systems.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(23,2)"
RATE_TYPE = "decimal(14,8)"
ROUBLE_TYPE = "decimal(38,10)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: warehouse layer, name, columns with their SQL types, and key.

    Each partition is bucketed by a hash of the key column ``bucket_by``, so an update rewrites only
    the affected buckets. With ``rebalance`` disabled, rows are written without a shuffle, producing
    one file per task and partition. This suits data that is already evenly distributed by account,
    such as the marts.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition: str | None = None
    bucket_by: str | None = None
    rebalance: bool = True

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def payload(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def casts(self) -> list[str]:
        """SQL expressions that conform a DataFrame to the declared column order and types."""
        return [
            f"cast({name} as {dtype}) as {name}" for name, dtype in self.columns.items()
        ]

    def with_columns(self, **extra: str) -> Self:
        return replace(self, columns={**self.columns, **extra})

    def stored_as(self, layer: str, name: str) -> Self:
        return replace(self, layer=layer, name=name)


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(TableSpec):
    """An effective-dated table: each row is a version of ``entity`` from ``start`` to ``end``."""

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    {
        "oper_date": "date",
        "credit_account_rk": "bigint",
        "debet_account_rk": "bigint",
        "credit_amount": AMOUNT_TYPE,
        "debet_amount": AMOUNT_TYPE,
    },
    partition="oper_date",
)

# Streamed postings include the time they were entered in the ledger; extract files do not.
TIMED_POSTINGS = POSTINGS.with_columns(entered_at="timestamp_ntz")

SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "balance_out": AMOUNT_TYPE,
    },
    key=("on_date", "account_rk"),
    partition="on_date",
    bucket_by="account_rk",
)

ACCOUNTS = Dimension(
    "ds",
    "md_account_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "account_rk": "bigint",
        "account_number": "string",
        "char_type": "string",
        "currency_rk": "bigint",
        "currency_code": "string",
    },
    key=("data_actual_date", "account_rk"),
    bucket_by="account_rk",
    entity="account_rk",
)

CURRENCIES = Dimension(
    "ds",
    "md_currency_d",
    {
        "currency_rk": "bigint",
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_code": "string",
    },
    key=("currency_rk", "data_actual_date"),
    entity="currency_rk",
)

RATES = Dimension(
    "ds",
    "md_exchange_rate_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_rk": "bigint",
        "reduced_cource": RATE_TYPE,
    },
    key=("data_actual_date", "currency_rk"),
    entity="currency_rk",
)

CHART = Dimension(
    "ds",
    "md_ledger_account_s",
    {
        "chapter": "string",
        "chapter_name": "string",
        "section_number": "int",
        "section_name": "string",
        "subsection_name": "string",
        "ledger1_account": "string",
        "ledger1_account_name": "string",
        "ledger_account": "string",
        "ledger_account_name": "string",
        "characteristic": "string",
        "start_date": "date",
        "end_date": "date",
    },
    key=("ledger_account", "start_date"),
    entity="ledger_account",
    start="start_date",
    end="end_date",
)

DIMENSIONS = (ACCOUNTS, CURRENCIES, RATES, CHART)
KEYED_TABLES = (SNAPSHOTS, *DIMENSIONS)
DETAIL_TABLES = (POSTINGS, *KEYED_TABLES)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "credit_amount": TOTAL_TYPE,
        "credit_amount_rub": ROUBLE_TYPE,
        "debet_amount": TOTAL_TYPE,
        "debet_amount_rub": ROUBLE_TYPE,
    },
    key=("on_date", "account_rk"),
    partition="on_date",
    rebalance=False,
)

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "balance_out": TOTAL_TYPE,
        "balance_out_rub": ROUBLE_TYPE,
    },
    key=("on_date", "account_rk"),
    partition="on_date",
    rebalance=False,
)

BALANCE_INTERVALS = TableSpec(
    "dm",
    "dm_balance_intervals",
    {
        "account_rk": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "balance_out": TOTAL_TYPE,
        "balance_out_rub": ROUBLE_TYPE,
    },
    key=("account_rk", "valid_from"),
)

# Form 101 reports each measure for rouble accounts, foreign-currency accounts and their total.
MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
MEASURE_PARTS = ("rub", "val", "total")
REPORT_AMOUNTS = tuple(
    f"{measure}_{part}" for measure in MEASURES for part in MEASURE_PARTS
)

FORM_101 = TableSpec(
    "dm",
    "dm_f101_round_f",
    {
        "from_date": "date",
        "to_date": "date",
        "chapter": "string",
        "ledger_account": "string",
        "characteristic": "string",
        **dict.fromkeys(REPORT_AMOUNTS, ROUBLE_TYPE),
    },
    key=("from_date", "ledger_account", "characteristic"),
    partition="from_date",
)

FORM_101_COPY = FORM_101.stored_as("dm", "dm_f101_round_f_v2")

KEY_QUARANTINE = TableSpec(
    "logs",
    "key_quarantine",
    {
        "file_id": "bigint",
        "table_name": "string",
        "key_date": "date",
        "key_value": "string",
        "problem": "string",
        "record": "string",
    },
    partition="table_name",
)

LOG_EVENTS = TableSpec(
    "logs",
    "etl_log_events",
    {
        "id": "bigint",
        "dag_id": "string",
        "event_ts": "timestamp_ntz",
        "status": "string",
        "message": "string",
    },
    partition="dag_id",
)

# Per-file cleaning metrics. Out of ``records``, ``repeated_rows`` counts exact duplicates and
# ``merged_rows`` counts rows that became duplicates only after values were nulled. The ``lost_*``
# metrics count values whose text parsed to null.
CLEANING_METRICS = (
    "records",
    "repeated_rows",
    "merged_rows",
    "lost_dates",
    "lost_numbers",
)

# The warehouse run log also records the job and step, and the date or file processed.
RUN_LOG = LOG_EVENTS.with_columns(
    job_id="string",
    step_id="string",
    on_date="date",
    file_id="bigint",
    source="string",
    received_at="timestamp_ntz",
    rejected="boolean",
    row_count="bigint",
    **dict.fromkeys(CLEANING_METRICS, "bigint"),
)

EXTRACT_ARCHIVE = TableSpec(
    "inbox",
    "extract_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "table_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    key=("file_id",),
)

REPORT_EDITS = TableSpec(
    "inbox",
    "report_edits",
    {
        "edit_id": "bigint",
        "ledger_account": "string",
        "column_name": "string",
        "new_value": "string",
    },
    key=("edit_id",),
)
