"""Queries that build, export, import, restate and reconcile Form 101."""

from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions.money import total
from ledgerspark.operators import form101
from ledgerspark.operators.revisions import find_edited_amounts, diff_reports
from ledgerspark.operators.runs import FILL_FORM_101
from ledgerspark.periods import ONE_DAY, Period
from ledgerspark.plans.marts import Marts, MissingDatesError
from ledgerspark.plans.month_end import close_month
from ledgerspark.plans.report import (
    edit_export,
    export_report,
    build_and_export_report,
    fill_report,
    import_report_copy,
)
from ledgerspark.queries import shared_sql as sql
from ledgerspark.queries.common import (
    BOTH_MONTHS,
    FEBRUARY,
    FEBRUARY_REPORT,
    JANUARY,
    JANUARY_REPORT,
    build_january_books,
)
from ledgerspark.queries.loads import load_corrected_ledger, prepare_load
from ledgerspark.schemas import (
    FORM_101,
    FORM_101_COPY,
    MEASURE_PARTS,
    MEASURES,
    REPORT_AMOUNTS,
)
from ledgerspark.sources import files
from ledgerspark.sources.exchange import import_csv
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import empty_table, read_flat
from ledgerspark.sources.warehouse import Warehouse

_EXPORT = "exchange/form_101.csv"
_EDITED_EXPORT = "exchange/form_101_edited.csv"
_MID_JANUARY = date(2018, 1, 15)


def account_period_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balance, turnover and closing balance for January."""
    return build_january_books(spark, data_dir).sheet


PERIOD_SHEET_SQL = sql.WITH_REPORT + "select * from sheet"


def _build_report_from_marts(warehouse: Warehouse, ledger: Ledger) -> DataFrame:
    Marts(warehouse, ledger).refresh(JANUARY, seed=True)
    fill_report(warehouse, JANUARY_REPORT, ledger)
    return warehouse.table(FORM_101).read()


def form_101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily marts and build January's Form 101 from them."""
    return _build_report_from_marts(
        Warehouse.temporary(spark), Ledger.from_folder(spark, data_dir)
    )


FORM_101_SQL = sql.WITH_REPORT + "select * from report"


def form_101_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill January and February, rerun January and return the report table."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    Marts(warehouse, ledger).refresh(BOTH_MONTHS, seed=True)
    for report_date in (JANUARY_REPORT, FEBRUARY_REPORT, JANUARY_REPORT):
        fill_report(warehouse, report_date, ledger)
    return warehouse.table(FORM_101).read()


FORM_101_TWO_MONTHS_SQL = f"""{sql.with_tables(sql.LEGS_CTES, sql.build_balance_ctes(BOTH_MONTHS))}
    select * from (with {sql.build_report_ctes(JANUARY)} select * from report)
    union all
    select * from (with {sql.build_report_ctes(FEBRUARY)} select * from report)
"""


def _read_filing_totals(warehouse: Warehouse, path: str) -> DataFrame:
    """Return the latest filing attempt's logged status and the export file's current totals."""
    spark = warehouse.spark
    export_exists = files.exists(spark, path)
    report_df = (
        import_csv(spark, path, FORM_101.columns)
        if export_exists
        else empty_table(spark, FORM_101)
    )
    total_cols = [
        F.expr(f"{total(f'{measure}_total')} as {measure}_total")
        for measure in MEASURES
    ]
    status_col = F.lit(
        warehouse.log.latest_by_date(FILL_FORM_101).first().status
    ).alias("status")
    return checkpoint(
        report_df.agg(status_col, F.count("*").alias("report_rows"), *total_cols)
    )


def file_form_101_when_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to file January's report with partial, complete, stale and refreshed balances."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_folder(spark, data_dir)
    on_time_df = ledger.postings.filter(
        f"nvl(entered_at < timestamp_ntz'{FEBRUARY.start}', true)"
    )
    month_end_marts = Marts(
        warehouse, ledger.with_tables({schemas.POSTINGS: on_time_df})
    )
    restated_marts = Marts(warehouse, ledger)
    path = f"{warehouse.root}/{_EXPORT}"
    month_end_marts.fill_turnover(JANUARY.days())
    month_end_marts.seed_balances(JANUARY.opening_day)
    steps = [
        partial(month_end_marts.fill_balances, Period(JANUARY.start, _MID_JANUARY)),
        partial(
            month_end_marts.fill_balances, Period(_MID_JANUARY + ONE_DAY, JANUARY.end)
        ),
        partial(restated_marts.fill_turnover, JANUARY.days()),
        partial(restated_marts.fill_balances, JANUARY),
    ]
    attempt_dfs = []
    for attempt, step in enumerate(steps, start=1):
        step()
        with suppress(MissingDatesError):
            build_and_export_report(warehouse, JANUARY_REPORT, path, ledger)
        attempt_dfs.append(
            _read_filing_totals(warehouse, path).selectExpr(
                f"{attempt} as attempt", "*"
            )
        )
    return reduce(DataFrame.union, attempt_dfs)


_FILED_SUMS = ", ".join(
    f"coalesce(sum({measure}_total), 0) as {measure}_total" for measure in MEASURES
)
_WITH_EARLY_REPORT = sql.with_tables(
    sql.build_legs_ctes(sql.KNOWN_AT_MONTH_END),
    sql.build_balance_ctes(JANUARY),
    sql.build_report_ctes(JANUARY),
)
FILING_ATTEMPTS_SQL = f"""
    select attempt, status, count(from_date) as report_rows, {_FILED_SUMS}
    from (values (1, 'Error'), (2, 'Success'), (3, 'Error'), (4, 'Success')) tried(attempt, status)
    left join (
        select unnest([2, 3]) as attempt, * from ({_WITH_EARLY_REPORT} select * from report)
        union all
        select 4, * from ({FORM_101_SQL})
    ) using (attempt)
    group by all
"""


def _export_january_report(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    """Store and export January's report, returning the warehouse and the export path."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table(FORM_101).write_partition(
        build_january_books(spark, data_dir).report, JANUARY.start
    )
    path = f"{warehouse.root}/{_EXPORT}"
    export_report(warehouse, path)
    return warehouse, path


def export_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January's report to a single CSV file and read it back."""
    _, path = _export_january_report(spark, data_dir)
    return import_csv(spark, path, FORM_101.columns)


def _build_warehouse_with_edited_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse, export_path = _export_january_report(spark, data_dir)
    edited_path = f"{warehouse.root}/{_EDITED_EXPORT}"
    edit_export(
        read_flat(spark, data_dir, schemas.REPORT_EDITS), export_path, edited_path
    )
    import_report_copy(warehouse, edited_path)
    return warehouse


def import_form_101_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually edited export and return the resulting copy of the report table."""
    return (
        _build_warehouse_with_edited_copy(spark, data_dir).table(FORM_101_COPY).read()
    )


def _edited_cell_sql(col_name: str, value_expr: str) -> str:
    edits_sql = f"report_edits e where e.ledger_account = r.ledger_account and e.column_name = '{col_name}'"
    return f"""case when exists (select 1 from {edits_sql})
        then (select {value_expr} from {edits_sql} order by edit_id desc limit 1)
        else r.{col_name} end as {col_name}"""


_TYPED_AMOUNT = r"""case when regexp_full_match(new_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
    then try_cast(new_value as decimal(38,10)) end"""
_EDITED_AMOUNTS = ", ".join(
    _edited_cell_sql(col_name, _TYPED_AMOUNT) for col_name in REPORT_AMOUNTS
)
_COPY = f"""
    select from_date, to_date, {_edited_cell_sql("chapter", "new_value")}, ledger_account,
           characteristic, {_EDITED_AMOUNTS}
    from report r
"""
EDITED_COPY_SQL = sql.WITH_REPORT + _COPY


def compare_form_101_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that differ between the report and its manually edited copy."""
    warehouse = _build_warehouse_with_edited_copy(spark, data_dir)
    return find_edited_amounts(
        warehouse.table(FORM_101).read(), warehouse.table(FORM_101_COPY).read()
    )


EDITED_AMOUNTS_SQL = f"{sql.WITH_REPORT}, copied as materialized ({_COPY})" + " union all ".join(
    f"""
    select o.ledger_account, o.characteristic, '{measure}_{part}' as column_name,
           o.{measure}_{part} as original_value, c.{measure}_{part} as copy_value,
           c.{measure}_{part} - o.{measure}_{part} as difference,
           coalesce(c.{measure}_total = c.{measure}_rub + c.{measure}_val, false) as adds_up
    from report o join copied c
        on o.ledger_account is not distinct from c.ledger_account
        and o.characteristic is not distinct from c.characteristic
    where o.{measure}_{part} is distinct from c.{measure}_{part}
    """ for measure in MEASURES for part in MEASURE_PARTS
)


def extracts_to_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the extract files and read back January's export."""
    warehouse = Warehouse.temporary(spark)
    inbox = prepare_load(warehouse, data_dir, *schemas.DETAIL_TABLES)
    path = f"{warehouse.root}/{_EXPORT}"
    close_month(warehouse, inbox, JANUARY_REPORT, path, seed=True)
    return import_csv(spark, path, FORM_101.columns)


def restate_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff January's report after loading snapshot, account, rate and chart corrections."""
    warehouse = Warehouse.temporary(spark)
    original_report_df = _build_report_from_marts(
        warehouse, Ledger.from_folder(spark, data_dir)
    )
    corrected_ledger = load_corrected_ledger(
        warehouse,
        data_dir,
        schemas.SNAPSHOTS,
        schemas.ACCOUNTS,
        schemas.RATES,
        schemas.CHART,
    )
    return diff_reports(
        original_report_df, _build_report_from_marts(warehouse, corrected_ledger)
    )


def form_101_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up January's report along the chart of accounts hierarchy."""
    books = build_january_books(spark, data_dir)
    return form101.compute_chart_subtotals(
        form101.compute_ledger_totals(books.sheet), books.ledger.chart, JANUARY.end
    )


CHART_SUBTOTALS_SQL = f"""{sql.WITH_REPORT}
    select case grouping(c.chapter, c.section_number, c.ledger1_account)
               when 0 then 'ledger1' when 1 then 'section' when 3 then 'chapter' else 'bank'
           end as level,
           c.chapter, c.section_number, c.ledger1_account, r.characteristic,
           {", ".join(f"sum({measure}_total) as {measure}_total" for measure in MEASURES)}
    from report r left join chart c on c.ledger_account = r.ledger_account
    group by r.characteristic, rollup (c.chapter, c.section_number, c.ledger1_account)
"""


def form_101_roll_forward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose January closing balance differs from opening plus net turnover."""
    books = build_january_books(spark, data_dir)
    return form101.find_roll_forward_breaks(books.sheet, books.ledger.accounts, JANUARY)


ROLL_FORWARD_BREAKS_SQL = f"""{sql.WITH_REPORT}
    select account_rk, ledger_account, characteristic,
           balance_in_rub + {sql.signed_movement_sql("characteristic", "turn_deb_rub", "turn_cre_rub")}
               as expected_rub,
           balance_out_rub, balance_out_rub - expected_rub as difference_rub,
           (select count(*) from rolled b where b.account_rk = sheet.account_rk) as days_in_force
    from sheet where difference_rub != 0
"""


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily trial balance for January by ledger account and side."""
    spans_df = build_january_books(spark, data_dir).spans("ledger_account", "char_type")
    return form101.build_daily_trial_balance(spans_df)


DAILY_TRIAL_BALANCE_SQL = f"""{sql.WITH_BALANCES}
    select d.on_date, d.ledger_account, d.char_type as characteristic, count(*) as accounts,
           coalesce(sum(p.balance_out_rub), 0) as balance_in_rub,
           coalesce(sum(t.debet_amount_rub), 0) as turn_deb_rub,
           coalesce(sum(t.credit_amount_rub), 0) as turn_cre_rub,
           sum(b.balance_out_rub) as balance_out_rub
    from account_days d
    join rolled b on b.account_rk = d.account_rk and b.on_date = d.on_date
    left join balances p on p.account_rk = d.account_rk and p.on_date = d.on_date - 1
    left join turnover t on t.account_rk = d.account_rk and t.on_date = d.on_date
    group by all
"""
